"""Quality rules: text statistics judged against robust estimates for their language and source.

Statistics are transformed so that ordinary documents of one language and source
form one compact cloud. Its centre and covariance come from the minimum covariance
determinant: keep the share of documents nearest to the medians, estimate from those,
keep the share nearest to that estimate, and repeat. This runs from several starts,
which measure the first nearness differently, and each group takes the estimate with
the smallest determinant. Junk does not take part in it and shows by a large
Mahalanobis distance. Small groups borrow from their language.

All steps are column expressions and aggregations with partial stages. Estimates per
group are stored before they are joined, so the planner knows how small they are and
a group that holds most documents is never brought together.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.session import materialize, write_table
from farelab.sources.tables import read_table

# A transformed statistic and the spread it has at least among the nearest documents, however alike they are.
FEATURES = {
    "log_words": ("ln(1 + n_words)", 1.0),
    "log_word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.08),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / greatest(n_lines, 1))", 0.1),
    "repeated_words": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.1),
}
NEAREST = 0.75
ROUNDS = 3
BORROWED = 50
# Variance of five normal statistics over that of their nearest three quarters.
WIDER = 1.412
# Chi-squared quantile at 1 - 1e-4 for five statistics.
LIMIT = 25.74
_GROUP = ["lang", "source"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of ``text`` to every row; a null text has none.

    ``word_chars`` counts characters inside words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_lines`` lines with a word, ``n_dup_lines`` such lines equal to an earlier one, and
    ``n_repeat_words`` words inside three-word sequences that occur more than once.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns(
        {
            "_words": F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)),
            "_lines": F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    words = F.size("_words")
    hashed = split.withColumn(
        "_triples",
        F.when(
            words > 2,
            F.transform(F.sequence(F.lit(0), words - 3), lambda i: F.xxhash64(*(F.get("_words", i + j) for j in range(3)))),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Sorted, equal sequences are neighbours.
    ordered = hashed.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_triples")) < F.size("_triples"),
            F.array_sort(F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def repeated(entry: Column, at: Column) -> Column:
        same = (F.coalesce(F.get("_sorted", at + step)["h"] == entry["h"], F.lit(False)) for step in (-1, 1))
        return next(same) | next(same)

    starts = F.transform(F.filter("_sorted", repeated), lambda entry: entry["i"])
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2))))
    spaces = " \t\n\x0b\f\r"
    return ordered.withColumns(
        {
            "n_words": words.cast("bigint"),
            "word_chars": F.length(F.translate(text, spaces, "")).cast("bigint"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": F.when(F.col("_sorted").isNull(), 0).otherwise(F.size(covered)).cast("bigint"),
        }
    ).drop("_words", "_lines", "_triples", "_sorted")


def _clouds(chosen: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance per start, language and source, from the chosen rows.

    ``volume`` is the logarithm of the factor's determinant.
    """
    names = list(FEATURES)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = {"n": F.count("*")} | {f"s{i}": F.sum(x) for i, x in enumerate(names)}
    sums |= {f"s{i}_{j}": F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs}
    own = chosen.groupBy("start", *_GROUP).agg(*(v.cast("double").alias(k) for k, v in sums.items()))
    language = own.groupBy("start", "lang").agg(*(F.sum(k).alias(f"all_{k}") for k in sums))
    # A group's own sums, plus those of BORROWED average documents of its language.
    mean = {k: (F.col(k) + BORROWED * F.col(f"all_{k}") / F.col("all_n")) / (F.col("n") + BORROWED) for k in sums if k != "n"}
    clouds = own.join(language, ["start", "lang"]).select("start", *_GROUP, *(v.alias(k) for k, v in mean.items()))
    floors = [least for _, least in FEATURES.values()]
    for i, j in pairs:
        spread = F.col(f"s{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}") + (floors[i] ** 2 if i == j else 0)
        clouds = clouds.withColumn(f"c{j}_{i}", WIDER * spread)
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c{i}_{j}") - sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
            clouds = clouds.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}_{j}"))
    factors = [f"l{i}_{j}" for i in range(len(names)) for j in range(i + 1)]
    volume = sum((F.ln(f"l{i}_{i}") for i in range(len(names))), F.lit(0.0)).alias("volume")
    centre = (F.col(f"s{i}").alias(f"m{i}") for i in range(len(names)))
    return write_table(clouds.select("start", *_GROUP, volume, *centre, *factors), "clouds")


def _smallest(clouds: DataFrame) -> DataFrame:
    """Of each group's estimates the one with the smallest determinant; of equal ones the first start's."""
    best = F.min_by(F.struct(*(c for c in clouds.columns if c not in _GROUP)), F.struct("volume", "start"))
    return write_table(clouds.groupBy(*_GROUP).agg(best.alias("best")).select(*_GROUP, "best.*"), "clouds")


def _with_distance(rows: DataFrame, clouds: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from each estimate for the row's group, and the estimate's start."""
    near, names = rows.join(clouds, _GROUP), list(FEATURES)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}") - sum((F.col(f"l{i}_{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        near = near.withColumn(f"y{i}", rest / F.col(f"l{i}_{i}"))
    return near.select(*rows.columns, "start", sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(names))), F.lit(0.0)).alias("distance"))


def _nearest(rows: DataFrame) -> DataFrame:
    """The share of each group's rows with the smallest distance, for every start."""
    limits = rows.groupBy("start", *_GROUP).agg(F.percentile_approx("distance", NEAREST, 1000).alias("limit"))
    return rows.join(write_table(limits, "limits"), ["start", *_GROUP]).where(F.col("distance") <= F.col("limit"))


def _first_distances(rows: DataFrame) -> DataFrame:
    """Every row once per start, with a distance from its group's medians in units of the mean deviation.

    The starts take the sum of squares, the sum and the greatest of the single deviations.
    """
    middles = rows.groupBy(*_GROUP).agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in FEATURES))
    centred = rows.join(write_table(middles, "middles"), _GROUP)
    off = {x: F.abs(F.col(x) - F.col(f"m_{x}")) for x in FEATURES}
    spreads = centred.groupBy(*_GROUP).agg(*(F.avg(v).alias(f"d_{x}") for x, v in off.items()))
    scaled = [off[x] / (F.col(f"d_{x}") + least) for x, (_, least) in FEATURES.items()]
    starts = F.array(sum((v * v for v in scaled), F.lit(0.0)), sum(scaled, F.lit(0.0)), F.greatest(*scaled))
    return centred.join(write_table(spreads, "spreads"), _GROUP).select(*rows.columns, F.posexplode(starts).alias("start", "distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs``: text counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and texts with more than half
    their words in repeated three-word sequences; they take no part in the estimates.
    Other rows are kept unless their squared distance from their language and source
    exceeds ``LIMIT``. Null and empty texts fail. A null language or source is a group
    of its own. Repeated rows are judged alike. Only ``doc_id``, ``text``, ``lang`` and
    ``source`` are read.
    """
    named = docs.select("doc_id", "text", *(F.coalesce(c, F.lit("")).alias(c) for c in _GROUP))
    counted = text_statistics(named).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = materialize(
        counted.withColumn("base_failed", failed).withColumns({name: F.expr(value) for name, (value, _) in FEATURES.items()})
    )
    plain = measured.where("not base_failed").select(*_GROUP, *FEATURES)
    clouds = _clouds(_nearest(_first_distances(plain)))
    for _ in range(ROUNDS - 1):
        clouds = _clouds(_nearest(_with_distance(plain, clouds)))
    judged = _with_distance(measured.where("not base_failed"), _smallest(clouds)).drop("start")
    rejected = measured.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return (
        judged.union(rejected)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT))
        .drop(*FEATURES, *_GROUP)
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
