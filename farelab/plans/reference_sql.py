"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each constant is a complete query over the tables registered as views under
their own names (``fare_trips``, ``tracking_runs`` ...). The test suite runs
them next to the Spark jobs and compares rows. They restate each job's
definition directly -- a second, independent formulation -- rather than
mirroring how the Spark plan computes it (for example the gradient-descent
path is a recursive CTE and losses are direct means over rows).
"""

from __future__ import annotations

# NaN is tested through its text form: on some Parquet columns DuckDB's isnan() misses NaN values.

# Validity rules of a trip record, as a predicate and as the first failed rule.
VALID_TRIP = """
    pickup_datetime IS NOT NULL AND pickup_datetime >= TIMESTAMP '2009-01-01 00:00:00'
    AND fare_amount IS NOT NULL AND NOT (CAST(fare_amount AS VARCHAR) = 'nan') AND fare_amount > 0 AND fare_amount <= 500
    AND pickup_latitude BETWEEN 40.4 AND 41.1 AND dropoff_latitude BETWEEN 40.4 AND 41.1
    AND pickup_longitude BETWEEN -74.4 AND -73.6 AND dropoff_longitude BETWEEN -74.4 AND -73.6
    AND passenger_count BETWEEN 1 AND 6"""

FIRST_FAILED_RULE = """
    CASE
      WHEN pickup_datetime IS NULL OR pickup_datetime < TIMESTAMP '2009-01-01 00:00:00' THEN 'pickup_time'
      WHEN fare_amount IS NULL OR (CAST(fare_amount AS VARCHAR) = 'nan') OR fare_amount <= 0 OR fare_amount > 500 THEN 'fare'
      WHEN pickup_latitude IS NULL OR dropoff_latitude IS NULL OR pickup_longitude IS NULL OR dropoff_longitude IS NULL
        OR NOT (pickup_latitude BETWEEN 40.4 AND 41.1) OR NOT (dropoff_latitude BETWEEN 40.4 AND 41.1)
        OR NOT (pickup_longitude BETWEEN -74.4 AND -73.6) OR NOT (dropoff_longitude BETWEEN -74.4 AND -73.6)
        THEN 'coordinates'
      WHEN passenger_count IS NULL OR NOT (passenger_count BETWEEN 1 AND 6) THEN 'passengers'
    END"""

# Great-circle distance in km between pickup and dropoff (a above 1 taken as 1).
_A = """(sin(radians(pickup_latitude - dropoff_latitude) / 2) * sin(radians(pickup_latitude - dropoff_latitude) / 2)
      + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * (sin(radians(pickup_longitude - dropoff_longitude) / 2) * sin(radians(pickup_longitude - dropoff_longitude) / 2)))"""
TRIP_DISTANCE = f"""(2 * 6371 * atan2(sqrt(CASE WHEN {_A} > 1 THEN 1 ELSE {_A} END),
                         sqrt(1 - CASE WHEN {_A} > 1 THEN 1 ELSE {_A} END)))"""

# Train/test by the first eight hex digits of md5('42:' || trip_id).
SPLIT_HASH = "('0x' || substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8))::UBIGINT"
SPLIT = f"CASE WHEN {SPLIT_HASH} < 0.2 * 4294967296 THEN 'test' ELSE 'train' END"

TRIP_COLUMNS = (
    "trip_id, medallion, pickup_datetime, fare_amount, pickup_longitude, pickup_latitude, "
    "dropoff_longitude, dropoff_latitude, passenger_count"
)

# Clean trips with split, distance and local time parts (fixed four-hour offset).
CLEAN_TRIPS_CTE = f"""
clean AS (SELECT DISTINCT ON (trip_id) {TRIP_COLUMNS} FROM fare_trips WHERE {VALID_TRIP}),
ct AS (
  SELECT *, {SPLIT} AS split, {TRIP_DISTANCE} AS distance_km,
         strftime(pickup_datetime - INTERVAL 4 HOURS, '%a') AS day_of_week,
         CAST(hour(pickup_datetime - INTERVAL 4 HOURS) AS INTEGER) AS hour,
         CASE WHEN hour(pickup_datetime - INTERVAL 4 HOURS) < 12 THEN 'am' ELSE 'pm' END AS am_or_pm
  FROM clean)"""

# Gradient descent of fare on distance over train trips: 50 steps at rate 0.001 from zero.
LINE_FIT_CTE = f"""{CLEAN_TRIPS_CTE},
train AS (SELECT distance_km AS x, fare_amount AS y FROM ct WHERE split = 'train'),
m AS (SELECT count(*) AS n, avg(x) AS ex, avg(x * x) AS exx, avg(x * y) AS exy, avg(y) AS ey FROM train),
g(epoch, w, b) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT epoch + 1, w - 2 * 1e-3 * (w * exx + b * ex - exy), b - 2 * 1e-3 * (w * ex + b - ey)
  FROM g, m WHERE epoch < 50),
fit AS (SELECT w AS weight, b AS bias FROM g WHERE epoch = 50)"""


def _histogram(values_sql: str, bins: int) -> str:
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT min(x) AS lo_all, max(x) AS hi_all, count(*) AS n, (max(x) - min(x)) / {bins}e0 AS w FROM v),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((x - s.lo_all) / s.w) AS BIGINT) + 1, {bins}) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, s.lo_all + (r.bin - 1) * s.w AS lo, s.lo_all + (r.bin - 1) * s.w + s.w AS hi,
       coalesce(c.cnt, 0) AS count
FROM range(1, {bins + 1}) r(bin) CROSS JOIN s LEFT JOIN c ON c.bin = r.bin
WHERE s.n > 0"""


PROFILE_COLUMNS = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", '{t}' AS dtype, count({c}) AS non_null, count(*) AS rows FROM fare_trips"
    for i, (c, t) in enumerate(
        [
            ("trip_id", "bigint"),
            ("medallion", "string"),
            ("pickup_datetime", "timestamp_ntz"),
            ("fare_amount", "double"),
            ("pickup_longitude", "double"),
            ("pickup_latitude", "double"),
            ("dropoff_longitude", "double"),
            ("dropoff_latitude", "double"),
            ("passenger_count", "int"),
        ]
    )
)

FARE_HISTOGRAM = _histogram(
    "SELECT fare_amount AS x FROM fare_trips WHERE fare_amount IS NOT NULL AND NOT (CAST(fare_amount AS VARCHAR) = 'nan')", 30
)

LOG_FARE_HISTOGRAM = _histogram(
    "SELECT ln(fare_amount) AS x FROM fare_trips WHERE fare_amount > 0 AND NOT (CAST(fare_amount AS VARCHAR) = 'nan')", 30
)

PICKUP_CENTROID = """
SELECT avg(pickup_latitude) AS lat, avg(pickup_longitude) AS lon,
       count(*) FILTER (WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL) AS n
FROM fare_trips"""

PICKUP_DENSITY_GRID = """
SELECT CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_y, CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_x,
       count(*) AS count, floor(pickup_latitude * 100) / 100 AS lat_lo, floor(pickup_longitude * 100) / 100 AS lon_lo
FROM fare_trips WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
GROUP BY 1, 2, 4, 5"""

DISTANCE_FARE_BINS = f"""
WITH {CLEAN_TRIPS_CTE},
s AS (SELECT min(distance_km) AS lo_all, count(*) AS n, (max(distance_km) - min(distance_km)) / 50e0 AS w FROM ct),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((distance_km - s.lo_all) / s.w) AS BIGINT) + 1, 50) END AS bin,
             fare_amount FROM ct, s)
SELECT CAST(bin AS INTEGER) AS bin, any_value(s.lo_all + (bin - 1) * s.w) AS lo, any_value(s.lo_all + (bin - 1) * s.w + s.w) AS hi,
       count(*) AS count, avg(fare_amount) AS avg_fare, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM b, s GROUP BY bin"""

PREVIEW_TRIPS = f"""
SELECT CAST(row_number() OVER (ORDER BY trip_id) AS INTEGER) AS rank, {TRIP_COLUMNS}
FROM fare_trips ORDER BY trip_id LIMIT 5"""

TOP_PICKUP_CELLS = f"""
WITH {CLEAN_TRIPS_CTE},
cells AS (SELECT CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_y, CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_x,
                 count(*) AS trips, avg(fare_amount) AS avg_fare FROM ct GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, cell_y, cell_x) AS INTEGER) AS rank, cell_y, cell_x, trips,
       trips / (SELECT count(*) FROM ct) AS share, avg_fare
FROM cells ORDER BY trips DESC, cell_y, cell_x LIMIT 10"""

FARE_BY_WEEKDAY_HOUR = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT day_of_week, hour, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(distance_km) AS avg_km
FROM ct GROUP BY ROLLUP (day_of_week, hour)"""

HAVERSINE_DISTANCE = f"SELECT trip_id, {TRIP_DISTANCE} AS distance_km FROM fare_trips"

LOCAL_TIME_PARTS = """
SELECT trip_id, pickup_datetime - INTERVAL 4 HOURS AS local_time,
       strftime(pickup_datetime - INTERVAL 4 HOURS, '%a') AS day_of_week,
       CAST(hour(pickup_datetime - INTERVAL 4 HOURS) AS INTEGER) AS hour,
       CASE WHEN hour(pickup_datetime - INTERVAL 4 HOURS) < 12 THEN 'am'
            WHEN hour(pickup_datetime - INTERVAL 4 HOURS) >= 12 THEN 'pm' END AS am_or_pm
FROM fare_trips"""

LOCAL_TIME_PARTS_ZONED = """
WITH z AS (SELECT trip_id, pickup_datetime,
                  timezone('America/New_York', pickup_datetime AT TIME ZONE 'UTC') AS local_time FROM fare_trips)
SELECT trip_id, local_time, CAST(date_diff('hour', pickup_datetime, local_time) AS INTEGER) AS offset_hours,
       strftime(local_time, '%a') AS day_of_week, CAST(hour(local_time) AS INTEGER) AS hour,
       CASE WHEN hour(local_time) < 12 THEN 'am' WHEN hour(local_time) >= 12 THEN 'pm' END AS am_or_pm
FROM z"""

LOG_FARE = """
SELECT trip_id, fare_amount, CASE WHEN fare_amount > 0 AND NOT (CAST(fare_amount AS VARCHAR) = 'nan') THEN ln(fare_amount) END AS log_fare
FROM fare_trips"""

VALIDATE_TRIPS = f"""
SELECT trip_id, {FIRST_FAILED_RULE} AS reason,
       row_number() OVER (PARTITION BY trip_id) > 1 AS is_repeat
FROM fare_trips"""

DEDUPE_TRIPS = f"SELECT DISTINCT ON (trip_id) {TRIP_COLUMNS} FROM fare_trips"

SPLIT_TRIPS = f"WITH {CLEAN_TRIPS_CTE} SELECT trip_id, split FROM ct"

SPLIT_TRIPS_EXACT = f"""
WITH {CLEAN_TRIPS_CTE},
o AS (SELECT trip_id, row_number() OVER (ORDER BY md5('42:' || CAST(trip_id AS VARCHAR)), trip_id) AS r FROM ct)
SELECT trip_id, CASE WHEN r <= ceil((SELECT count(*) FROM ct) / 5) THEN 'test' ELSE 'train' END AS split FROM o"""

VOCABULARY_CTE = f"""{CLEAN_TRIPS_CTE},
vocab AS (
  SELECT 'hour' AS "column", CAST(hour AS VARCHAR) AS value, row_number() OVER (ORDER BY hour) - 1 AS code
  FROM (SELECT DISTINCT hour FROM ct WHERE split = 'train')
  UNION ALL
  SELECT 'am_or_pm', am_or_pm, row_number() OVER (ORDER BY am_or_pm) - 1
  FROM (SELECT DISTINCT am_or_pm FROM ct WHERE split = 'train')
  UNION ALL
  SELECT 'day_of_week', day_of_week, row_number() OVER (ORDER BY day_of_week) - 1
  FROM (SELECT DISTINCT day_of_week FROM ct WHERE split = 'train'))"""

CATEGORY_VOCABULARY = f'WITH {VOCABULARY_CTE} SELECT "column", value, CAST(code AS BIGINT) AS code FROM vocab'

EMBEDDING_SIZES = f"""
WITH {VOCABULARY_CTE},
k AS (SELECT c.name AS "column", c.pos, count(v.value) AS k
      FROM (VALUES ('hour', 0), ('am_or_pm', 1), ('day_of_week', 2)) c(name, pos)
      LEFT JOIN vocab v ON v."column" = c.name GROUP BY c.name, c.pos),
w AS (SELECT *, CAST(least(50, (k + 1) // 2) AS INTEGER) AS width FROM k)
SELECT "column", k, width, CAST(sum(width) OVER () AS INTEGER) AS total_width FROM w"""

_CODE = """coalesce((SELECT CAST(code AS BIGINT) FROM vocab WHERE "column" = '{col}' AND value = CAST({expr} AS VARCHAR)), -1)"""

ENCODE_CATEGORIES = f"""
WITH {VOCABULARY_CTE},
t AS (SELECT trip_id, CAST(hour(pickup_datetime - INTERVAL 4 HOURS) AS INTEGER) AS hour,
             CASE WHEN hour(pickup_datetime - INTERVAL 4 HOURS) < 12 THEN 'am'
                  WHEN hour(pickup_datetime - INTERVAL 4 HOURS) >= 12 THEN 'pm' END AS am_or_pm,
             strftime(pickup_datetime - INTERVAL 4 HOURS, '%a') AS day_of_week FROM fare_trips)
SELECT trip_id,
       {_CODE.format(col="hour", expr="t.hour")} AS hour_code,
       {_CODE.format(col="am_or_pm", expr="t.am_or_pm")} AS am_or_pm_code,
       {_CODE.format(col="day_of_week", expr="t.day_of_week")} AS day_of_week_code
FROM t"""

FEATURES_CTE = f"""{VOCABULARY_CTE},
feat AS (
  SELECT trip_id, split,
         [{_CODE.format(col="hour", expr="ct.hour")}, {_CODE.format(col="am_or_pm", expr="ct.am_or_pm")},
          {_CODE.format(col="day_of_week", expr="ct.day_of_week")}] AS codes,
         [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
          CAST(passenger_count AS DOUBLE), distance_km] AS numerics,
         fare_amount AS label
  FROM ct)"""

TRIP_FEATURES = f"WITH {FEATURES_CTE} SELECT trip_id, split, codes, numerics, label FROM feat"

PACK_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT trip_id, list_concat(list_transform(codes, lambda c: CAST(c AS DOUBLE)), numerics) AS features FROM feat"""

UNPACK_FEATURES = f"WITH {FEATURES_CTE} SELECT trip_id, codes, numerics FROM feat"

NORMALIZE_NUMERICS = f"""
WITH {FEATURES_CTE},
st AS (SELECT {", ".join(f"avg(numerics[{j + 1}]) AS m{j}, var_pop(numerics[{j + 1}]) AS v{j}" for j in range(6))}
       FROM feat WHERE split = 'train')
SELECT trip_id, split,
       [{", ".join(f"(numerics[{j + 1}] - m{j}) / sqrt(v{j} + 1e-5)" for j in range(6))}] AS normalized
FROM feat, st"""

FIT_LINEAR_GD = f"""
WITH RECURSIVE {LINE_FIT_CTE}
SELECT (SELECT n FROM m) AS n, weight, bias,
       (SELECT avg((weight * x + bias - y) * (weight * x + bias - y)) FROM train) AS final_loss
FROM fit"""

LINEAR_TRAINING_HISTORY = f"""
WITH RECURSIVE {LINE_FIT_CTE}
SELECT CAST(epoch AS INTEGER) AS epoch, avg((w * x + b - y) * (w * x + b - y)) AS loss, w AS weight, b AS bias
FROM g, train WHERE epoch < 50 GROUP BY epoch, w, b"""

PREDICT_LINEAR = f"""
WITH RECURSIVE {LINE_FIT_CTE}
SELECT trip_id, split, fare_amount AS label, weight * distance_km + bias AS prediction,
       fare_amount - (weight * distance_km + bias) AS residual
FROM ct, fit"""

LINEAR_EPOCH_PREDICTIONS = f"""
WITH RECURSIVE {LINE_FIT_CTE}
SELECT trip_id, CAST(epoch AS INTEGER) AS epoch, distance_km AS x, fare_amount AS y, w * distance_km + b AS y_pred
FROM ct, g WHERE epoch IN (0, 1, 2, 3, 49)"""

COMPARE_PREDICTIONS = f"""
WITH RECURSIVE {LINE_FIT_CTE},
p AS (SELECT trip_id, fare_amount AS label, weight * distance_km + bias AS prediction FROM ct, fit WHERE split = 'test')
SELECT CAST(row_number() OVER (ORDER BY trip_id) AS INTEGER) AS rank, trip_id, label, prediction,
       abs(label - prediction) AS abs_error
FROM p ORDER BY trip_id LIMIT 10"""

# R-squared with the group's own mean; a constant label scores 1 for a perfect fit, else 0.
_R2 = """CASE WHEN sum((y - ybar) * (y - ybar)) = 0
              THEN CASE WHEN count(*) FILTER (WHERE y <> p) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) END"""

EVALUATE_MEAN_BASELINE = f"""
WITH {CLEAN_TRIPS_CTE},
s AS (SELECT split, fare_amount AS y, (SELECT avg(fare_amount) FROM ct WHERE split = 'train') AS p,
             avg(fare_amount) OVER (PARTITION BY split) AS ybar FROM ct)
SELECT split, count(*) AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, {_R2} AS r2
FROM s GROUP BY split"""

DISTANCE_FARE_HOLDOUT = f"""
WITH RECURSIVE {LINE_FIT_CTE},
s AS (SELECT split, fare_amount AS y, weight * distance_km + bias AS p,
             avg(fare_amount) OVER (PARTITION BY split) AS ybar FROM ct, fit)
SELECT split, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, {_R2} AS r2
FROM s GROUP BY split"""

LINEAR_KFOLD_CV = f"""
WITH RECURSIVE {CLEAN_TRIPS_CTE},
f AS (SELECT CAST({SPLIT_HASH} % 5 AS INTEGER) AS fold, distance_km AS x, fare_amount AS y FROM ct),
folds AS (SELECT DISTINCT fold FROM f),
m AS (SELECT folds.fold, count(*) AS n, avg(x) AS ex, avg(x * x) AS exx, avg(x * y) AS exy, avg(y) AS ey
      FROM folds JOIN f ON f.fold <> folds.fold GROUP BY folds.fold),
g(fold, epoch, w, b) AS (
  SELECT fold, 0, 0.0::DOUBLE, 0.0::DOUBLE FROM m
  UNION ALL
  SELECT g.fold, epoch + 1, w - 2 * 1e-3 * (w * exx + b * ex - exy), b - 2 * 1e-3 * (w * ex + b - ey)
  FROM g JOIN m ON m.fold = g.fold WHERE epoch < 50),
fit AS (SELECT fold, w AS weight, b AS bias FROM g WHERE epoch = 50),
s AS (SELECT f.fold, y, weight * x + bias AS p, avg(y) OVER (PARTITION BY f.fold) AS ybar
      FROM f JOIN fit ON fit.fold = f.fold)
SELECT s.fold, any_value(m.n) AS n_train, count(*) AS n_test, any_value(fit.weight) AS weight, any_value(fit.bias) AS bias,
       sqrt(avg((y - p) * (y - p))) AS rmse, {_R2} AS r2
FROM s JOIN m ON m.fold = s.fold JOIN fit ON fit.fold = s.fold GROUP BY s.fold"""

LINEAR_RATE_SWEEP = f"""
WITH RECURSIVE {CLEAN_TRIPS_CTE},
train AS (SELECT distance_km AS x, fare_amount AS y FROM ct WHERE split = 'train'),
m AS (SELECT count(*) AS n, avg(x) AS ex, avg(x * x) AS exx, avg(x * y) AS exy, avg(y) AS ey FROM train),
rates(lr) AS (VALUES (1e-4), (5e-4), (1e-3), (2e-3)),
g(lr, epoch, w, b) AS (
  SELECT lr, 0, 0.0::DOUBLE, 0.0::DOUBLE FROM rates
  UNION ALL
  SELECT lr, epoch + 1, w - 2 * lr * (w * exx + b * ex - exy), b - 2 * lr * (w * ex + b - ey)
  FROM g, m WHERE epoch < 50),
losses AS (SELECT lr, bool_or(NOT isfinite(avg_loss)) AS diverged FROM (
             SELECT lr, epoch, avg((w * x + b - y) * (w * x + b - y)) AS avg_loss FROM g, train GROUP BY lr, epoch)
           GROUP BY lr),
fit AS (SELECT g.lr, w AS weight, b AS bias, diverged FROM g JOIN losses USING (lr) WHERE epoch = 50),
ev AS (SELECT fit.lr, split, fare_amount AS y, weight * distance_km + bias AS p,
              avg(fare_amount) OVER (PARTITION BY fit.lr, split) AS ybar FROM ct, fit),
per AS (SELECT lr, split, sqrt(avg((y - p) * (y - p))) AS rmse, {_R2} AS r2 FROM ev GROUP BY lr, split),
out AS (SELECT fit.lr, fit.diverged,
               CASE WHEN NOT diverged THEN weight END AS weight, CASE WHEN NOT diverged THEN bias END AS bias,
               CASE WHEN NOT diverged THEN tr.rmse END AS train_rmse, CASE WHEN NOT diverged THEN te.rmse END AS test_rmse,
               CASE WHEN NOT diverged THEN te.r2 END AS test_r2
        FROM fit LEFT JOIN per tr ON tr.lr = fit.lr AND tr.split = 'train'
                 LEFT JOIN per te ON te.lr = fit.lr AND te.split = 'test')
SELECT lr, weight, bias, train_rmse, test_rmse, test_r2, diverged,
       coalesce(lr = (SELECT lr FROM out WHERE NOT diverged AND test_rmse IS NOT NULL ORDER BY test_rmse, lr LIMIT 1), false) AS best
FROM out"""

SAVE_LINEAR_MODEL = f"""
WITH RECURSIVE {LINE_FIT_CTE}
SELECT 'weight' AS name, [1, 1]::INTEGER[] AS shape, [weight] AS "values" FROM fit
UNION ALL
SELECT 'bias', [1]::INTEGER[], [bias] FROM fit"""

SCORE_TRIPS_SAVED_MODEL = f"""
WITH RECURSIVE {LINE_FIT_CTE}
SELECT trip_id, weight * distance_km + bias AS prediction FROM ct, fit"""

INFER_SIGNATURE = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT 'inputs' AS name, 'double' AS dtype, 9 AS width, false AS has_nulls, count(*) AS rows FROM ct
UNION ALL
SELECT 'outputs', 'double', 1, false, count(*) FROM ct"""

# Runs, params and metrics.
PREFIX_LIKE = "'/Users/ml-owner@example.test/Taxi_Fare_Prediction%'"

SEARCH_EXPERIMENTS = f"""
SELECT CAST(row_number() OVER (ORDER BY last_update_time DESC NULLS LAST, experiment_id) AS INTEGER) AS rank,
       experiment_id, name, last_update_time
FROM tracking_experiments WHERE lifecycle_stage = 'active' AND name LIKE {PREFIX_LIKE}"""

LATEST_EXPERIMENT = f"""
SELECT experiment_id, name, last_update_time FROM tracking_experiments
WHERE lifecycle_stage = 'active' AND name LIKE {PREFIX_LIKE}
ORDER BY last_update_time DESC NULLS LAST, experiment_id LIMIT 1"""

LATEST_RUN_PER_EXPERIMENT = """
SELECT experiment_id, run_id, start_time, status, runs FROM (
  SELECT experiment_id, run_id, start_time, status, count(*) OVER (PARTITION BY experiment_id) AS runs,
         row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) AS r
  FROM tracking_runs) WHERE r = 1"""

CURRENT_METRICS_CTE = """
cur AS (
  SELECT run_id, key, value, step, "timestamp", history FROM (
    SELECT run_id, key, value, step, "timestamp",
           count(DISTINCT (value, "timestamp", step)) OVER (PARTITION BY run_id, key) AS history,
           row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, "timestamp" DESC, value DESC) AS r
    FROM tracking_metrics) WHERE r = 1)"""

LATEST_METRIC_VALUES = f"WITH {CURRENT_METRICS_CTE} SELECT run_id, key, value, step, \"timestamp\", history FROM cur"

SEARCH_RUNS_WIDE = f"""
WITH {CURRENT_METRICS_CTE},
exps AS (SELECT experiment_id FROM tracking_experiments WHERE lifecycle_stage = 'active' AND name LIKE {PREFIX_LIKE})
SELECT CAST(row_number() OVER (ORDER BY r.start_time DESC, r.run_id) AS INTEGER) AS rank,
       r.run_id, r.experiment_id, r.status, r.start_time, r.end_time,
       (SELECT value FROM cur WHERE cur.run_id = r.run_id AND key = 'RMSE train') AS rmse_train,
       (SELECT value FROM cur WHERE cur.run_id = r.run_id AND key = 'R2 train') AS r2_train,
       (SELECT value FROM cur WHERE cur.run_id = r.run_id AND key = 'RMSE test') AS rmse_test,
       (SELECT value FROM cur WHERE cur.run_id = r.run_id AND key = 'R2 test') AS r2_test,
       (SELECT value FROM tracking_params p WHERE p.run_id = r.run_id AND key = 'n_epochs') AS params_n_epochs,
       (SELECT value FROM tracking_params p WHERE p.run_id = r.run_id AND key = 'lr') AS params_lr
FROM tracking_runs r WHERE r.experiment_id IN (SELECT experiment_id FROM exps)"""

RUN_LEADERBOARD = f"""
WITH {CURRENT_METRICS_CTE}
SELECT r.experiment_id, r.run_id, c.value AS r2_test,
       CAST(row_number() OVER (PARTITION BY r.experiment_id ORDER BY c.value DESC, r.start_time DESC, r.run_id) AS INTEGER) AS rank
FROM tracking_runs r JOIN cur c ON c.run_id = r.run_id AND c.key = 'R2 test'
WHERE r.status = 'FINISHED' AND NOT (CAST(c.value AS VARCHAR) = 'nan')"""

TYPED_PARAMS = r"""
SELECT run_id, key, value,
       CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(value) AS DOUBLE) END AS value_num,
       CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(value) AS DOUBLE) = floor(CAST(trim(value) AS DOUBLE))
                 AND isfinite(CAST(trim(value) AS DOUBLE)) END AS is_int
FROM tracking_params WHERE key IN ('n_epochs', 'lr')"""

EXPERIMENT_RUN_SUMMARY = """
SELECT e.experiment_id, e.name, count(r.run_id) AS runs,
       count(*) FILTER (WHERE r.status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE r.status IN ('FAILED', 'KILLED')) AS failed,
       count(*) FILTER (WHERE r.status IN ('RUNNING', 'SCHEDULED')) AS active,
       min(r.start_time) AS first_start, max(r.start_time) AS last_start
FROM tracking_experiments e LEFT JOIN tracking_runs r ON r.experiment_id = e.experiment_id
GROUP BY e.experiment_id, e.name"""

# Registry.
CURRENT_ALIASES_CTE = """
ca AS (
  SELECT a.name, a.alias, a.version, a.set_at,
         EXISTS (SELECT 1 FROM registry_versions v WHERE v.name = a.name AND v.version = a.version) AS "exists"
  FROM (SELECT name, alias, version, set_at,
               row_number() OVER (PARTITION BY name, alias ORDER BY set_at DESC, event_id DESC) AS r
        FROM registry_alias_events) a
  WHERE a.r = 1 AND a.version IS NOT NULL)"""

CURRENT_ALIASES = f'WITH {CURRENT_ALIASES_CTE} SELECT name, alias, version, set_at, "exists" FROM ca'

RESOLVE_ALIAS = f"""
WITH {CURRENT_ALIASES_CTE}
SELECT ca.name, ca.alias, ca.version,
       (SELECT any_value(run_id) FROM registry_versions v WHERE v.name = ca.name AND v.version = ca.version) AS run_id,
       (SELECT any_value(status) FROM registry_versions v WHERE v.name = ca.name AND v.version = ca.version) AS status
FROM ca WHERE ca.alias IN ('Champion', 'Challenger')"""

VERSION_METRICS_CTE = f"""{CURRENT_METRICS_CTE},
vm AS (SELECT v.name, v.version, v.run_id,
              (SELECT value FROM cur WHERE cur.run_id = v.run_id AND cur.key = 'R2 train') AS r2_train
       FROM registry_versions v)"""

VERSION_METRICS = f"WITH {VERSION_METRICS_CTE} SELECT name, version, run_id, r2_train FROM vm"

PROMOTE_CHALLENGERS = f"""
WITH {CURRENT_ALIASES_CTE}, {VERSION_METRICS_CTE},
d AS (
  SELECT ch.name, cp.version AS champion, ch.version AS challenger,
         (SELECT any_value(r2_train) FROM vm WHERE vm.name = ch.name AND vm.version = cp.version) AS champion_r2,
         (SELECT any_value(r2_train) FROM vm WHERE vm.name = ch.name AND vm.version = ch.version) AS challenger_r2
  FROM ca ch LEFT JOIN ca cp ON cp.name = ch.name AND cp.alias = 'Champion'
  WHERE ch.alias = 'Challenger'),
e AS (
  SELECT *, CASE WHEN champion IS NULL THEN 'no_champion'
                 WHEN champion_r2 IS NULL OR challenger_r2 IS NULL THEN 'missing_metric'
                 WHEN NOT (CAST(champion_r2 AS VARCHAR) = 'nan') AND NOT (CAST(challenger_r2 AS VARCHAR) = 'nan') AND champion_r2 > challenger_r2 THEN 'keep'
                 ELSE 'promote' END AS decision
  FROM d)
SELECT name, champion, challenger, champion_r2, challenger_r2, decision,
       CASE WHEN decision = 'no_champion' THEN NULL WHEN decision = 'promote' THEN challenger ELSE champion END AS champion_after,
       CASE WHEN decision = 'promote' THEN champion ELSE challenger END AS challenger_after
FROM e"""

REGISTRY_INTEGRITY_CHECK = f"""
WITH {CURRENT_ALIASES_CTE},
present AS (SELECT DISTINCT name, version FROM registry_versions),
top AS (SELECT name, max(version) AS top FROM present GROUP BY name)
SELECT 'version_without_run' AS kind, name, version, run_id AS detail FROM registry_versions v
WHERE NOT EXISTS (SELECT 1 FROM tracking_runs r WHERE r.run_id = v.run_id)
UNION ALL
SELECT 'version_without_model', name, version, NULL FROM registry_versions v
WHERE NOT EXISTS (SELECT 1 FROM registry_models m WHERE m.name = v.name)
UNION ALL
SELECT 'alias_to_missing_version', name, version, alias FROM ca WHERE NOT "exists"
UNION ALL
SELECT 'version_gap', t.name, CAST(g.version AS INTEGER), NULL
FROM top t, range(1, t.top + 1) g(version)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.name = t.name AND p.version = g.version)"""

REGISTRY_SNAPSHOT = f"""
WITH {CURRENT_ALIASES_CTE}, {VERSION_METRICS_CTE},
per AS (SELECT name, count(*) AS versions, max(version) AS latest_version,
               arg_max(creation_timestamp, version) AS latest_created
        FROM (SELECT DISTINCT ON (name, version) * FROM registry_versions) GROUP BY name),
s AS (
  SELECT m.name, coalesce(per.versions, 0) AS versions, per.latest_version, per.latest_created,
         (SELECT version FROM ca WHERE ca.name = m.name AND alias = 'Champion') AS champion,
         (SELECT version FROM ca WHERE ca.name = m.name AND alias = 'Challenger') AS challenger
  FROM registry_models m LEFT JOIN per ON per.name = m.name)
SELECT name, versions, latest_version, latest_created, champion, challenger,
       (SELECT any_value(r2_train) FROM vm WHERE vm.name = s.name AND vm.version = s.champion) AS champion_r2,
       (SELECT any_value(r2_train) FROM vm WHERE vm.name = s.name AND vm.version = s.challenger) AS challenger_r2
FROM s"""

DESCRIBE_MODELS = """
SELECT name,
       CASE WHEN name = 'ml_catalog.fare_models.nyc_taxi_fare' THEN 'This model predicts taxi fare in New York City'
            ELSE description END AS description,
       creation_timestamp, last_updated_timestamp
FROM registry_models"""

DESCRIBE_VERSIONS = f"""
WITH {VERSION_METRICS_CTE}
SELECT v.name, v.version, v.run_id,
       CASE WHEN vm.r2_train IS NOT NULL
            THEN 'This model used ANN Pytorch with R2 score is ' || CAST(vm.r2_train AS VARCHAR)
            ELSE v.description END AS description
FROM registry_versions v JOIN vm ON vm.name = v.name AND vm.version = v.version"""

_LATEST_RUN_CTE = f"""
exp AS (SELECT experiment_id FROM tracking_experiments WHERE lifecycle_stage = 'active' AND name LIKE {PREFIX_LIKE}
        ORDER BY last_update_time DESC NULLS LAST, experiment_id LIMIT 1),
run AS (SELECT r.experiment_id, r.run_id FROM tracking_runs r JOIN exp USING (experiment_id)
        ORDER BY r.start_time DESC, r.run_id LIMIT 1),
nv AS (SELECT coalesce(max(version), 0) + 1 AS version FROM registry_versions
       WHERE name = 'ml_catalog.fare_models.nyc_taxi_fare')"""

REGISTER_LATEST_RUN = f"""
WITH {_LATEST_RUN_CTE}
SELECT 'ml_catalog.fare_models.nyc_taxi_fare' AS name, CAST(nv.version AS INTEGER) AS version, run.run_id,
       'runs:/' || run.run_id || '/model' AS source, 'READY' AS status
FROM run, nv"""

CHAMPION_CHALLENGER_CYCLE = f"""
WITH {_LATEST_RUN_CTE}, {CURRENT_ALIASES_CTE}, {VERSION_METRICS_CTE},
champ AS (SELECT version FROM ca WHERE name = 'ml_catalog.fare_models.nyc_taxi_fare' AND alias = 'Champion'),
d AS (
  SELECT run.experiment_id, run.run_id, CAST(nv.version AS INTEGER) AS version,
         (SELECT version FROM champ) AS champion_before,
         (SELECT any_value(r2_train) FROM vm WHERE vm.name = 'ml_catalog.fare_models.nyc_taxi_fare'
                 AND vm.version = (SELECT version FROM champ)) AS champion_r2,
         (SELECT value FROM cur WHERE cur.run_id = run.run_id AND cur.key = 'R2 train') AS challenger_r2
  FROM run, nv),
e AS (
  SELECT *, CASE WHEN champion_before IS NULL THEN 'no_champion'
                 WHEN champion_r2 IS NULL OR challenger_r2 IS NULL THEN 'missing_metric'
                 WHEN NOT (CAST(champion_r2 AS VARCHAR) = 'nan') AND NOT (CAST(challenger_r2 AS VARCHAR) = 'nan') AND champion_r2 > challenger_r2 THEN 'keep'
                 ELSE 'promote' END AS decision FROM d)
SELECT experiment_id, run_id, version, champion_before, decision,
       CASE WHEN decision = 'no_champion' THEN NULL WHEN decision = 'promote' THEN version ELSE champion_before END AS champion_after,
       CASE WHEN decision = 'promote' THEN champion_before ELSE version END AS challenger_after
FROM e"""

FARE_LINE_MONTHLY_ERROR = f"""
WITH RECURSIVE {LINE_FIT_CTE},
s AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, fare_amount AS y,
             weight * distance_km + bias AS p FROM ct, fit WHERE split = 'test'),
t AS (SELECT *, avg(y) OVER (PARTITION BY month) AS ybar FROM s)
SELECT month, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, {_R2} AS r2 FROM t GROUP BY month"""

REGISTRY_ALIAS_HISTORY = """
WITH e AS (
  SELECT name, alias, event_id, version, set_at,
         CAST(row_number() OVER (PARTITION BY name, alias ORDER BY set_at, event_id) AS INTEGER) AS seq,
         lag(version) OVER (PARTITION BY name, alias ORDER BY set_at, event_id) AS previous_version,
         lead(set_at) OVER (PARTITION BY name, alias ORDER BY set_at, event_id) AS held_until
  FROM registry_alias_events)
SELECT name, alias, seq, event_id, version, previous_version, set_at, held_until,
       epoch_us(held_until - set_at) / 3.6e9 AS held_hours
FROM e"""

METRIC_HISTORY_CURVES = """
WITH p AS (SELECT DISTINCT run_id, key, step, "timestamp", value FROM tracking_metrics),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id, key ORDER BY step, "timestamp", value) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY run_id, key) AS points FROM p)
SELECT run_id, key, position, step, "timestamp", value, position = points AS is_current FROM o"""

BY_QUERY = {
    "metric_history_curves": METRIC_HISTORY_CURVES,
    "fare_line_monthly_error": FARE_LINE_MONTHLY_ERROR,
    "registry_alias_history": REGISTRY_ALIAS_HISTORY,
    "profile_columns": PROFILE_COLUMNS,
    "fare_histogram": FARE_HISTOGRAM,
    "log_fare_histogram": LOG_FARE_HISTOGRAM,
    "pickup_centroid": PICKUP_CENTROID,
    "pickup_density_grid": PICKUP_DENSITY_GRID,
    "distance_fare_bins": DISTANCE_FARE_BINS,
    "preview_trips": PREVIEW_TRIPS,
    "top_pickup_cells": TOP_PICKUP_CELLS,
    "fare_by_weekday_hour": FARE_BY_WEEKDAY_HOUR,
    "explore_trips_report": PROFILE_COLUMNS,
    "haversine_distance": HAVERSINE_DISTANCE,
    "local_time_parts": LOCAL_TIME_PARTS,
    "local_time_parts_zoned": LOCAL_TIME_PARTS_ZONED,
    "log_fare": LOG_FARE,
    "validate_trips": VALIDATE_TRIPS,
    "dedupe_trips": DEDUPE_TRIPS,
    "split_trips": SPLIT_TRIPS,
    "split_trips_exact": SPLIT_TRIPS_EXACT,
    "category_vocabulary": CATEGORY_VOCABULARY,
    "embedding_sizes": EMBEDDING_SIZES,
    "encode_categories": ENCODE_CATEGORIES,
    "trip_features": TRIP_FEATURES,
    "pack_features": PACK_FEATURES,
    "unpack_features": UNPACK_FEATURES,
    "normalize_numerics": NORMALIZE_NUMERICS,
    "fit_linear_gd": FIT_LINEAR_GD,
    "linear_training_history": LINEAR_TRAINING_HISTORY,
    "predict_linear": PREDICT_LINEAR,
    "linear_epoch_predictions": LINEAR_EPOCH_PREDICTIONS,
    "compare_predictions": COMPARE_PREDICTIONS,
    "evaluate_mean_baseline": EVALUATE_MEAN_BASELINE,
    "distance_fare_holdout": DISTANCE_FARE_HOLDOUT,
    "linear_kfold_cv": LINEAR_KFOLD_CV,
    "linear_rate_sweep": LINEAR_RATE_SWEEP,
    "save_linear_model": SAVE_LINEAR_MODEL,
    "score_trips_saved_model": SCORE_TRIPS_SAVED_MODEL,
    "infer_signature": INFER_SIGNATURE,
    "search_experiments": SEARCH_EXPERIMENTS,
    "latest_experiment": LATEST_EXPERIMENT,
    "latest_run_per_experiment": LATEST_RUN_PER_EXPERIMENT,
    "latest_metric_values": LATEST_METRIC_VALUES,
    "search_runs_wide": SEARCH_RUNS_WIDE,
    "run_leaderboard": RUN_LEADERBOARD,
    "typed_params": TYPED_PARAMS,
    "experiment_run_summary": EXPERIMENT_RUN_SUMMARY,
    "current_aliases": CURRENT_ALIASES,
    "resolve_alias": RESOLVE_ALIAS,
    "version_metrics": VERSION_METRICS,
    "promote_challengers": PROMOTE_CHALLENGERS,
    "registry_integrity_check": REGISTRY_INTEGRITY_CHECK,
    "registry_snapshot": REGISTRY_SNAPSHOT,
    "describe_models": DESCRIBE_MODELS,
    "describe_versions": DESCRIBE_VERSIONS,
    "register_latest_run": REGISTER_LATEST_RUN,
    "champion_challenger_cycle": CHAMPION_CHALLENGER_CYCLE,
}
