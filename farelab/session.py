"""Session helpers: where jobs may write, and a session for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and write their side tables below it, so every executor
    can read what another one wrote. On a local master with no setting, a
    fresh temporary folder is created and registered; on a cluster the
    setting is required, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="farelab-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/farelab/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | None = None, app: str = "farelab") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    n = cores or os.cpu_count() or 4
    return (
        SparkSession.builder.master(f"local[{n}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(max(4, n)))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``farelab`` importable in the Python workers of this application.

    Python tasks (Arrow-batched scorers and trainers) refer to this package's
    functions, so workers must be able to import it. The package is zipped
    once per application into a staging folder on the Spark driver (where
    ``addPyFile`` expects a local file) and distributed by Spark itself.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="farelab-pkg-")
    archive = os.path.join(staging, "farelab.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def write_table(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` as Parquet in a new folder below the checkpoint root and read it back, with its size known."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a frame reading it back (lineage cut).

    Used where a result is read several times and must not be recomputed in
    between -- reliably stored in shared storage, so a lost executor does not
    lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
