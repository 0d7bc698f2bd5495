"""farelab: a Spark-native taxi-fare regression workflow.

Trips are read, profiled, cleaned, split, turned into features, used to fit a
gradient-descent line and an embedding network, scored, evaluated, logged as
runs and promoted through a model registry -- every step as a Spark job whose
rows stay on the executors.

Subpackages:

* ``sources``   -- table readers, the fixed trip schema and CSV ingestion
* ``functions``  -- column expressions (distance, local time, hashing, parsing)
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, splits,
  profiles, features, ranking, merges)
* ``models``     -- the distance-fare line, the embedding network and their
  storage
* ``tracking``   -- run tracking tables (experiments, runs, params, metrics)
* ``registry``   -- model registry tables (models, versions, alias events)
* ``streaming``  -- Structured Streaming ingestion, windows and scoring
* ``plans``      -- end-to-end jobs, one function per named query, each taking
  ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
