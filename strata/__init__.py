"""strata: Spark-native analytics for tables, event logs, text and MLlib models.

Every public job is a function from DataFrames (or a SparkSession plus paths)
to DataFrames. Work is declared with the DataFrame and SQL APIs so Catalyst can
push filters into scans, prune columns and choose join strategies; Python only
runs where MLlib or a streaming sink needs it.

Subpackages
-----------
sources    reading and writing files, tables and databases
functions  column expressions (time, text, numeric rules)
operators  reusable DataFrame -> DataFrame operators
plans      end-to-end jobs over the listen log, flights, passengers, ...
ml         MLlib pipelines, evaluation and tuning
streaming  Structured Streaming jobs over arriving log files
"""

__all__ = ["session"]
