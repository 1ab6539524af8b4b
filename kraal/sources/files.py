"""Control files: CSV load lists read as all-string rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_LIST_COLUMNS = ("database", "tablename", "loadtype", "watermark", "is_active", "target_path")


def read_csv(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """A CSV file with a header, every column read as a string; an empty field reads as NULL.

    With ``columns`` the schema is fixed (all strings, in that order) instead of
    taken from the header, so no inference pass over the file is needed.
    """
    # Spaces are data here (' 1' is not an active flag), so nothing is trimmed.
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def read_load_list(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, LOAD_LIST_COLUMNS)
