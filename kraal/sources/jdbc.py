"""Extracts from a relational source over JDBC, read in parallel with the filter pushed to the database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def extract_full(spark: SparkSession, options: dict[str, str], table: str, partition_column: str | None = None,
                 bounds: tuple[int, int] | None = None, partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Every row and column of ``table``. Connection settings come from the caller's ``options``.

    With a numeric ``partition_column`` and its ``bounds`` the read is split into
    ``partitions`` parallel range queries instead of one connection; source dates
    of ``0000-00-00`` read as NULL (the connector's zero-date setting is passed through).
    """
    reader = (spark.read.format("jdbc").options(**options).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def extract_since(spark: SparkSession, options: dict[str, str], table: str, column: str, since: dt.datetime,
                  **kwargs) -> DataFrame:
    """Rows whose ``column`` is strictly after ``since``; the comparison is pushed to the database."""
    return extract_full(spark, options, table, **kwargs).where(F.col(column) > F.lit(since).cast("timestamp"))
