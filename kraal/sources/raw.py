"""Reading the raw warehouse tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a local path or any Hadoop URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Business dates, landing times and file-name stamps of the warehouse are all UTC.
WAREHOUSE_TIME_ZONE = "UTC"


def use_warehouse_time_zone(spark: SparkSession) -> None:
    """Interpret timestamps in UTC, as every date rule of the warehouse (days, months, years) is stated."""
    if spark.conf.get("spark.sql.session.timeZone", None) != WAREHOUSE_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", WAREHOUSE_TIME_ZONE)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan a raw table; filters and column selections reach the Parquet scan."""
    use_warehouse_time_zone(spark)
    return spark.read.parquet(table_path(root, name))
