"""Keeping a copy of any source table up to date by the source's own update time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kraal.operators.current import latest_saves
from kraal.plans.ingest import AUDIT_SCHEMA, ingest
from kraal.sources.landing import publish_landing
from kraal.sources.tables import RunTable, read_existing


def landed_schema(source: DataFrame) -> T.StructType:
    """Schema of a table's landed JSON: as in the source, but times are epoch milliseconds."""
    return T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
                         for f in source.schema])


def load_changes(spark: SparkSession, load_list: DataFrame, name: str, source: DataFrame, key: str, base: str,
                 run_ts: dt.datetime, batch_id: int) -> DataFrame:
    """Bring the copy of a source table under ``base`` up to date; returns it, deleted rows included.

    The table needs no built-in description. Its load-list entry says whether to take it in full or
    what was saved since the last successful run, and by which column. That must be the source's
    update time: late rows, edits and rows marked as deleted then all arrive. Each run lands as JSON
    lines, which SQL users find as the table ``landed_<name>``. The watermark moves on only once the
    new copy is written, so a run that fails is made up for by the next one, and repeating a run
    changes nothing.
    """
    audit_path = f"{base}/audit"
    audit = read_existing(spark, audit_path, AUDIT_SCHEMA)
    entry = load_list.where(F.col("tablename") == name)
    report = ingest(spark, entry, spark.createDataFrame([], AUDIT_SCHEMA) if audit is None else audit,
                    {name: source}, f"{base}/landing", run_ts, batch_id, log=False)
    copy = RunTable(spark, f"{base}/{name}", source.schema)
    folder = report.where("status = 'SUCCESS'").first()
    if folder is None:
        return copy.read()
    schema = landed_schema(source)
    publish_landing(spark, f"landed_{name}", f"{base}/landing/{name}", schema)
    landed = spark.read.schema(schema).json(folder["landing_path"]).select(*(
        F.timestamp_millis(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in source.schema))
    if folder["loadtype"] == "increment":
        landed = latest_saves(copy.read().unionByName(landed), key, entry.first()["watermark"])
    copy.write(landed, batch_id)
    report.coalesce(1).write.mode("append").parquet(audit_path)
    return copy.read()
