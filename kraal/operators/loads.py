"""Load-list decisions, watermarks and audit-log summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Watermark used when a table has never been loaded successfully.
NEVER_LOADED = dt.datetime(1900, 1, 1)
LOAD_MODES = ("full", "increment")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def never() -> Column:
    return F.lit(NEVER_LOADED).cast("timestamp")


def classify_entries(load_list: DataFrame) -> DataFrame:
    """Each load-list entry: active only when ``is_active`` is exactly '1'; load type compared in lower case.

    Fields are read by name. ``decision`` is 'inactive', 'full', 'increment' or
    'rejected'; an increment names its watermark column (empty text counts as none).
    """
    active = F.coalesce(F.col("is_active") == "1", F.lit(False))
    mode = F.lower("loadtype")
    decision = (F.when(~active, F.lit("inactive"))
                .when(mode.isin(*LOAD_MODES), mode)
                .otherwise(F.lit("rejected")))
    return (load_list.select("tablename", active.alias("active"), mode.alias("load_mode"),
                             decision.alias("decision"), "watermark")
            .select("tablename", "active", "load_mode", "decision",
                    F.when((F.col("decision") == "increment") & (F.col("watermark") != ""), F.col("watermark"))
                    .alias("watermark_column")))


def safe_watermarks(audit: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Per table, the largest high watermark of a successful load (optionally loaded before a time)."""
    ok = F.col("status") == "SUCCESS"
    if before is not None:
        ok = ok & (F.col("load_timestamp") < F.lit(before).cast("timestamp"))
    return audit.where(ok).groupBy("tablename").agg(F.max("high_watermark").alias("safe_watermark"))


def watermark_pairs(load_list: DataFrame, audit: DataFrame) -> DataFrame:
    """Per load-list table: the latest load time of any status beside the safe successful high watermark."""
    tables = load_list.select("tablename").distinct()
    as_written = audit.groupBy("tablename").agg(F.max("load_timestamp").alias("as_written_watermark"))
    return (tables.join(as_written, "tablename", "left").join(safe_watermarks(audit), "tablename", "left")
            .select("tablename", F.coalesce("as_written_watermark", never()).alias("as_written_watermark"),
                    F.coalesce("safe_watermark", never()).alias("safe_watermark")))


def audit_summary(audit: DataFrame) -> DataFrame:
    """Per table: attempts by status, rows landed by successful loads, and the last success."""
    rows = audit.distinct()
    status = F.col("status")
    ok = status == "SUCCESS"
    return (rows.groupBy("tablename")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 _count_if(ok).alias("successes"),
                 _count_if(status == "FAILED").alias("failures"),
                 _count_if(status == "STARTED").alias("stopped"),
                 _count_if(~F.coalesce(status.isin("SUCCESS", "FAILED", "STARTED"), F.lit(False))).alias("unknown"),
                 F.coalesce(F.sum(F.when(ok, F.col("record_count"))), F.lit(0)).cast("bigint").alias("rows_landed"),
                 F.max(F.when(ok, F.col("load_timestamp"))).alias("last_success"),
                 F.max(F.when(ok, F.col("high_watermark"))).alias("last_high_watermark")))


def restart_points(audit: DataFrame) -> DataFrame:
    """Tables whose latest attempt did not succeed, with where their next load must resume."""
    rows = audit.distinct()
    latest = rows.groupBy("tablename").agg(
        F.max(F.struct("load_timestamp", "batch_id", "status")).alias("_last"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("high_watermark"))).alias("_safe"))
    return (latest.where(~F.coalesce(F.col("_last.status") == "SUCCESS", F.lit(False)))
            .select("tablename", F.col("_last.status").alias("last_status"),
                    F.col("_last.load_timestamp").alias("last_attempt"),
                    F.col("_last.batch_id").alias("last_batch_id"),
                    F.coalesce("_safe", never()).alias("resume_from")))


def failure_causes(audit: DataFrame) -> DataFrame:
    """Failed attempts grouped by table and the first line of their message."""
    first_line = F.regexp_replace(F.substring_index(F.col("message"), "\n", 1), r"(?U)^\s+|\s+$", "")
    cause = F.when(F.col("message").isNull() | (first_line == ""), F.lit("(none)")).otherwise(first_line)
    return (audit.distinct().where(F.col("status") == "FAILED")
            .groupBy("tablename", cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("failures"), F.min("load_timestamp").alias("first_seen"),
                 F.max("load_timestamp").alias("last_seen")))


def extract_since(source: DataFrame, column: str, since: dt.datetime | None) -> DataFrame:
    """Rows strictly after ``since`` on ``column`` (all rows when ``since`` is None).

    The predicate is a plain column comparison, so Parquet and JDBC sources
    evaluate it at the source; equal and NULL values are left out.
    """
    if since is None:
        return source
    return source.where(F.col(column) > F.lit(since).cast("timestamp"))
