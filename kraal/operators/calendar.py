"""The day dimension built from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def southern_season(month: Column) -> Column:
    """Season of a month in the southern hemisphere: Summer Dec-Feb, Autumn Mar-May, Winter Jun-Aug, Spring Sep-Nov."""
    return (F.when(month.isin(12, 1, 2), F.lit("Summer")).when(month.isin(3, 4, 5), F.lit("Autumn"))
            .when(month.isin(6, 7, 8), F.lit("Winter")).otherwise(F.lit("Spring")))


def calendar(spark: SparkSession, start: dt.date | Column, end: dt.date | Column) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive: 1-based id, midnight timestamp, month,
    season and weekend flag (Saturday or Sunday)."""
    s = F.lit(start) if isinstance(start, dt.date) else start
    e = F.lit(end) if isinstance(end, dt.date) else end
    days = spark.range(1).select(F.explode(F.sequence(s.cast("date"), e.cast("date"))).alias("day"))
    return days.select(
        (F.datediff("day", s.cast("date")) + 1).cast("int").alias("date_id"),
        F.col("day").cast("timestamp").alias("date"),
        F.month("day").cast("int").alias("month"),
        southern_season(F.month("day")).alias("season"),
        F.dayofweek("day").isin(1, 7).alias("is_weekend"))


def calendar_like(days: DataFrame) -> DataFrame:
    """A calendar spanning the dates of an existing day table (its first day gets id 1)."""
    bounds = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).collect()[0]
    return calendar(days.sparkSession, bounds["lo"].date(), bounds["hi"].date())
