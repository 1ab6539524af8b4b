"""What late, failed and revised loads change in facts: restated figures, and repairs of days and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kraal.functions.typing import null_safe_differs
from kraal.specs import BATCH_ORDER, FACT_INCIDENTS, TableSpec


def restated_months(batches: DataFrame, days_after: int = 7) -> DataFrame:
    """Incidents and arrests per month as first reported, ``days_after`` days after its end, and as known now.

    Each version of an incident is in force from its landing until the next one lands. An incident counts in
    the month of its date, so a revised date moves it: it is ``removed`` from one month and ``added`` to another.
    """
    others = [c for c in FACT_INCIDENTS.columns if c != "incident_id"]
    landed = (batches.where("incident_id IS NOT NULL").groupBy("incident_id", *BATCH_ORDER)
              .agg(F.max(F.struct(*others)).alias("row")))
    in_order = Window.partitionBy("incident_id").orderBy(*BATCH_ORDER)
    month = F.trunc(F.to_date("row.date"), "month")
    reported_at = F.date_add(F.add_months(month, 1), days_after).cast("timestamp")
    versions = (landed.select("incident_id", "landed_at", "row", F.lead("landed_at").over(in_order).alias("until"),
                              F.lead("batch_id").over(in_order).isNull().alias("now"))
                .where("row.date_id IS NOT NULL AND row.date IS NOT NULL"))
    arrested = F.coalesce(F.col("row.outcome") == "Arrested", F.lit(False))
    then = (F.col("landed_at") <= reported_at) & (F.col("until").isNull() | (F.col("until") > reported_at))
    states = (versions.select("incident_id", month.alias("month"), then.alias("then"), "now", arrested.alias("arrested"))
              .groupBy("incident_id", "month")
              .agg(F.max("then").alias("then"), F.max("now").alias("now"),
                   F.max(F.col("then") & F.col("arrested")).alias("arrested_then"), F.max(F.col("now") & F.col("arrested")).alias("arrested_now")))
    return (states.where("then OR now").groupBy(F.date_format("month", "yyyy-MM").alias("month"))
            .agg(F.count_if("then").alias("reported"), F.count_if("now").alias("current"),
                 F.count_if(F.expr("now AND NOT then")).alias("added"), F.count_if(F.expr("then AND NOT now")).alias("removed"),
                 F.count_if("arrested_then").alias("arrested_reported"), F.count_if("arrested_now").alias("arrested_current")))


def judge_days(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current facts with the calendar's entry for their true day, ``true_day``, and whether their own is ``defective``.

    The true day is that of ``date`` or, without one, the day that the calendar gives ``date_id``. ``true_day`` is
    NULL if the calendar lacks that day. Of several entries for a day the smallest id counts.
    """
    known = calendar.where("date_id IS NOT NULL AND date IS NOT NULL")
    by_id = known.groupBy("date_id").agg(F.min(F.to_date("date")).alias("id_day"))
    by_day = known.groupBy(F.to_date("date").alias("day")).agg(F.min(F.struct("date_id", "date")).alias("true_day"))
    placed = current.join(by_id, "date_id", "left").withColumn("day", F.coalesce(F.to_date("date"), "id_day"))
    defective = F.expr("date IS NULL OR date_id IS NULL OR true_day IS NULL OR NOT id_day <=> day")
    return placed.join(by_day, "day", "left").select(*current.columns, "true_day", defective.alias("defective"))


def lost_or_stale(stored: DataFrame, right: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows of ``right`` that ``stored`` lacks (problem ``lost``) or holds with other values (``stale``).

    Both are histories; only their current rows with a key are compared, NULL equal to NULL.
    """
    def current(history: DataFrame, name: str) -> DataFrame:
        rows = history.where(F.col("is_current") & F.col(spec.key).isNotNull())
        return rows.select(spec.key, F.struct(*history.columns).alias(name))

    pairs = current(right, "r").join(current(stored, "s"), spec.key, "left")
    problem = F.when(F.col("s").isNull(), "lost").when(null_safe_differs("s", "r", spec.tracked), "stale")
    return pairs.select(problem.alias("problem"), "r.*").where("problem IS NOT NULL")


def with_repairs(stored: DataFrame, problems: DataFrame, spec: TableSpec) -> DataFrame:
    """The stored history with the rows of ``lost_or_stale`` added, and the stale rows expired when those began."""
    joins = F.col("is_current") & F.col(spec.key).isNotNull()
    begun = problems.where("problem = 'stale'").select(spec.key, F.col("InsertedDate").alias("begun"))
    current = stored.where(joins).join(begun, spec.key, "left").withColumns({
        "is_current": F.col("begun").isNull(), "ModifiedDate": F.coalesce("begun", "ModifiedDate")})
    return (stored.where(~joins).unionByName(current.select(*stored.columns))
            .unionByName(problems.select(*stored.columns)))
