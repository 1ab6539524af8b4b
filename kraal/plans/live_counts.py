"""Incident counts for the dashboard, adjusted by what each landed batch changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kraal.plans.common import raw
from kraal.plans.history import landed_order
from kraal.session import run_folder
from kraal.sources.tables import HistoryTable, RunTable
from kraal.specs import FACT_INCIDENTS

CELL = ("zone_id", "incident_type", "outcome")
_CELL_FIELDS = [T.StructField("zone_id", T.LongType()), T.StructField("incident_type", T.StringType()), T.StructField("outcome", T.StringType())]
COUNTS = T.StructType([*_CELL_FIELDS, T.StructField("incidents", T.LongType())])
#: The latest version of each incident; its cell counts only if the incident has a day.
VERSIONS = T.StructType([T.StructField("incident_id", T.LongType()), T.StructField("landed_at", T.TimestampType()),
                         T.StructField("batch_id", T.LongType()), T.StructField("has_day", T.BooleanType()), *_CELL_FIELDS])
CHANGES = T.StructType([T.StructField("batch_id", T.LongType()), *_CELL_FIELDS, T.StructField("incidents_before", T.LongType()),
                        T.StructField("incidents", T.LongType())])


class IncidentCounts:
    """Clean current incidents per zone, type and outcome, stored under ``base`` and kept up to date by batch.

    A refresh reads the new batches, the stored versions in the key ranges that they touch, and the stored
    counts, but never all incidents. Its parts are written in this order: the changes, the counts, and last the
    versions, whose log marks the batches as done. A refresh that stops in between is repeated from
    the counts that belong to the stored versions, so that nothing counts twice.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.changes_path = spark, f"{base}/changes"
        self.versions = HistoryTable(spark, f"{base}/versions", VERSIONS)
        self.counts = RunTable(spark, f"{base}/counts", COUNTS)

    def read(self) -> DataFrame:
        """The counts after the last refresh; cells without incidents are left out."""
        return self.counts.read().where("incidents > 0")

    def changes(self) -> DataFrame:
        """For each batch, the counts that it changed, before and after it."""
        if not self.versions.merged_batches():
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(self.changes_path).select(*CHANGES.names)

    def refresh(self, batches: DataFrame) -> int:
        """Apply all landed batches that are not yet counted; returns their number.

        Per incident and batch the greatest row counts. Rows older than the stored version of their
        incident change nothing.
        """
        done = self.versions.merged_batches()
        new = [batch for batch, _ in landed_order(batches) if batch not in done]
        if not new:
            return 0
        rows = batches if not done else batches.where(F.col("batch_id").isin(new))
        others = [c for c in FACT_INCIDENTS.columns if c != "incident_id"]
        incoming = (rows.where("incident_id is not null").groupBy("incident_id", "landed_at", "batch_id").agg(F.max(F.struct(*others)).alias("row"))
                    .select("incident_id", "landed_at", "batch_id", F.col("row.date_id").isNotNull().alias("has_day"), *(f"row.{c}" for c in CELL)))
        touched = self.versions.slices(incoming)
        known = self.versions.read_current(touched)
        place, cell = F.struct("landed_at", "batch_id"), F.when(F.col("has_day"), F.struct(*CELL))
        per_key = Window.partitionBy("incident_id")
        stored_at = F.max(F.when(~F.col("new"), place)).over(per_key)
        timeline = (known.withColumn("new", F.lit(False)).unionByName(incoming.withColumn("new", F.lit(True)))
                    .withColumn("stored_at", stored_at).where(~F.col("new") | F.col("stored_at").isNull() | (place > F.col("stored_at"))))
        in_order = per_key.orderBy("landed_at", "batch_id")
        steps = timeline.select("*", cell.alias("cell"), F.lag(cell).over(in_order).alias("left"), F.lead("batch_id").over(in_order).isNull().alias("latest"))

        moves = F.array(F.struct(F.col("cell").alias("cell"), F.lit(1).alias("n")), F.struct(F.col("left").alias("cell"), F.lit(-1).alias("n")))
        moved = (steps.where(F.col("new") & ~F.col("cell").eqNullSafe(F.col("left"))).select("landed_at", "batch_id", F.explode(moves).alias("move"))
                 .where("move.cell is not null").groupBy("landed_at", "batch_id", "move.cell").agg(F.sum("move.n").alias("n")).where("n != 0")
                 .select("landed_at", "batch_id", "cell.*", "n"))
        before = self._counts_of(self.versions.last_batch()).select(F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("long").alias("batch_id"), *CELL, F.col("incidents").alias("n"))
        so_far = F.sum("n").over(Window.partitionBy(*CELL).orderBy(F.asc_nulls_first("landed_at"), "batch_id").rowsBetween(Window.unboundedPreceding, 0))
        changed = before.unionByName(moved).withColumn("incidents", so_far).where("batch_id is not null")
        folder = f"{self.changes_path}/first={new[0]}"
        changed.select("batch_id", *CELL, (F.col("incidents") - F.col("n")).alias("incidents_before"), "incidents").write.mode("overwrite").parquet(folder)
        written = self.spark.read.schema(CHANGES).parquet(folder).select(*CELL, (F.col("incidents") - F.col("incidents_before")).alias("n"))
        self.counts.write(before.select(*CELL, "n").unionByName(written).groupBy(*CELL).agg(F.sum("n").alias("incidents")), new[-1])
        self.versions.write(steps.where("latest").select(*VERSIONS.names), new, touched)
        return len(new)

    def _counts_of(self, batch_id: int | None) -> DataFrame:
        """The counts as of a batch, which a stopped refresh may have left behind the latest ones."""
        run = self.counts.runs().where((F.col("status") == "SUCCESS") & (F.col("batch_id") == batch_id)).orderBy(F.desc("written_at")).first() if batch_id is not None else None
        return self.spark.read.schema(COUNTS).parquet(run["path"]) if run else self.spark.createDataFrame([], COUNTS)


def incremental_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The counts that each landed batch changed: first the backlog in one pass, then the newest batch on its own."""
    batches = raw(spark, root, FACT_INCIDENTS.raw_table)
    counts = IncidentCounts(spark, run_folder(spark, "live-counts"))
    last = batches.agg(F.max(F.struct("landed_at", "batch_id")).alias("last")).first()["last"]
    if last:
        counts.refresh(batches.where(F.col("batch_id") != last["batch_id"]))
        counts.refresh(batches)
    return counts.changes()


INCREMENTAL_MART_REFRESH_SQL = """
WITH b AS (SELECT DISTINCT landed_at, batch_id FROM incident_batches),
v AS (SELECT incident_id, landed_at, batch_id, date_id, zone_id, incident_type, outcome,
             lead(landed_at) OVER w AS next_at, lead(batch_id) OVER w AS next_batch
      FROM (SELECT *, row_number() OVER (PARTITION BY incident_id, landed_at, batch_id ORDER BY date_id DESC NULLS LAST, date DESC NULLS LAST,
                 zone_id DESC, incident_type DESC, animals_involved DESC, outcome DESC NULLS LAST, animals DESC NULLS LAST) AS r
            FROM incident_batches WHERE incident_id IS NOT NULL) WHERE r = 1
      WINDOW w AS (PARTITION BY incident_id ORDER BY landed_at, batch_id)),
moves AS (SELECT landed_at, batch_id, zone_id, incident_type, outcome, 1 AS n FROM v WHERE date_id IS NOT NULL
          UNION ALL SELECT next_at, next_batch, zone_id, incident_type, outcome, -1 FROM v WHERE date_id IS NOT NULL AND next_at IS NOT NULL),
net AS (SELECT landed_at, batch_id, zone_id, incident_type, outcome, sum(n) AS n FROM moves GROUP BY ALL HAVING sum(n) <> 0)
SELECT batch_id, zone_id, incident_type, outcome, CAST(total - n AS BIGINT) AS incidents_before, CAST(total AS BIGINT) AS incidents
FROM (SELECT *, sum(n) OVER (PARTITION BY zone_id, incident_type, outcome ORDER BY landed_at, batch_id) AS total FROM net)"""
