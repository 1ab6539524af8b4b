"""Warehouse tables on plain Parquet: create, replace, stage, publish and run-versioned history.

Parquet tables have no ``MERGE`` or in-place update, and a table cannot be
overwritten while it is being read. Tables that change are therefore written
to a new folder per run, and a small run log (itself an append-only Parquet
table) records which runs finished. Readers take the latest finished run, so
a failed or interrupted run never exposes partial data.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])


def read_existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Rows stored under a path, or None if there is no such path; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def log_entries(spark: SparkSession, entries: list[tuple], schema: T.StructType) -> DataFrame:
    """A few log entries as rows.

    They reach Spark as an Arrow table, which needs no Python workers, so that writing a log costs little beside its run.
    """
    if not entries:
        return spark.createDataFrame([], schema)
    columns = [pa.array(values) for values in zip(*entries)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def _new_run_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class RunTable:
    """A table written in full by each run, with readers pinned to the last successful run."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema

    @property
    def log_path(self) -> str:
        return f"{self.base}/_runs"

    def runs(self) -> DataFrame:
        log = read_existing(self.spark, self.log_path, RUN_LOG_SCHEMA)
        return self.spark.createDataFrame([], RUN_LOG_SCHEMA) if log is None else log

    def latest(self):
        """Row of the latest successful run, or None (remembered until this table writes again)."""
        if not hasattr(self, "_latest"):
            rows = (self.runs().where(F.col("status") == "SUCCESS")
                    .orderBy(F.desc("written_at"), F.desc("run_id")).limit(1).collect())
            self._latest = rows[0] if rows else None
        return self._latest

    def last_batch(self):
        run = self.latest()
        return None if run is None else run["batch_id"]

    def merged_batches(self) -> set[int]:
        """Batch ids of all successful runs."""
        return {row["batch_id"] for row in self.runs().where(F.col("status") == "SUCCESS").select("batch_id").distinct().collect()}

    def read(self) -> DataFrame:
        """Rows of the latest successful run; an empty table (with the schema) before the first."""
        run = self.latest()
        if run is None:
            if self.schema is None:
                raise FileNotFoundError(f"no successful run under {self.base}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(run["path"])

    def sql(self) -> str:
        """SQL that returns the rows as of now, whatever later runs write."""
        return f"SELECT * FROM parquet.`{self.latest()['path']}`"

    def write(self, df: DataFrame, batch_id: int | None = None) -> str:
        """Write ``df`` as a new run, then mark it successful. Returns the run folder."""
        run_id = _new_run_id()
        path = f"{self.base}/runs/{run_id}"
        counted = Observation(f"rows_{run_id}")
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self._log(run_id, path, "SUCCESS", batch_id, int(counted.get["rows"]))
        if hasattr(self, "_latest"):
            del self._latest
        return path

    def _log(self, run_id, path, status, batch_id, rows):
        batches = batch_id if isinstance(batch_id, list) else [batch_id]
        self._log_all([(run_id, path, status, batch, rows) for batch in batches])

    def _log_all(self, runs: list[tuple]) -> None:
        """Add runs to the log, in one write and with rising times."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [(*run, (now + dt.timedelta(microseconds=place)).astimezone(dt.timezone.utc)) for place, run in enumerate(runs)]
        log_entries(self.spark, entries, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Create an empty typed Parquet table if it does not exist yet."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{where}")


def replace_rows(df: DataFrame, table: RunTable, batch_id: int | None = None) -> str:
    """Replace a table's rows by a query result. A failure leaves the previous run readable."""
    return table.write(df, batch_id)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging result under a name for SQL steps; drop it with ``unstage``."""
    df.createOrReplaceTempView(name)
    return df


def unstage(spark: SparkSession, name: str) -> None:
    spark.catalog.dropTempView(name)


def publish(df: DataFrame, path: str, refresh: bool = True) -> str:
    """Store a mart as a new run and switch readers to it; returns the folder that holds its rows.

    Without ``refresh`` an existing mart is left as it is. A failed write leaves the previous run
    readable. Read the mart with ``published``.
    """
    mart = RunTable(df.sparkSession, path)
    return mart.write(df) if refresh or mart.latest() is None else mart.latest()["path"]


def published(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a published mart."""
    return RunTable(spark, path).read()


PARTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("slice", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("whole", T.BooleanType()),
])
#: Keys that share their upper bits lie in one slice: 2 to this power.
SLICE_BITS = 20


class HistoryTable(RunTable):
    """Keyed rows of which a run rewrites only the slices that it touches.

    A slice is a range of keys; rows without a key have one of their own. Each run writes
    ``runs/run=<id>/is_current=<true or false>/slice=<n>``: the current rows of the slices that it touched, in
    full, and the rows that it expired. Expired rows never change again, so the table is the latest run of
    each slice's current rows plus the expired rows of every run. A small table of parts says which run
    wrote which slice; a run counts only once the run log marks it successful. Tables without a column
    ``is_current`` have current rows only. The first column is the key, a whole number.
    """

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, slice_bits: int = SLICE_BITS):
        super().__init__(spark, base, schema)
        self.key, self.slice_bits = schema.names[0], slice_bits
        self._known: _Parts | None = None
        self._written: set[str] = set()

    @property
    def runs_path(self) -> str:
        return f"{self.base}/runs"

    @property
    def parts_path(self) -> str:
        return f"{self.base}/_parts"

    def slices(self, rows: DataFrame) -> set[int | None]:
        """Slices that hold the keys of some rows."""
        return {row[0] for row in rows.select(self._slice()).distinct().collect()}

    def within(self, slices: set[int | None]) -> Column:
        """Whether a row's key lies in one of the slices."""
        numbers = [part for part in slices if part is not None]
        return F.coalesce(self._slice().isin(numbers), F.lit(None in slices))

    def _slice(self) -> Column:
        return F.shiftright(F.col(self.key).cast("bigint"), self.slice_bits)

    def _parts(self) -> _Parts:
        """What successful runs have written; remembered, so that a series of merges reads the logs once."""
        if self._known is None:
            order = self.runs().where(F.col("status") == "SUCCESS").orderBy("written_at", "run_id").collect()
            parts: dict[str, list] = {run["run_id"]: [] for run in order}
            stored = read_existing(self.spark, self.parts_path, PARTS_SCHEMA)
            for part in stored.collect() if stored else []:
                if part["run_id"] in parts:
                    parts[part["run_id"]].append(part)
            self._known = _Parts({run["batch_id"] for run in order})
            for run_id, own in parts.items():
                self._known.add(run_id, own)
        return self._known

    def merged_batches(self) -> set[int]:
        return self._parts().batches

    def read(self, slices: set[int | None] | None = None) -> DataFrame:
        """All rows as of the latest successful run, by whichever writer; of the given slices only if there are any."""
        self._known = None
        return self._scan(self._parts().folders(slices))

    def read_current(self, slices: set[int | None] | None = None) -> DataFrame:
        """Current rows, of the given slices only if there are any: the input of the next merge."""
        current = self._parts().current
        return self._scan([_folder(run, True, part) for part, run in current.items() if slices is None or part in slices])

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.runs_path)
        return reader.parquet(*(f"{self.runs_path}/{folder}" for folder in folders)).select(*self.schema.names)

    def sql(self) -> str:
        """SQL that returns the rows as of now, whatever later runs write."""
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema)
        folders = self._parts().folders()
        if not folders:
            return f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`' for f in self.schema)} WHERE false"
        names = ", ".join(f"'{folder}'" for folder in folders)
        place = f"concat('run=', run, '/is_current=', is_current, '/slice=', coalesce(CAST(slice AS STRING), '{_NO_VALUE}'))"
        return f"SELECT {columns} FROM parquet.`{self.runs_path}` WHERE {place} IN ({names})"

    def write(self, df: DataFrame, batch_id: int | list[int] | None = None, slices: set[int | None] | None = None) -> str:
        """Write one run: the current rows of ``slices`` after it (of all slices, if not given) and the rows it expired.

        Several batches that were merged together are marked as done together.
        """
        return self._store(df, batch_id, set(self._parts().current) if slices is None else slices, False)

    def write_each(self, df: DataFrame, batches: list[int], slices: set[int | None]) -> None:
        """Write one run for each of several batches, in their order, which were merged in one pass.

        The run of a batch holds the rows that it expired, by ``expired_by``; the last run also holds the current
        rows of ``slices`` after all of them. The runs are written together and marked done together.
        """
        known, first, spark = self._parts(), _new_run_id(), self.spark
        runs = {batch: f"{first}-{batch}" for batch in batches}
        folder = ["run", "is_current", "slice"]
        # Small parts lie side by side in many tasks; the current rows of a slice may take several files.
        tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        share = F.when(F.col("is_current"), F.pmod(F.xxhash64(*self.schema.names), F.lit(8)))
        run = F.concat(F.lit(f"{first}-"), F.coalesce("expired_by", F.lit(batches[-1])).cast("string"))
        (df.withColumns({"run": run, "slice": self._slice()}).select(*self.schema.names, "run", "slice").repartition(tasks, *folder, share)
         .write.mode("append").partitionBy(*folder).parquet(self.runs_path))
        partitions = T.StructType([T.StructField("run", T.StringType()), *(f for f in PARTS_SCHEMA if f.name in folder)])
        written = spark.read.schema(partitions).option("basePath", self.runs_path).parquet(f"{self.runs_path}/run={first}-*")
        parts = [(*row, False) for row in written.groupBy(*folder).count().collect()]
        parts += [(runs[batches[-1]], True, part, 0, False) for part in slices - {part for _, is_current, part, *_ in parts if is_current}]
        log_entries(spark, parts, PARTS_SCHEMA).coalesce(1).write.mode("append").parquet(self.parts_path)
        own: dict[str, list] = {run_id: [] for run_id in runs.values()}
        for part in parts:
            own[part[0]].append(dict(zip(PARTS_SCHEMA.names, part)))
        self._log_all([(run_id, f"{self.runs_path}/run={run_id}", "SUCCESS", batch, sum(part["rows"] for part in own[run_id]))
                       for batch, run_id in runs.items()])
        known.batches.update(batches)
        for run_id, held in own.items():
            known.add(run_id, held)
        self._written.update(own)
        if hasattr(self, "_latest"):
            del self._latest

    def rewrite(self, df: DataFrame, batch_id: int | list[int] | None, slices: set[int | None]) -> str:
        """Write one run that replaces all rows of ``slices``, expired ones too."""
        return self._store(df, batch_id, slices, True)

    def _store(self, df: DataFrame, batch_id: int | list[int] | None, replaced: set[int | None], whole: bool) -> str:
        known, run_id = self._parts(), _new_run_id()
        path = f"{self.runs_path}/run={run_id}"
        sided = df if "is_current" in df.columns else df.withColumn("is_current", F.lit(True))
        (sided.withColumn("slice", self._slice()).hint("rebalance", "is_current", "slice")
         .write.mode("errorifexists").partitionBy("is_current", "slice").parquet(path))
        partitions = T.StructType([f for f in PARTS_SCHEMA if f.name in ("is_current", "slice")])
        counts = self.spark.read.schema(partitions).parquet(path).groupBy("is_current", "slice").count().collect()
        parts = [(run_id, row["is_current"], row["slice"], row["count"], whole) for row in counts]
        emptied = replaced - {row["slice"] for row in counts if row["is_current"]}
        parts += [(run_id, True, part, 0, whole) for part in emptied]
        log_entries(self.spark, parts, PARTS_SCHEMA).coalesce(1).write.mode("append").parquet(self.parts_path)
        self._log(run_id, path, "SUCCESS", batch_id, sum(row["count"] for row in counts))
        known.batches.update(batch_id if isinstance(batch_id, list) else [batch_id])
        known.add(run_id, [dict(zip(PARTS_SCHEMA.names, part)) for part in parts])
        self._written.add(run_id)
        if hasattr(self, "_latest"):
            del self._latest
        return path

    def compact(self) -> None:
        """Fold the parts of all runs into one run, one file set for each slice.

        The new run stands beside the others until the run log names it; from then on readers use it alone. A
        compaction that stops before that changes nothing. ``remove_replaced`` frees the space.
        """
        rows = self.read()
        self._store(rows, self.last_batch(), set(), True)

    def remove_replaced(self) -> int:
        """Delete the runs that this object wrote and no reader needs any more; returns their number.

        Call it when no query that was started before the last compaction is still running.
        """
        unused = self._written - self._parts().runs()
        for run_id in unused:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.runs_path}/run={run_id}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written -= unused
        return len(unused)


#: Folder name of a partition without a value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _folder(run_id: str, is_current: bool, part: int | None) -> str:
    return f"run={run_id}/is_current={str(is_current).lower()}/slice={_NO_VALUE if part is None else part}"


class _Parts:
    """Which run holds the current rows of each slice, and which parts hold expired rows."""

    def __init__(self, batches: set[int | None]):
        self.batches, self.current, self.expired = batches, {}, []

    def add(self, run_id: str, parts: list) -> None:
        if replaced := {part["slice"] for part in parts if part["whole"]}:
            self.current = {part: run for part, run in self.current.items() if part not in replaced}
            self.expired = [(run, part) for run, part in self.expired if part not in replaced]
        for part in parts:
            if not part["is_current"]:
                self.expired.append((run_id, part["slice"]))
            elif part["rows"]:
                self.current[part["slice"]] = run_id
            else:
                self.current.pop(part["slice"], None)

    def folders(self, slices: set[int | None] | None = None) -> list[str]:
        places = [(run, True, part) for part, run in self.current.items()] + [(run, False, part) for run, part in self.expired]
        return [_folder(*place) for place in places if slices is None or place[2] in slices]

    def runs(self) -> set[str]:
        return {*self.current.values(), *(run for run, _ in self.expired)}


def publish_names(spark: SparkSession, dataset: str, tables: dict[str, RunTable], location: str) -> None:
    """Make each table readable in SQL as ``dataset.name``, showing its latest successful run.

    A name is switched in one step and keeps its rows until it is published again, so call this once a
    refresh has succeeded. ``location`` is a folder for the dataset's own files, of which there are none.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}` LOCATION '{location}'")
    for name, table in tables.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{dataset}`.`{name}` AS {table.sql()}")
