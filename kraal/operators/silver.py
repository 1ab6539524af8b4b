"""Silver dimensions and the split of fact history into clean and quarantined rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kraal.functions.typing import conform, flag_rows
from kraal.specs import TableSpec


def load_dimension(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """A dimension snapshot typed for silver with its quarantine flag; no rows removed."""
    return flag_rows(conform(raw, spec), spec)


def split_current(history: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Current rows of a fact history, separated into clean and quarantined ones."""
    current = history.where(F.col("is_current"))
    clean = current.where(~F.col("is_quarantined")).select(*spec.columns)
    quarantined = current.where(F.col("is_quarantined")).select(*spec.columns)
    return clean, quarantined


def labelled_current(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows with ``side`` = 'clean' or 'quarantined'."""
    side = F.when(F.col("is_quarantined"), F.lit("quarantined")).otherwise(F.lit("clean"))
    return history.where(F.col("is_current")).select(*spec.columns, side.alias("side"))


def as_of(history: DataFrame, spec: TableSpec, instant: dt.datetime) -> DataFrame:
    """Rows as the warehouse knew them at ``instant``: inserted by then and not yet expired."""
    ts = F.lit(instant).cast("timestamp")
    return (history.where((F.col("InsertedDate") <= ts)
                          & (F.col("is_current") | (F.col("ModifiedDate") > ts)))
            .select(*spec.columns))
