"""Helpers for jobs that write intermediate tables or split ids into fixed folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kraal.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    This cuts the lineage: losing an executor later costs a reread, not a recomputation.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fold(row_id: Column, folds: int) -> Column:
    """Fold number of a row, from the CRC-32 of its id as text (a null id counts as empty text)."""
    return F.crc32(F.coalesce(row_id.cast("string"), F.lit(""))) % folds
