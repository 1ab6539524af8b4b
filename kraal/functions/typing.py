"""Conforming types on the way to silver, and quarantine flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kraal.specs import TableSpec


def epoch_millis(column: str | Column) -> Column:
    """A timestamp as whole epoch milliseconds (UTC), as silver stores dates."""
    c = F.col(column) if isinstance(column, str) else column
    return F.unix_millis(c.cast("timestamp"))


def silver_column(spec: TableSpec, name: str) -> Column:
    """One source column in its silver type: int to bigint, decimal to double, time to epoch ms."""
    if name in spec.integer_columns:
        return F.col(name).cast("bigint").alias(name)
    if name in spec.decimal_columns:
        return F.col(name).cast("double").alias(name)
    if name in spec.millis_columns:
        return epoch_millis(name).alias(name)
    return F.col(name)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Widen source types to silver types; only the spec's source columns are kept, in its order."""
    return df.select(*[silver_column(spec, name) for name in spec.columns])


def quarantine_flag(spec: TableSpec) -> Column:
    """True when the spec's quarantine columns are NULL (any or all of them); never NULL."""
    tests = [F.col(c).isNull() for c in spec.quarantine_columns]
    flag = tests[0]
    for t in tests[1:]:
        flag = (flag | t) if spec.quarantine_how == "any" else (flag & t)
    return F.when(flag, F.lit(True)).otherwise(F.lit(False))


def flag_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Append ``is_quarantined`` by the spec's rule; rows are kept, only flagged."""
    return df.withColumn("is_quarantined", quarantine_flag(spec))


def strictly_differs(left: str, right: str, columns) -> Column:
    """True if some column differs with both values non-NULL (SQL ``<>``, NULLs never count)."""
    test = F.lit(False)
    for c in columns:
        test = test | F.coalesce(F.col(f"{left}.{c}") != F.col(f"{right}.{c}"), F.lit(False))
    return test


def null_safe_differs(left: str, right: str, columns) -> Column:
    """True if some column differs treating NULL as a value."""
    test = F.lit(False)
    for c in columns:
        test = test | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return test
