"""Approximate summaries, stratified sampling, the risk-score model and incident forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Spark's percentile sketch keeps a rank error of about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def approx_quantiles(patrols: DataFrame, value: str = "risk_score", fractions=(0.5, 0.9, 0.99),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per zone: exact count and mergeable-sketch quantiles of ``value`` (rank error about 1/accuracy)."""
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, list(fractions), accuracy)
    out = (patrols.where(F.col(value).isNotNull()).groupBy("zone_id")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select("zone_id", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                        for i, p in enumerate(fractions)])


def approx_distinct_rangers(patrols: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per zone and year: exact patrols and a HyperLogLog estimate of distinct rangers."""
    return (patrols.where(F.col("date").isNotNull())
            .groupBy("zone_id", F.year("date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("patrols"),
                 F.approx_count_distinct("ranger_id", rsd).cast("double").alias("rangers")))


def _uniform(columns, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the row's values, so recomputation picks the same rows."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.abs(h.cast("double")) / F.lit(9.223372036854775807e18)


def stratified_sample(rows: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 7,
                      slice_rows: int = 50_000) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of each stratum, chosen uniformly without replacement.

    Every row gets a pseudo-random key ``u`` fixed by its values. Each
    stratum's key range is cut into equal slices, sized so the largest stratum
    has about ``slice_rows`` rows per slice, and rows are counted per (stratum,
    slice) with a partial aggregation. A cumulative count over the slices finds
    the slices taken whole and the single slice holding the cut; only that
    slice is ranked, so no stratum is ever sorted in one task.
    """
    cols = rows.columns
    sizes = rows.groupBy(stratum).count().agg(F.max("count")).collect()[0][0] or 0
    buckets = max(1, -(-sizes // slice_rows))
    keyed = rows.withColumn("_u", _uniform(cols, seed)).withColumn("_b", F.floor(F.col("_u") * buckets))
    per_slice = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = (per_slice.withColumn("_cum", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(stratum)))
           .withColumn("_k", F.ceil(F.lit(fraction) * F.col("_n")))
           .withColumn("_before", F.col("_cum") - F.col("_c")))
    plan = cum.where(F.col("_before") < F.col("_k")).select(
        stratum, "_b", F.when(F.col("_cum") <= F.col("_k"), F.lit(None))
        .otherwise(F.col("_k") - F.col("_before")).alias("_take"))
    chosen = keyed.join(plan, [stratum, "_b"])
    whole = chosen.where(F.col("_take").isNull())
    edge = chosen.where(F.col("_take").isNotNull())
    ranked = edge.withColumn("_r", F.row_number().over(
        Window.partitionBy(stratum, "_b").orderBy("_u", *cols))).where(F.col("_r") <= F.col("_take"))
    return whole.select(*cols).unionByName(ranked.select(*cols))


MODEL_FEATURES = ("sightings_count", "hours_patrolled", "historical_poaching_count", "distance_from_gate")


def risk_training_rows(patrols: DataFrame, zones: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Patrols joined to zones that have exactly one distinct row, with no NULL among the model columns."""
    single = (zones.where(F.col("zone_id").isNotNull()).distinct()
              .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("zone_id")))
              .where(F.col("_versions") == 1)
              .select("zone_id", "historical_poaching_count", "distance_from_gate"))
    rows = patrols.join(single, "zone_id")
    cols = ["risk_score", *features]
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return rows.where(keep).select(*[F.col(c).cast("double").alias(c) for c in cols])


def least_squares(training: DataFrame, label: str = "risk_score", features=MODEL_FEATURES) -> DataFrame:
    """Ordinary least squares with an intercept, from sufficient statistics gathered in one pass.

    One aggregation sums the cross products of the design matrix and the label
    (partially on every executor); only the (k+1)x(k+1) normal equations reach
    the driver, where they are solved. A second pass sums the squared errors
    of the fitted model for R². Returns one row per term with its coefficient,
    the training rows and R².
    """
    import numpy as np

    spark = training.sparkSession
    terms = ["intercept", *features]
    x = [F.lit(1.0)] + [F.col(f) for f in features]
    y = F.col(label)
    sums = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    for i in range(len(x)):
        sums.append(F.sum(x[i] * y).alias(f"xy{i}"))
        for j in range(i, len(x)):
            sums.append(F.sum(x[i] * x[j]).alias(f"xx{i}_{j}"))
    stats = training.agg(*sums).collect()[0]
    n = int(stats["n"])
    if n == 0:
        return spark.createDataFrame([(t, None, 0, None) for t in terms],
                                     "term string, coefficient double, n bigint, r2 double")
    k = len(x)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = stats[f"xx{i}_{j}"]
    xty = np.array([stats[f"xy{i}"] for i in range(k)])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    fitted = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], features):
        fitted = fitted + F.lit(float(b)) * F.col(f)
    mean = stats["sy"] / n
    err = training.agg(F.sum((y - fitted) * (y - fitted)).alias("sse"),
                       F.sum((y - F.lit(mean)) * (y - F.lit(mean))).alias("sst")).collect()[0]
    r2 = None if not err["sst"] else 1.0 - err["sse"] / err["sst"]
    return spark.createDataFrame([(t, float(b), n, r2) for t, b in zip(terms, beta)],
                                 "term string, coefficient double, n bigint, r2 double")


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per zone and calendar month (first day of the month)."""
    return (incidents.where(F.col("date").isNotNull())
            .groupBy("zone_id", F.trunc(F.to_date("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def seasonal_forecast(counts: DataFrame, zones: DataFrame, start: Column, horizon: int = 3) -> DataFrame:
    """Incidents per zone for ``horizon`` months from ``start``: recent level times a seasonal index.

    ``level`` is the zone's mean monthly count over the twelve months before
    ``start`` (months without incidents count as zero), which carries the
    recent trend. ``seasonal_index`` is the park-wide count of the target's
    calendar month relative to the average month, pooled over all zones and all
    earlier years so that sparse zones borrow the common seasonal pattern.
    Only months before ``start`` are used.
    """
    zone_ids = zones.where(F.col("zone_id").isNotNull()).select("zone_id").distinct()
    history = counts.where(F.col("month") < start)
    # One row per month of history: a small input for the park-wide window.
    park = (history.groupBy("month").agg(F.sum("incidents").alias("_total"))
            .withColumn("_mean_all", F.avg("_total").over(Window.partitionBy())))
    season = (park.groupBy(F.month("month").alias("_m"))
              .agg(F.try_divide(F.avg("_total"), F.first("_mean_all")).alias("seasonal_index")))
    level = (zone_ids.join(history.where(F.col("month") >= F.add_months(start, -12)), "zone_id", "left")
             .groupBy("zone_id").agg((F.coalesce(F.sum("incidents"), F.lit(0)) / F.lit(12.0)).alias("level")))
    targets = level.select("zone_id", "level", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_h")) \
        .withColumn("_month", F.add_months(start, F.col("_h")))
    return (targets.join(F.broadcast(season), F.month("_month") == F.col("_m"), "left")
            .select("zone_id", F.date_format("_month", "yyyy-MM").alias("month"), "level",
                    F.coalesce("seasonal_index", F.lit(1.0)).alias("seasonal_index"),
                    (F.col("level") * F.coalesce("seasonal_index", F.lit(1.0))).alias("forecast_incidents")))


def backtest(counts: DataFrame, zones: DataFrame, start: Column, horizon: int = 12) -> DataFrame:
    """``seasonal_forecast`` for months that have passed, beside their counts and those of a year before."""
    forecast = seasonal_forecast(counts, zones, start, horizon)
    span = counts.where((F.col("month") >= F.add_months(start, -12)) & (F.col("month") < F.add_months(start, horizon)))
    actual = span.select("zone_id", F.date_format("month", "yyyy-MM").alias("month"), F.col("incidents").alias("actual"))
    naive = span.select("zone_id", F.date_format(F.add_months("month", 12), "yyyy-MM").alias("month"), F.col("incidents").alias("naive"))
    return (forecast.join(actual, ["zone_id", "month"], "left").join(naive, ["zone_id", "month"], "left")
            .select("zone_id", "month", F.coalesce("actual", F.lit(0)).alias("actual"), F.coalesce("naive", F.lit(0)).alias("naive"),
                    F.col("forecast_incidents").alias("forecast")))
