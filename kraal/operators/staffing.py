"""Assigning rangers to zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_cents(value: str) -> Column:
    """Exact mean of a decimal column with two places, in hundredths, rounded half up."""
    total = F.sum(F.col(value) * 100).cast("decimal(38,0)")
    count = F.count(value)
    return F.sign(total).cast("bigint") * F.call_function("div", 2 * F.abs(total) + count, 2 * count)


def deploy_by_risk(rangers: DataFrame, zones: DataFrame, patrols: DataFrame) -> DataFrame:
    """Assign each ranger to one zone: more of them where risk is higher, the most experienced first.

    A zone's risk is the mean risk score of its patrols, to two decimals; zones without one take no
    part. Each zone gets its share of the rangers rounded down, and places left over go to the largest
    remainders. Equal risks, remainders and years go to the smaller id. If every risk is 0, the zones
    share alike; without any risk there is no row.

    Zones are few, so they are ranked in one window. Rangers are ranked within their years of
    experience, and meet their place through an equal number, not by comparing ranges.
    """
    risks = (patrols.groupBy("zone_id").agg(mean_cents("risk_score").alias("cents")).where("cents is not null")
             .join(zones.select("zone_id").distinct(), "zone_id", "left_semi"))
    people = (rangers.where("ranger_id is not null").groupBy("ranger_id")
              .agg(F.max("years_of_experience").alias("years_of_experience")))
    everywhere = Window.partitionBy(F.lit(0))
    weighted = (risks.withColumn("rangers", people.agg(F.count("*")).scalar())
                .withColumn("weight", F.when(F.max("cents").over(everywhere) > 0, F.col("cents")).otherwise(1))
                .withColumn("total", F.sum("weight").over(everywhere).cast("bigint"))
                .withColumn("share", F.col("rangers") * F.col("weight")))
    shared = weighted.withColumns({"places": F.call_function("div", F.col("share"), F.col("total")),
                                   "cut": F.col("share") % F.col("total")})
    left = F.col("rangers") - F.sum("places").over(everywhere)
    by_cut = F.row_number().over(everywhere.orderBy(F.desc("cut"), "zone_id"))
    filled = shared.withColumns({"left": left, "turn": by_cut}).withColumn(
        "places", F.col("places") + (F.col("turn") <= F.col("left")).cast("int"))
    last = F.sum("places").over(everywhere.orderBy(F.desc("cents"), "zone_id"))
    places = filled.withColumn("last", last).where("places > 0").select(
        "zone_id", (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("zone_risk"),
        F.explode(F.sequence(F.col("last") - F.col("places") + 1, F.col("last"))).alias("place"))

    years = people.groupBy("years_of_experience").agg(F.count("*").alias("same"))
    senior = everywhere.orderBy(F.desc("years_of_experience")).rowsBetween(Window.unboundedPreceding, -1)
    years = years.select(F.col("years_of_experience").alias("years"), F.coalesce(F.sum("same").over(senior), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("years_of_experience").orderBy("ranger_id"))
    ranked = people.withColumn("within", within).join(years, F.col("years_of_experience").eqNullSafe(F.col("years")))
    return (ranked.withColumn("place", F.col("ahead") + F.col("within")).join(places, "place")
            .select("ranger_id", "years_of_experience", "zone_id", "zone_risk"))
