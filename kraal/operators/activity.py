"""Patrol and incident activity: workloads, coverage, streaks, gaps, percentiles, rankings.

Patrol facts are the largest table and one zone can hold a large share of
them. Every operator here therefore first aggregates patrols to at most one
row per (zone or ranger, day) with a partial aggregation, and runs windows
and incident lookups on those bounded aggregates: a zone has at most one row
per calendar day however many patrols it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kraal.operators.marts import SENIOR_YEARS


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def _month(col: str = "date") -> Column:
    return F.date_format(col, "yyyy-MM")


def ranger_workload_monthly(patrols: DataFrame) -> DataFrame:
    """Per ranger and month: patrols, hours, sightings, zones covered and sightings per hour."""
    return (patrols.where(F.col("date").isNotNull())
            .groupBy("ranger_id", _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("patrols"),
                 F.sum("hours_patrolled").cast("bigint").alias("hours"),
                 F.sum("sightings_count").cast("bigint").alias("sightings"),
                 F.countDistinct("zone_id").cast("bigint").alias("zones"))
            .withColumn("sightings_per_hour",
                        F.try_divide(F.col("sightings").cast("double"),
                                     F.nullif(F.col("hours"), F.lit(0)).cast("double"))))


def zone_month_coverage(incidents: DataFrame, patrols: DataFrame) -> DataFrame:
    """Per zone and month: incidents, patrol hours, patrol days and incidents per 100 patrol hours."""
    inc = (incidents.where(F.col("date").isNotNull())
           .groupBy("zone_id", _month().alias("month")).agg(F.count(F.lit(1)).alias("incidents")))
    pat = (patrols.where(F.col("date").isNotNull())
           .groupBy("zone_id", _month().alias("month"))
           .agg(F.sum("hours_patrolled").alias("patrol_hours"),
                F.countDistinct("date").alias("patrol_days")))
    both = inc.join(pat, ["zone_id", "month"], "full_outer")
    hours = F.coalesce("patrol_hours", F.lit(0)).cast("bigint")
    return both.select("zone_id", "month",
                       F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
                       hours.alias("patrol_hours"),
                       F.coalesce("patrol_days", F.lit(0)).cast("bigint").alias("patrol_days"),
                       F.try_divide(F.coalesce("incidents", F.lit(0)) * 100.0,
                                    F.nullif(hours, F.lit(0)).cast("double")).alias("incidents_per_100h"))


def patrols_per_zone_time(patrols: DataFrame) -> DataFrame:
    """Patrol rows per (zone, exact date), NULL dates dropped: the bounded side of incident lookups."""
    return (patrols.where(F.col("date").isNotNull())
            .groupBy("zone_id", "date").agg(F.count(F.lit(1)).alias("patrols")))


def patrol_cover(incidents: DataFrame, patrols: DataFrame, days: int = 7) -> DataFrame:
    """For each incident, patrols of its zone dated from ``days`` days before the incident up to it.

    Each distinct (zone, incident date) looks up the ``days + 1`` calendar-day
    buckets of its window in the per-(zone, date) patrol counts: an equi-join
    with a fixed fan-out instead of pairing every incident with every patrol of
    its zone. Incidents then take their count with an equi-join on (zone, date).
    """
    counts = patrols_per_zone_time(patrols).withColumn("_day", F.to_date("date"))
    inc = incidents.where(F.col("date").isNotNull()).select("incident_id", "zone_id", "date")
    moments = (inc.select("zone_id", F.col("date").alias("idate")).distinct()
               .withColumn("_day", F.explode(F.sequence(F.date_sub(F.to_date("idate"), days), F.to_date("idate")))))
    joined = moments.join(counts, ["zone_id", "_day"], "left")
    inside = (F.col("date") >= F.col("idate") - F.expr(f"INTERVAL {days} DAYS")) & (F.col("date") <= F.col("idate"))
    per_moment = (joined.groupBy("zone_id", "idate")
                  .agg(F.coalesce(F.sum(F.when(inside, F.col("patrols"))), F.lit(0)).cast("bigint")
                       .alias("patrols_prior_7d")))
    return (inc.join(per_moment.withColumnRenamed("idate", "date"), ["zone_id", "date"], "left")
            .select("incident_id", "zone_id", "date", "patrols_prior_7d",
                    (F.col("patrols_prior_7d") > 0).alias("covered")))


def last_patrol_before(incidents: DataFrame, patrols: DataFrame) -> DataFrame:
    """For each incident, the latest patrol date of its zone on or before the incident's date.

    Per zone, the distinct incident dates and patrol dates are merged into one
    ordered list (bounded by distinct dates, not rows) and a running ``last``
    carries the latest patrol date forward; incidents then pick up their value
    with an equi-join on (zone, date).
    """
    counts = patrols_per_zone_time(patrols)
    inc = incidents.where(F.col("date").isNotNull()).select("incident_id", "zone_id", "date")
    moments = (inc.select("zone_id", "date", F.lit(1).alias("_kind")).distinct()
               .unionByName(counts.select("zone_id", "date", F.lit(0).alias("_kind"))))
    w = Window.partitionBy("zone_id").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (moments.withColumn("_last", F.last(F.when(F.col("_kind") == 0, F.col("date")), True).over(w))
               .where(F.col("_kind") == 1).select("zone_id", "date", "_last"))
    found = (inc.join(carried, ["zone_id", "date"], "left")
             .join(counts.select("zone_id", F.col("date").alias("_last"), "patrols"), ["zone_id", "_last"], "left"))
    return found.select("incident_id", "zone_id", F.col("_last").alias("last_patrol_date"),
                        F.datediff(F.to_date("date"), F.to_date("_last")).cast("int").alias("days_since"),
                        F.coalesce("patrols", F.lit(0)).cast("bigint").alias("patrols_that_day"))


def rolling_zone_risk(patrols: DataFrame, days: int = 30) -> DataFrame:
    """Per zone and patrol day: patrols and mean risk over the trailing ``days`` days, day included."""
    per_day = (patrols.where(F.col("date").isNotNull())
               .groupBy("zone_id", F.to_date("date").alias("day"))
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum(F.col("risk_score").cast("double")).alias("_risk_sum"),
                    F.count("risk_score").alias("_risk_n")))
    w = (Window.partitionBy("zone_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return per_day.select("zone_id", "day",
                          F.sum("_n").over(w).cast("bigint").alias(f"patrols_{days}d"),
                          F.try_divide(F.sum("_risk_sum").over(w), F.sum("_risk_n").over(w).cast("double"))
                          .alias(f"mean_risk_{days}d"))


def nearest_rank_percentiles(patrols: DataFrame, value: str = "risk_score",
                             fractions=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles per zone: the smallest value with at least p of the values at or below it.

    Values are first counted per (zone, value), so the per-zone cumulative
    window sees each distinct value once, however many rows share it.
    """
    counts = (patrols.where(F.col(value).isNotNull()).groupBy("zone_id", value)
              .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy("zone_id").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = (counts.withColumn("_cum", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy("zone_id"))))
    aggs = [F.first("_n").alias("n")]
    for p in fractions:
        name = f"p{int(round(p * 100))}"
        rank = F.ceil(F.lit(p) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return cum.groupBy("zone_id").agg(*aggs).select("zone_id", F.col("n").cast("bigint"),
                                                    *[f"p{int(round(p * 100))}" for p in fractions])


def habitat_year_rollup(zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents by habitat and year with subtotals per habitat, per year and overall (a cube)."""
    z = zones.distinct().select("zone_id", "habitat_type")
    joined = (incidents.where(F.col("date").isNotNull()).select("zone_id", F.year("date").alias("year"))
              .join(z, "zone_id"))
    gid = F.col("_g")
    level = (F.when(gid == 0, F.lit("habitat_year")).when(gid == 1, F.lit("habitat"))
             .when(gid == 2, F.lit("year")).otherwise(F.lit("all")))
    return (joined.cube("habitat_type", "year")
            .agg(F.count(F.lit(1)).alias("incidents"), F.grouping_id("habitat_type", "year").alias("_g"))
            .select(level.alias("level"), "habitat_type", F.col("year").cast("int").alias("year"), "incidents"))


def _active_days(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col("date").isNotNull()).select(key, F.to_date("date").alias("day")).distinct()


def longest_streaks(patrols: DataFrame) -> DataFrame:
    """Per ranger: active days and the longest run of consecutive active days (earliest on ties)."""
    days = _active_days(patrols, "ranger_id")
    w = Window.partitionBy("ranger_id").orderBy("day")
    islands = (days.withColumn("_island", F.date_sub("day", F.row_number().over(w).cast("int")))
               .groupBy("ranger_id", "_island")
               .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start")))
    best = islands.groupBy("ranger_id").agg(
        F.sum("_len").cast("bigint").alias("active_days"),
        F.max(F.struct(F.col("_len"), F.negative(F.unix_date("_start")).alias("_neg"), F.col("_start")))
        .alias("_best"))
    return best.select("ranger_id", "active_days", F.col("_best._len").cast("int").alias("streak_days"),
                       F.col("_best._start").alias("streak_start"))


def longest_gaps(patrols: DataFrame) -> DataFrame:
    """Per zone: patrol days and the longest gap between consecutive patrol days (earliest on ties)."""
    days = _active_days(patrols, "zone_id")
    w = Window.partitionBy("zone_id").orderBy("day")
    gaps = days.withColumn("_next", F.lead("day").over(w))
    best = gaps.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("patrol_days"),
        F.max(F.when(F.col("_next").isNotNull(),
                     F.struct(F.datediff("_next", "day").alias("_gap"),
                              F.negative(F.unix_date("day")).alias("_neg"), F.col("day").alias("_start"))))
        .alias("_best"))
    return best.select("zone_id", F.col("patrol_days").cast("bigint"),
                       F.col("_best._gap").cast("int").alias("longest_gap_days"),
                       F.col("_best._start").alias("gap_start"))


def senior_ranger_ids(rangers: DataFrame, senior_years: int = SENIOR_YEARS) -> DataFrame:
    return rangers.where(F.col("years_of_experience") >= senior_years).select("ranger_id").distinct()


def response_by_seniority(incidents: DataFrame, patrols: DataFrame, rangers: DataFrame,
                          senior_years: int = SENIOR_YEARS) -> DataFrame:
    """Arrest rate of incidents by who patrolled their zone that day: a senior ranger, anyone, or nobody."""
    seniors = senior_ranger_ids(rangers, senior_years).withColumn("_senior", F.lit(True))
    # Distinct (zone, day, ranger) first: the ranger lookup never sees raw patrol rows.
    presence = (patrols.where(F.col("date").isNotNull())
                .select("zone_id", F.to_date("date").alias("_day"), "ranger_id").distinct()
                .join(seniors, "ranger_id", "left")
                .groupBy("zone_id", "_day")
                .agg(F.max(F.coalesce("_senior", F.lit(False))).alias("_has_senior")))
    inc = incidents.where(F.col("date").isNotNull()).withColumn("_day", F.to_date("date"))
    joined = inc.join(presence, ["zone_id", "_day"], "left")
    label = (F.when(F.col("_has_senior"), F.lit("senior"))
             .when(F.col("_has_senior").isNotNull(), F.lit("patrol")).otherwise(F.lit("none")))
    return (joined.groupBy(label.alias("presence"))
            .agg(F.count(F.lit(1)).alias("incidents"), _count_if(F.col("outcome") == "Arrested").alias("arrested"))
            .withColumn("arrest_pct", F.try_divide(F.col("arrested") * 100.0, F.col("incidents"))))


EXPERIENCE_BANDS = (("0-2", 2), ("3-6", 6), ("7-14", 14))


def effort_by_experience(patrols: DataFrame, rangers: DataFrame) -> DataFrame:
    """Patrol effort, sightings per hour and mean risk by the ranger's experience band."""
    years = rangers.groupBy("ranger_id").agg(F.max("years_of_experience").alias("_years"))
    band = F.when(F.col("_years").isNull(), F.lit("unknown")).otherwise(F.lit("15+"))
    for name, upper in reversed(EXPERIENCE_BANDS):
        band = F.when(F.col("_years") <= upper, F.lit(name)).otherwise(band)
    hours = F.col("hours_patrolled")
    # Effort is summed per ranger before the experience lookup.
    per_ranger = (patrols.groupBy("ranger_id")
                  .agg(F.count(F.lit(1)).alias("_p"), F.sum(hours).alias("_h"),
                       F.sum(F.when(hours.isNotNull(), F.col("sightings_count"))).alias("_s"),
                       F.sum(F.col("risk_score").cast("double")).alias("_rs"), F.count("risk_score").alias("_rn")))
    return (per_ranger.join(years, "ranger_id", "left")
            .groupBy(band.alias("band"))
            .agg(F.sum("_p").cast("bigint").alias("patrols"),
                 F.coalesce(F.sum("_h"), F.lit(0)).cast("bigint").alias("hours"),
                 F.sum("_s").alias("_sightings"),
                 F.try_divide(F.sum("_rs"), F.sum("_rn").cast("double")).alias("mean_risk"))
            .select("band", "patrols", "hours",
                    F.try_divide(F.col("_sightings").cast("double"),
                                 F.nullif(F.col("hours"), F.lit(0)).cast("double")).alias("sightings_per_hour"),
                    "mean_risk"))


OUTCOMES = ("Arrested", "Investigating", "Escaped", "Neutralized")


def outcomes_by_zone(incidents: DataFrame) -> DataFrame:
    """Per zone: incidents by outcome and the arrest percentage."""
    outcome = F.col("outcome")
    return (incidents.groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 *[_count_if(outcome == o).alias(o.lower()) for o in OUTCOMES],
                 _count_if(~F.coalesce(outcome.isin(*OUTCOMES), F.lit(False))).alias("other_outcome"))
            .withColumn("arrest_pct", F.try_divide(F.col("arrested") * 100.0, F.col("incidents"))))


def top_per_group(df: DataFrame, group: str, item: str, measure: str, k: int) -> DataFrame:
    """The ``k`` items with the largest measure within each group, ties to the smaller item id.

    ``df`` holds one row per (group, item); the ranking window only sees those.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(item))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_rangers_per_zone(patrols: DataFrame, k: int = 5) -> DataFrame:
    hours = (patrols.groupBy("zone_id", "ranger_id")
             .agg(F.sum(F.coalesce("hours_patrolled", F.lit(0))).cast("bigint").alias("hours")))
    return top_per_group(hours, "zone_id", "ranger_id", "hours", k)


def top_zones_per_habitat(zones: DataFrame, incidents: DataFrame, k: int = 3) -> DataFrame:
    z = zones.distinct().select("zone_id", "habitat_type")
    counts = (incidents.select("zone_id").join(z, "zone_id")
              .groupBy("habitat_type", "zone_id").agg(F.count(F.lit(1)).alias("incidents")))
    return top_per_group(counts, "habitat_type", "zone_id", "incidents", k)


def sighting_anomalies(patrols: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Zone-days whose sightings are ``threshold`` or more sample standard deviations above the zone's mean day."""
    per_day = (patrols.where(F.col("date").isNotNull())
               .groupBy("zone_id", F.to_date("date").alias("day"))
               .agg(F.sum("sightings_count").cast("bigint").alias("sightings")))
    w = Window.partitionBy("zone_id")
    scored = (per_day.withColumn("_m", F.avg(F.col("sightings").cast("double")).over(w))
              .withColumn("_s", F.stddev_samp(F.col("sightings").cast("double")).over(w))
              .withColumn("z", F.try_divide(F.col("sightings") - F.col("_m"), F.col("_s"))))
    return scored.where((F.col("_s") > 0) & (F.col("z") >= threshold)).select("zone_id", "day", "sightings", "z")


def animal_year_summary(incidents: DataFrame) -> DataFrame:
    """Per species and year: incidents, animals involved and arrests."""
    return (incidents.where(F.col("date").isNotNull())
            .groupBy("animals", F.year("date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.sum("animals_involved").cast("bigint").alias("animals_involved"),
                 _count_if(F.col("outcome") == "Arrested").alias("arrested")))


def primary_zone(patrols: DataFrame) -> DataFrame:
    """Each ranger's zone with the most patrol hours (ties to the smaller zone) and its share of hours."""
    hours = (patrols.groupBy("ranger_id", "zone_id")
             .agg(F.sum(F.coalesce("hours_patrolled", F.lit(0))).cast("bigint").alias("hours")))
    best = hours.groupBy("ranger_id").agg(
        F.max(F.struct(F.col("hours"), F.negative("zone_id").alias("_neg"), F.col("zone_id"))).alias("_b"),
        F.sum("hours").alias("_total"))
    return best.select("ranger_id", F.col("_b.zone_id").alias("zone_id"), F.col("_b.hours").alias("hours"),
                       F.try_divide(F.col("_b.hours").cast("double"),
                                    F.nullif(F.col("_total"), F.lit(0)).cast("double")).alias("share"))


def risk_by_habitat_season(zones: DataFrame, dates: DataFrame, patrols: DataFrame) -> DataFrame:
    """Patrols and mean risk per habitat and season."""
    z = zones.distinct().select("zone_id", "habitat_type")
    d = dates.distinct().select("date_id", "season")
    return (patrols.select("zone_id", "date_id", "risk_score").join(z, "zone_id").join(d, "date_id")
            .groupBy("habitat_type", "season")
            .agg(F.count(F.lit(1)).alias("patrols"), F.avg(F.col("risk_score").cast("double")).alias("mean_risk")))


def rest_violations(rangers: DataFrame, patrols: DataFrame, max_hours: int) -> DataFrame:
    """Rangers with more than ``max_hours`` patrol hours in any seven days in a row.

    Patrols are summed per ranger and day before the rolling window, so a ranger never has more rows
    there than days. Patrols without a date or of an unknown ranger do not count.
    """
    known = rangers.select("ranger_id").distinct()
    daily = (patrols.where(F.col("date").isNotNull()).join(known, "ranger_id", "left_semi")
             .groupBy("ranger_id", F.to_date("date").alias("day")).agg(F.coalesce(F.sum("hours_patrolled"), F.lit(0)).alias("hours")))
    week = Window.partitionBy("ranger_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return (daily.withColumn("hours", F.sum("hours").over(week)).where(F.col("hours") > max_hours)
            .groupBy("ranger_id")
            .agg(F.max("hours").alias("peak_hours"), F.min_by("day", F.struct(-F.col("hours"), "day")).alias("peak_end"),
                 F.count(F.lit(1)).alias("days_over")))


def response_gaps(incidents: DataFrame, patrols: DataFrame) -> DataFrame:
    """Per zone, days from an incident to the zone's next patrol on a later day.

    Incidents and patrols are summed per zone and day first, so the window that looks ahead for the
    next patrol day sees at most one row per zone and day. A patrol on the incident's own day does
    not count, as it may have come first.
    """
    day = F.to_date("date").alias("day")
    reported = incidents.where(F.col("date").isNotNull()).select("zone_id", day, "incident_id", F.lit(False).alias("patrolled"))
    walked = patrols.where(F.col("date").isNotNull()).select(
        "zone_id", day, F.lit(None).cast("bigint").alias("incident_id"), F.lit(True).alias("patrolled"))
    days = reported.unionByName(walked).groupBy("zone_id", "day").agg(
        F.count("incident_id").alias("n"), F.min("incident_id").alias("incident_id"), F.max("patrolled").alias("patrolled"))
    later = Window.partitionBy("zone_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    following = F.first(F.when(F.col("patrolled"), F.col("day")), ignorenulls=True).over(later)
    gaps = days.withColumn("gap", F.datediff(following, "day")).where("n > 0")
    answered = F.sum(F.when(F.col("gap").isNotNull(), F.col("n")))
    return gaps.groupBy("zone_id").agg(
        F.sum("n").alias("incidents"),
        F.sum(F.when(F.col("gap").isNull(), F.col("n")).otherwise(0)).alias("unanswered"),
        F.try_divide(F.sum(F.col("gap") * F.col("n")).cast("double"), answered).alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.min_by("incident_id", F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), "incident_id"))).alias("slowest_incident_id"))
