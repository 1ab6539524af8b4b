"""Gold marts and dashboard tables over current facts and dimensions.

Every function takes DataFrames and returns a lazy DataFrame. Facts are
aggregated before anything is joined or windowed, so the expensive work is a
partial (map-side) aggregation and windows only ever see small aggregated
inputs. The planner picks each join from the size of its sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Incident types and outcomes the gold marts report on (exact, case-sensitive text).
FOCUS_TYPES = ("Trespassing", "Poaching Attempt")
FOCUS_OUTCOMES = ("Arrested", "Investigating")
# Species the animal mart keeps.
FOCUS_ANIMALS = ("Rhino", "Elephant")
# Rangers with at least this many years count as senior.
SENIOR_YEARS = 7


def high_risk_conservation_zones(zones: DataFrame, patrols: DataFrame, pick: str = "max") -> DataFrame:
    """One row per zone name with a habitat and a patrol risk score, highest first.

    Zones sharing a name collapse into one row. With ``pick="max"`` the score is
    the highest risk and the habitat the smallest of those joined under the name
    (both values an arbitrary pick could return, but stable); ``pick="any"``
    takes an arbitrary joined value for both, as a plain ``any_value`` would.
    """
    z = zones.select("zone_id", "zone_name", "habitat_type")
    joined = patrols.select("zone_id", "risk_score").join(z, "zone_id")
    if pick == "any":
        habitat, risk = F.any_value("habitat_type", True), F.any_value("risk_score", True)
    elif pick == "max":
        habitat, risk = F.min("habitat_type"), F.max("risk_score")
    else:
        raise ValueError(f"pick must be 'max' or 'any', not {pick!r}")
    return (joined.groupBy("zone_name")
            .agg(habitat.alias("type_of_habitat"), risk.cast("double").alias("percentage_risk"))
            .select(F.col("zone_name").alias("conservation_zone"), "type_of_habitat", "percentage_risk")
            .orderBy(F.desc_nulls_last("percentage_risk"), "conservation_zone"))


def top_types(incidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent incident types (exact text), ties broken by type ascending."""
    return (incidents.groupBy("incident_type").agg(F.count(F.lit(1)).alias("total_incidents"))
            .orderBy(F.desc("total_incidents"), F.asc("incident_type"))
            .limit(k))


def common_incident_type(incidents: DataFrame, k: int = 20) -> DataFrame:
    """Gold mart: the ``k`` most frequent incident types with their counts, largest first."""
    return top_types(incidents, k).select("total_incidents", "incident_type")


def common_month_incidents(dates: DataFrame, incidents: DataFrame, types=FOCUS_TYPES) -> DataFrame:
    """Gold mart: each incident of the chosen types with its month and weekend flag, by month.

    Not aggregated: a day listed twice in the calendar yields two rows.
    """
    days = dates.select("date_id", F.col("month").cast("bigint").alias("month"), "is_weekend")
    return (incidents.where(F.col("incident_type").isin(*types))
            .select("incident_type", "date_id")
            .join(days, "date_id")
            .select("incident_type", "month", "is_weekend")
            .orderBy("month", "incident_type", "is_weekend"))


def percentage_incidents(incidents: DataFrame, types=FOCUS_TYPES, outcomes=FOCUS_OUTCOMES) -> DataFrame:
    """Gold mart as the warehouse defines it: per type and outcome, the average of a single count.

    The average is taken over one count per group, so ``percentage`` equals the
    number of incidents; ``outcome_rate`` reports real percentages.
    """
    counts = (incidents.where(F.col("incident_type").isin(*types) & F.col("outcome").isin(*outcomes))
              .groupBy("incident_type", "outcome").agg(F.count(F.lit(1)).alias("total")))
    return (counts.groupBy("incident_type", "outcome")
            .agg(F.avg("total").cast("double").alias("percentage"))
            .orderBy("incident_type", "outcome"))


def zone_risk_ranking(zones: DataFrame, patrols: DataFrame) -> DataFrame:
    """Per known zone: patrols, hours, sightings, mean and highest risk, dense-ranked by mean risk."""
    known = zones.where(F.col("zone_id").isNotNull()).select("zone_id").distinct()
    per_zone = (patrols.join(known, "zone_id", "left_semi")
                .groupBy("zone_id")
                .agg(F.count(F.lit(1)).alias("patrols"),
                     F.sum("hours_patrolled").cast("bigint").alias("hours"),
                     F.sum("sightings_count").cast("bigint").alias("sightings"),
                     F.avg(F.col("risk_score").cast("double")).alias("mean_risk"),
                     F.max("risk_score").cast("double").alias("max_risk")))
    # The ranking window sees one row per zone, a small bounded input.
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last("mean_risk")))
    return per_zone.withColumn("risk_rank", rank.cast("int"))


def incident_type_share(incidents: DataFrame) -> DataFrame:
    """Each incident type's count and percentage of all incidents given."""
    per_type = incidents.groupBy("incident_type").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy())
    return per_type.withColumn("share_pct", F.try_divide(F.col("incidents") * 100.0, total))


def outcome_rate(incidents: DataFrame, types=FOCUS_TYPES, outcomes=FOCUS_OUTCOMES) -> DataFrame:
    """Share of each chosen type's incidents that end in each chosen outcome.

    The denominator counts all of the type's incidents, any outcome or none.
    """
    per_pair = (incidents.where(F.col("incident_type").isin(*types))
                .groupBy("incident_type", "outcome").agg(F.count(F.lit(1)).alias("incidents")))
    type_total = F.sum("incidents").over(Window.partitionBy("incident_type"))
    return (per_pair.withColumn("type_total", type_total)
            .where(F.col("outcome").isin(*outcomes))
            .withColumn("pct", F.try_divide(F.col("incidents") * 100.0, F.col("type_total")))
            .select("incident_type", "outcome", "incidents", "type_total", "pct"))


def incident_month_matrix(dates: DataFrame, incidents: DataFrame, types=FOCUS_TYPES) -> DataFrame:
    """Incident counts per calendar (month, weekend flag), one column per chosen type, 0 where none."""
    days = (dates.select("date_id", F.col("month").cast("bigint").alias("month"), "is_weekend")
                              .distinct())
    cells = days.select("month", "is_weekend").distinct()
    counts = (incidents.where(F.col("incident_type").isin(*types))
              .select("date_id", "incident_type")
              .join(days, "date_id")
              .groupBy("month", "is_weekend")
              .pivot("incident_type", list(types)).count())
    names = {t: t.lower().replace(" ", "_") for t in types}
    return (cells.join(counts, ["month", "is_weekend"], "left")
            .select("month", "is_weekend",
                    *[F.coalesce(F.col(f"`{t}`"), F.lit(0)).cast("bigint").alias(names[t]) for t in types])
            .orderBy("month", "is_weekend"))


def incident_type_by_animal(incidents: DataFrame, animals=FOCUS_ANIMALS, k: int = 20) -> DataFrame:
    """Most common incident types among incidents involving the given species."""
    return top_types(incidents.where(F.col("animals").isin(*animals)), k).select("incident_type", "total_incidents")


def habitat_season_incidents(zones: DataFrame, dates: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents per (habitat, season) and each season's share of the habitat's incidents."""
    z = (zones.select("zone_id", "zone_name", "habitat_type", "distance_from_gate",
                                        "historical_poaching_count").distinct())
    d = dates.distinct()
    per_cell = (incidents.select("zone_id", "date_id")
                .join(z.select("zone_id", "habitat_type"), "zone_id")
                .join(d.select("date_id", "season"), "date_id")
                .groupBy("habitat_type", "season").agg(F.count(F.lit(1)).alias("incidents")))
    habitat_total = F.sum("incidents").over(Window.partitionBy("habitat_type"))
    return per_cell.withColumn("share_pct", F.try_divide(F.col("incidents") * 100.0, habitat_total))


def zone_risk_factors(zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """Correlation of incidents per zone with gate distance and historical poaching count.

    Zones with no incidents count as zero; a zone id held by two different rows
    is left out. The correlation is NULL when it is undefined (fewer than two
    zones or a constant column) instead of failing on a division by zero.
    """
    rows = (zones.where(F.col("zone_id").isNotNull() & F.col("distance_from_gate").isNotNull()
                        & F.col("historical_poaching_count").isNotNull())
            .select("zone_id", "zone_name", "habitat_type", "distance_from_gate", "historical_poaching_count")
            .distinct())
    single = (rows.groupBy("zone_id")
              .agg(F.count(F.lit(1)).alias("_versions"),
                   F.first("distance_from_gate").cast("double").alias("distance"),
                   F.first("historical_poaching_count").cast("double").alias("history"))
              .where(F.col("_versions") == 1))
    counts = incidents.groupBy("zone_id").agg(F.count(F.lit(1)).cast("double").alias("incidents"))
    per_zone = single.join(counts, "zone_id", "left").fillna(0.0, subset=["incidents"])

    def safe_corr(x: str, y: str):
        return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))

    return per_zone.agg(F.count(F.lit(1)).alias("zones"),
                        safe_corr("incidents", "distance").alias("corr_distance"),
                        safe_corr("incidents", "history").alias("corr_history"))


def senior_ranger_need(zones: DataFrame, rangers: DataFrame, patrols: DataFrame,
                       senior_years: int = SENIOR_YEARS) -> DataFrame:
    """Zones whose mean risk is above the overall mean, with the share of hours worked by senior rangers."""
    known = zones.where(F.col("zone_id").isNotNull()).select("zone_id").distinct()
    seniors = (rangers.where(F.col("years_of_experience") >= senior_years)
               .select("ranger_id").distinct().withColumn("_senior", F.lit(True)))
    # Patrols are summed per (zone, ranger) before the ranger lookup, so skewed
    # rangers or zones reach the join as one row each.
    per_ranger = (patrols.join(known, "zone_id", "left_semi")
                  .groupBy("zone_id", "ranger_id")
                  .agg(F.sum(F.col("risk_score").cast("double")).alias("_rs"),
                       F.count("risk_score").alias("_rn"),
                       F.sum("hours_patrolled").alias("_h")))
    flagged = per_ranger.join(seniors, "ranger_id", "left")
    per_zone = (flagged.groupBy("zone_id")
                .agg(F.sum("_rs").alias("_risk_sum"),
                     F.sum("_rn").alias("_risk_n"),
                     F.try_divide(F.sum("_rs"), F.sum("_rn").cast("double")).alias("mean_risk"),
                     F.sum("_h").cast("bigint").alias("hours"),
                     F.sum(F.when(F.col("_senior"), F.col("_h"))).cast("bigint").alias("senior_hours")))
    everything = Window.partitionBy()
    overall = F.try_divide(F.sum("_risk_sum").over(everything), F.sum("_risk_n").over(everything))
    return (per_zone.withColumn("_overall", overall.cast("double"))
            .where(F.col("mean_risk") > F.col("_overall"))
            .select("zone_id", "mean_risk", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"),
                    F.coalesce("senior_hours", F.lit(0)).cast("bigint").alias("senior_hours"),
                    F.try_divide(F.coalesce("senior_hours", F.lit(0)).cast("double"),
                                 F.nullif(F.col("hours"), F.lit(0)).cast("double")).alias("senior_share")))


def zone_incident_trend(zones: DataFrame, incidents: DataFrame,
                        first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """Incidents per zone and year, empty years as zero, with the change from the year before."""
    grid = (zones.where(F.col("zone_id").isNotNull()).select("zone_id").distinct()
            .select("zone_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")))
    counts = (incidents.where(F.col("date").isNotNull())
              .groupBy("zone_id", F.year("date").alias("year"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    filled = (grid.join(counts, ["zone_id", "year"], "left")
              .select("zone_id", F.col("year").cast("int").alias("year"),
                      F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")))
    previous = F.lag("incidents").over(Window.partitionBy("zone_id").orderBy("year"))
    return filled.withColumn("change", (F.col("incidents") - previous).cast("bigint"))
