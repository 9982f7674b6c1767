"""Panel operators: parse raw indicator tables, align them, derive features.

The panel is keyed by area and year.  Parsing and alignment are map-side
expressions plus one equi-join; features use windows partitioned by area, so a
single exchange on the area key serves every rolling statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.functions.parsing import (
    certainty_weight,
    has_interval,
    parse_lower,
    parse_upper,
    parse_value,
    parse_year,
    strip_ws,
)

ESTIMATE_MEASURES = ("both_sexes", "male", "female")
# Rolling windows (name, number of rows) used for trend and change features.
ROLLING_WINDOWS = (("short_term", 3), ("medium_term", 5), ("long_term", 10))
FEATURE_MEASURES = ("mortality_rate", "exclusive_breastfeeding")

CLEAN_COLUMNS = ["source", "record_id", "region", "area", "year", "value", "lower", "upper", "certainty_weight"]


def _estimate_columns(cell):
    value = parse_value(cell)
    lower = parse_lower(cell)
    upper = parse_upper(cell)
    return value, lower, upper, certainty_weight(value, lower, upper)


def parsed_rows(mortality: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Both raw panels as one long table, with the parsed year (NULL when unreadable)."""
    m_value, m_lower, m_upper, m_weight = _estimate_columns(F.col("both_sexes"))
    mort = mortality.select(
        F.lit("mortality").alias("source"),
        "record_id",
        "region",
        strip_ws(F.col("area_name")).alias("area"),
        parse_year(F.col("year_text")).alias("year"),
        m_value.alias("value"),
        m_lower.alias("lower"),
        m_upper.alias("upper"),
        m_weight.alias("certainty_weight"),
    )
    n_value, n_lower, n_upper, n_weight = _estimate_columns(F.col("exclusive_bf_6m"))
    nut = nutrition.select(
        F.lit("nutrition").alias("source"),
        "record_id",
        F.lit(None).cast("string").alias("region"),
        strip_ws(F.col("area_name")).alias("area"),
        parse_year(F.col("year_text")).alias("year"),
        n_value.alias("value"),
        n_lower.alias("lower"),
        n_upper.alias("upper"),
        n_weight.alias("certainty_weight"),
    )
    return mort.unionByName(nut)


def clean_panel(mortality: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Rows of either panel whose year parses, in the long clean layout."""
    return parsed_rows(mortality, nutrition).where(F.col("year").isNotNull()).select(*CLEAN_COLUMNS)


def quarantined_panel(mortality: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Rows whose year cannot be read, with the reason."""
    return (
        parsed_rows(mortality, nutrition)
        .where(F.col("year").isNull())
        .select("source", "record_id", F.lit("unreadable_year").alias("reason"))
    )


def estimate_cells(mortality: DataFrame) -> DataFrame:
    """Every estimate cell of the outcome panel split into value, bounds and weight."""
    cells = mortality.select(
        "record_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw")) for m in ESTIMATE_MEASURES])
        ).alias("cell"),
    ).select("record_id", "cell.measure", "cell.raw")
    value, lower, upper, weight = _estimate_columns(F.col("raw"))
    return cells.select(
        "record_id",
        "measure",
        "raw",
        has_interval(F.col("raw")).alias("has_interval"),
        value.alias("value"),
        lower.alias("lower"),
        upper.alias("upper"),
        weight.alias("weight"),
    )


def align_panels(clean: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join of outcome rows to exposure rows on (area, year), bag semantics; ``how`` may keep unmatched rows."""
    outcome = clean.where(F.col("source") == "mortality").select(
        F.col("record_id").alias("mortality_record_id"),
        "region",
        "area",
        "year",
        F.col("value").alias("outcome"),
    )
    exposure = clean.where(F.col("source") == "nutrition").select(
        F.col("record_id").alias("nutrition_record_id"),
        "area",
        "year",
        F.col("value").alias("exposure"),
    )
    return outcome.join(exposure, ["area", "year"], how).select(
        "mortality_record_id", "nutrition_record_id", "region", "area", "year", "outcome", "exposure"
    )


def split_aligned(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Project an aligned table back into its outcome and exposure sides, row for row."""
    keys = ["mortality_record_id", "nutrition_record_id"]
    outcome = aligned.select(*keys, "region", "area", "year", "outcome")
    exposure = aligned.select(*keys, "area", "year", "exposure")
    return outcome, exposure


def fill_gaps(col: str, entity_window: Window) -> F.Column:
    """Fill forward, then backward, within an entity; an all-missing entity stays NULL."""
    running = entity_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = entity_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.coalesce(F.last(col, ignorenulls=True).over(running), F.first(col, ignorenulls=True).over(whole))


def area_progress(rows: DataFrame) -> DataFrame:
    """Yearly factor by which each area's value changes, beside the mean factor of its region.

    ``rows`` holds (region, area, year, value) with positive values. A year counts once, by the mean of its rows;
    the factor comes from the least-squares slope of the logarithm, and an area with a single year has none.
    """
    yearly = rows.groupBy("region", "area", "year").agg(F.avg("value").alias("value"))
    areas = yearly.groupBy("region", "area").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max_by("value", "year").alias("latest_value"),
        F.regr_slope(F.log("value"), F.col("year").cast("double")).alias("slope"),
    )
    areas = areas.withColumn("annual_factor", F.when(F.col("years") > 1, F.exp("slope"))).drop("slope")
    regions = areas.groupBy(F.col("region").alias("of_region")).agg(F.avg("annual_factor").alias("region_mean_factor"))
    return areas.join(regions, F.col("region").eqNullSafe(F.col("of_region")), "left").drop("of_region")


def complete_gaps(joined: DataFrame) -> DataFrame:
    """Fill region, outcome and exposure within each area, then by the mean or the most frequent value of the column."""
    area_window = Window.partitionBy("area").orderBy("year", "mortality_record_id", "nutrition_record_id")
    columns = ["region", "outcome", "exposure"]
    filled = joined.select(
        "mortality_record_id",
        "nutrition_record_id",
        fill_gaps("region", area_window).alias("region"),
        "area",
        "year",
        *[fill_gaps(c, area_window).alias(c) for c in columns[1:]],
        *[F.col(c).isNull().alias(f"{c}_filled") for c in columns],
    )
    return impute_modes(impute_means(filled, columns[1:]), columns[:1])


def panel_features(aligned: DataFrame, factors: DataFrame) -> DataFrame:
    """The 20-column feature table, before mean imputation.

    Factors are looked up by exact region (NULL when unknown); both measures
    are gap-filled within the area; trailing means over 3, 5 and 10 rows and
    the deviations from them follow; then the exposure-access interaction.
    """
    dims = factors.select(
        "region",
        F.col("healthcare_access").cast("double").alias("healthcare_access"),
        F.col("development_level").cast("double").alias("region_development"),
    )
    area_window = Window.partitionBy("country").orderBy("year", "mortality_record_id", "nutrition_record_id")
    base = aligned.join(dims, "region", "left").select(
        "mortality_record_id",
        "nutrition_record_id",
        F.col("area").alias("country"),
        "region",
        "year",
        "outcome",
        "exposure",
        "healthcare_access",
        "region_development",
    )
    filled = base.select(
        "*",
        fill_gaps("outcome", area_window).alias("mortality_rate"),
        fill_gaps("exposure", area_window).alias("exclusive_breastfeeding"),
    )
    rolling = []
    for measure in FEATURE_MEASURES:
        for name, k in ROLLING_WINDOWS:
            trend = F.avg(measure).over(area_window.rowsBetween(1 - k, Window.currentRow))
            rolling.append(trend.alias(f"{measure}_{name}_trend"))
    with_trends = filled.select("*", *rolling)
    changes = []
    for measure in FEATURE_MEASURES:
        for name, k in ROLLING_WINDOWS:
            changes.append(((F.col(measure) - F.col(f"{measure}_{name}_trend")) / k).alias(f"{measure}_{name}_change"))
    out = with_trends.select(
        "*",
        *changes,
        (F.col("exclusive_breastfeeding") * F.col("healthcare_access")).alias("breastfeeding_healthcare_impact"),
    )
    return out.select(*FEATURE_COLUMNS)


FEATURE_COLUMNS = [
    "mortality_record_id",
    "nutrition_record_id",
    "country",
    "region",
    "year",
    "mortality_rate",
    "exclusive_breastfeeding",
    "healthcare_access",
    "region_development",
    "breastfeeding_healthcare_impact",
] + [
    f"{m}_{w}_{kind}" for m in FEATURE_MEASURES for w, _ in ROLLING_WINDOWS for kind in ("trend", "change")
]


def impute_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULLs in ``columns`` by the column mean over all rows.

    The means are fitted in one aggregate and applied as literals, like a
    fitted imputer: only one row of parameters reaches the driver.
    """
    if not columns:
        return df
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(row[c]).cast("double")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def impute_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULLs in the text ``columns`` by the column's most frequent value, the smallest on ties.

    Values are counted per column before any task compares them, so a column with
    very many distinct values is no trouble; one row per column reaches the driver.
    """
    if not columns:
        return df
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])).alias("cell"))
    counts = cells.select("cell.*").where("value is not null").groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("name").agg(F.min(F.struct(-F.col("n"), F.col("value").alias("value"))).alias("best"))
    modes = {r["name"]: r["value"] for r in best.select("name", "best.value").collect()}
    return df.select(*[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) if c in modes else F.col(c) for c in df.columns])


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
