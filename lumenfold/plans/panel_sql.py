"""DuckDB statements that state what each panel job returns, used to test the jobs.

Each constant states, over the raw tables registered as views under their own
names, what the job of the same name returns.
"""

from __future__ import annotations

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}\x{FEFF}]"
_EDGE = rf"^{_WS}+|{_WS}+$"
_INTERVAL = r"\[([0-9]+(?:\.[0-9]+)?)-([0-9]+(?:\.[0-9]+)?)\]"


def _parsed(source: str, table: str, region: str, cell: str) -> str:
    return f"""
    SELECT '{source}' AS source, record_id, {region} AS region,
           regexp_replace(area_name, '{_EDGE}', '', 'g') AS area,
           CASE WHEN regexp_full_match(regexp_replace(split_part(year_text, '-', 1), '{_EDGE}', '', 'g'), '[0-9]{{4}}')
                THEN CAST(regexp_replace(split_part(year_text, '-', 1), '{_EDGE}', '', 'g') AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(regexp_replace(split_part({cell}, '[', 1), '{_EDGE}', '', 'g'), '-?[0-9]+(\\.[0-9]+)?')
                THEN CAST(regexp_replace(split_part({cell}, '[', 1), '{_EDGE}', '', 'g') AS DOUBLE) END AS value,
           CASE WHEN regexp_matches({cell}, '{_INTERVAL}') THEN CAST(regexp_extract({cell}, '{_INTERVAL}', 1) AS DOUBLE) END AS lower,
           CASE WHEN regexp_matches({cell}, '{_INTERVAL}') THEN CAST(regexp_extract({cell}, '{_INTERVAL}', 2) AS DOUBLE) END AS upper
    FROM {table}"""


_WEIGHT = """CASE WHEN value IS NULL OR lower IS NULL OR upper IS NULL THEN NULL
            WHEN value = 0 THEN CASE WHEN upper > lower THEN 0.0 END
            ELSE 1 - least(greatest((upper - lower) / value, 0.0), 0.5) / 0.5 END"""

CLEAN_PANEL_CTE = f"""
clean AS (
    SELECT source, record_id, region, area, year, value, lower, upper, {_WEIGHT} AS certainty_weight
    FROM ({_parsed('mortality', 'mortality_rates', 'region', 'both_sexes')}
          UNION ALL
          {_parsed('nutrition', 'nutrition_survey', 'CAST(NULL AS VARCHAR)', 'exclusive_bf_6m')}) p
    WHERE year IS NOT NULL
),
aligned AS (
    SELECT m.record_id AS mortality_record_id, n.record_id AS nutrition_record_id, m.region, m.area, m.year,
           m.value AS outcome, n.value AS exposure
    FROM clean m JOIN clean n ON m.area = n.area AND m.year = n.year
    WHERE m.source = 'mortality' AND n.source = 'nutrition'
)"""

PANEL_INGEST_SQL = f"WITH {CLEAN_PANEL_CTE} SELECT * FROM clean"

ESTIMATE_PARSE_SQL = f"""
WITH cells AS (
    SELECT record_id, 'both_sexes' AS measure, both_sexes AS raw FROM mortality_rates
    UNION ALL SELECT record_id, 'male', male FROM mortality_rates
    UNION ALL SELECT record_id, 'female', female FROM mortality_rates
), parsed AS (
    SELECT record_id, measure, raw,
           coalesce(regexp_matches(raw, '\\[.*\\]'), false) AS has_interval,
           CASE WHEN regexp_full_match(regexp_replace(split_part(raw, '[', 1), '{_EDGE}', '', 'g'), '-?[0-9]+(\\.[0-9]+)?')
                THEN CAST(regexp_replace(split_part(raw, '[', 1), '{_EDGE}', '', 'g') AS DOUBLE) END AS value,
           CASE WHEN regexp_matches(raw, '{_INTERVAL}') THEN CAST(regexp_extract(raw, '{_INTERVAL}', 1) AS DOUBLE) END AS lower,
           CASE WHEN regexp_matches(raw, '{_INTERVAL}') THEN CAST(regexp_extract(raw, '{_INTERVAL}', 2) AS DOUBLE) END AS upper
    FROM cells
)
SELECT record_id, measure, raw, has_interval, value, lower, upper, {_WEIGHT} AS weight FROM parsed"""

PANEL_ALIGN_SQL = f"WITH {CLEAN_PANEL_CTE} SELECT * FROM aligned"

JOIN_COVERAGE_SQL = f"""
WITH {CLEAN_PANEL_CTE},
s AS (SELECT count(*) FILTER (WHERE source = 'nutrition') AS nutrition_rows,
             count(DISTINCT CASE WHEN source = 'mortality' THEN region END) AS regions_loaded FROM clean),
j AS (SELECT count(*) AS joined_rows, count(DISTINCT nutrition_record_id) AS matched FROM aligned)
SELECT j.joined_rows, s.nutrition_rows, s.regions_loaded,
       CASE WHEN s.regions_loaded * s.nutrition_rows > 0
            THEN j.joined_rows / (s.regions_loaded * s.nutrition_rows)::DOUBLE END AS reference_ratio,
       CASE WHEN s.nutrition_rows > 0 THEN j.matched / s.nutrition_rows::DOUBLE END AS matched_share
FROM s, j"""

NULL_PROFILE_SQL = f"""
WITH {CLEAN_PANEL_CTE},
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE mortality_record_id IS NULL) AS mortality_record_id,
             count(*) FILTER (WHERE nutrition_record_id IS NULL) AS nutrition_record_id,
             count(*) FILTER (WHERE region IS NULL) AS region,
             count(*) FILTER (WHERE area IS NULL) AS area,
             count(*) FILTER (WHERE year IS NULL) AS year,
             count(*) FILTER (WHERE outcome IS NULL) AS outcome,
             count(*) FILTER (WHERE exposure IS NULL) AS exposure FROM aligned),
u AS (UNPIVOT c ON mortality_record_id, nutrition_record_id, region, area, year, outcome, exposure
      INTO NAME column_name VALUE missing)
SELECT column_name, missing, 100.0 * missing / n AS missing_pct FROM u WHERE missing > 0"""

PANEL_RANGE_VIOLATIONS_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT 'outcome_negative' AS rule, count(*) FILTER (WHERE outcome < 0) AS violations,
       count(*) FILTER (WHERE outcome < 0) > 0 AS any_violation FROM aligned
UNION ALL
SELECT 'exposure_over_100', count(*) FILTER (WHERE exposure > 100), count(*) FILTER (WHERE exposure > 100) > 0 FROM aligned"""

EXPOSURE_COVERAGE_BY_REGION_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT region, count(*) AS rows, count(exposure) AS with_exposure, count(exposure) / count(*)::DOUBLE AS coverage
FROM aligned GROUP BY region"""

DISTINCT_REGIONS_YEARS_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT DISTINCT 'region' AS kind, region AS value FROM aligned
UNION
SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM aligned"""

YEARLY_MEAN_OUTCOME_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT year, count(*) AS rows, avg(outcome) AS mean_outcome FROM aligned GROUP BY year"""

REGION_YEAR_TRENDS_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT region, year, count(*) AS rows, avg(outcome) AS mean_outcome, avg(exposure) AS mean_exposure
FROM aligned GROUP BY region, year"""


def _corr(x: str, y: str) -> str:
    # Pearson correlation over complete pairs; NULL for a constant measure or fewer than two pairs.
    return (
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


PANEL_ABS_CORRELATION_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT count(*) FILTER (WHERE outcome IS NOT NULL AND exposure IS NOT NULL) AS pairs,
       abs({_corr('outcome', 'exposure')}) AS abs_correlation
FROM aligned"""

_CONFIDENCE = """CASE WHEN {n} < 30 OR coverage < 0.6 THEN 0.0 WHEN coverage >= 0.8 THEN 1.0
                ELSE (coverage - 0.6) / 0.2 END"""

REGION_PATTERNS_CTE = f"""
{CLEAN_PANEL_CTE},
fa AS (SELECT a.*, f.healthcare_access, f.development_level
       FROM aligned a LEFT JOIN region_factors f ON a.region = f.region),
pat AS (
    SELECT region, count(*) AS total_rows,
           count(*) FILTER (WHERE outcome IS NOT NULL AND exposure IS NOT NULL) AS valid_rows,
           count(exposure) / count(*)::DOUBLE AS coverage,
           avg(outcome) AS mean_outcome,
           {_corr('outcome', 'exposure')} AS correlation,
           {_corr('outcome / (healthcare_access * development_level)', 'exposure')} AS adjusted_correlation
    FROM fa GROUP BY region
),
patterns AS (SELECT *, {_CONFIDENCE.format(n='valid_rows')} AS confidence FROM pat)"""

REGION_PATTERNS_SQL = f"WITH {REGION_PATTERNS_CTE} SELECT * FROM patterns"

REGION_EXPOSURE_IMPACT_SQL = f"""
WITH {CLEAN_PANEL_CTE},
fa AS (SELECT a.*, f.healthcare_access FROM aligned a LEFT JOIN region_factors f ON a.region = f.region),
g AS (
    SELECT region,
           count(*) FILTER (WHERE outcome IS NOT NULL AND exposure IS NOT NULL) AS data_points,
           count(exposure) / count(*)::DOUBLE AS coverage,
           {_corr('exposure', 'outcome')} AS correlation,
           {_corr('exposure * healthcare_access', 'outcome')} AS adjusted_correlation
    FROM fa GROUP BY region
)
SELECT *, {_CONFIDENCE.format(n='data_points')} AS confidence FROM g"""

REGION_COMPARISON_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT region, avg(outcome) AS mean_outcome, avg(exposure) AS mean_exposure, {_corr('outcome', 'exposure')} AS correlation
FROM aligned GROUP BY region"""

PERIOD_ANALYSIS_SQL = f"""
WITH {CLEAN_PANEL_CTE},
periods(period, start_year, end_year) AS (VALUES ('historical', 1986, 1999), ('transitional', 2000, 2009), ('modern', 2010, 2020))
SELECT p.period, p.start_year, p.end_year, count(a.year) AS rows, avg(a.outcome) AS mean_outcome,
       avg(a.exposure) AS mean_exposure, {_corr('a.outcome', 'a.exposure')} AS correlation
FROM periods p LEFT JOIN aligned a ON a.year BETWEEN p.start_year AND p.end_year
GROUP BY p.period, p.start_year, p.end_year"""

INTERVAL_WIDTH_BY_REGION_YEAR_SQL = f"""
WITH {CLEAN_PANEL_CTE}
SELECT region, year, count(*) AS intervals, avg(upper - lower) AS mean_width
FROM clean WHERE source = 'mortality' AND lower IS NOT NULL AND upper IS NOT NULL
GROUP BY region, year"""

PRIORITY_REGIONS_SQL = f"""
WITH {REGION_PATTERNS_CTE}
SELECT CAST(row_number() OVER (ORDER BY mean_outcome DESC, region) AS INTEGER) AS rank, region, mean_outcome
FROM patterns WHERE mean_outcome IS NOT NULL
ORDER BY mean_outcome DESC, region LIMIT 3"""

REGION_INSIGHTS_SQL = f"""
WITH {REGION_PATTERNS_CTE}
SELECT region,
       printf('%.2f', round(mean_outcome, 2)) AS mean_text,
       CASE WHEN adjusted_correlation IS NULL THEN 'Insufficient data'
            ELSE printf('%.1f', round(adjusted_correlation * 100, 1)) || '%' END AS correlation_text,
       CASE WHEN mean_outcome > 50 THEN 'High' WHEN mean_outcome > 20 THEN 'Medium' ELSE 'Low' END AS priority,
       CASE WHEN coverage > 0.8 THEN 'High' WHEN coverage > 0.6 THEN 'Medium' ELSE 'Low' END AS quality
FROM patterns"""

POTENTIAL_IMPACT_SQL = f"""
WITH {REGION_PATTERNS_CTE}
SELECT sum(mean_outcome * adjusted_correlation) AS potential_impact, count(*) AS regions_counted
FROM patterns WHERE mean_outcome IS NOT NULL AND adjusted_correlation IS NOT NULL"""

ESTIMATED_BENEFIT_CTE = f"""
{REGION_PATTERNS_CTE},
benefit AS (
    SELECT sum(mean_outcome) * abs(sum(adjusted_correlation)) * 0.01 AS estimated_benefit, count(*) AS regions_counted
    FROM patterns WHERE mean_outcome IS NOT NULL AND adjusted_correlation IS NOT NULL
)"""

ESTIMATED_BENEFIT_SQL = f"WITH {ESTIMATED_BENEFIT_CTE} SELECT * FROM benefit"

ECONOMIC_IMPACT_SQL = f"""
WITH {ESTIMATED_BENEFIT_CTE},
b AS (SELECT 'overall' AS scope, estimated_benefit AS benefit FROM benefit
      UNION ALL SELECT region, mean_outcome * abs(adjusted_correlation) FROM patterns)
SELECT scope, benefit, benefit * 200000 AS economic_value FROM b"""

_U = "CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT) / 4294967296.0"

HOLDOUT_SPLIT_SQL = f"""
WITH {CLEAN_PANEL_CTE},
h AS (SELECT mortality_record_id, nutrition_record_id,
             {_U.format(text="'42:' || mortality_record_id || ':' || nutrition_record_id")} AS u FROM aligned)
SELECT mortality_record_id, nutrition_record_id, u, u < 0.2 AS is_test FROM h"""

PANEL_ROW_SHUFFLE_SQL = f"""
WITH {CLEAN_PANEL_CTE},
h AS (SELECT mortality_record_id, nutrition_record_id,
             {_U.format(text="'42:' || mortality_record_id || ':' || nutrition_record_id")} AS u FROM aligned)
SELECT mortality_record_id, nutrition_record_id,
       row_number() OVER (ORDER BY u, mortality_record_id, nutrition_record_id) AS position FROM h"""

PANEL_JITTER_SQL = f"""
WITH {CLEAN_PANEL_CTE},
h AS (SELECT mortality_record_id, nutrition_record_id, exposure AS value,
             1 + (2 * {_U.format(text="'42:1:' || mortality_record_id || ':' || nutrition_record_id")} - 1) * 0.01 AS factor
      FROM aligned)
SELECT mortality_record_id, nutrition_record_id, value, factor, value * factor AS jittered FROM h"""

PANEL_CSV_EXPORT_SQL = PANEL_ALIGN_SQL

REGION_ONE_HOT_SQL = f"""
WITH {CLEAN_PANEL_CTE},
m AS (SELECT record_id, region FROM clean WHERE source = 'mortality'),
cats AS (SELECT region AS category FROM (SELECT DISTINCT region FROM m WHERE region IS NOT NULL)
         ORDER BY region OFFSET 1)
SELECT m.record_id, cats.category, CASE WHEN m.region = cats.category THEN 1.0 ELSE 0.0 END AS indicator
FROM m CROSS JOIN cats"""
