"""DuckDB statements that state what the sensor cleaning jobs return, used to test the jobs.

Each constant reads the raw ``sensor_readings`` table registered as a view, in a
session whose time zone is UTC; timestamps are returned as plain UTC timestamps.
"""

from lumenfold.sources.tables import SENSOR_COLUMNS

# Model features in window order.
_FEATURES = ["cycle", "sensor2", "sensor3", "sensor4", "sensor7", "sensor11", "sensor12", "sensor15", "setting1", "setting2", "setting3"]

_NO_NAN = ",\n    ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in SENSOR_COLUMNS)

CLEAN_READINGS_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unit, cycle, ts ORDER BY received_at DESC) AS arrival_rank
  FROM sensor_readings
),
clean AS (
  SELECT unit, cycle, CAST(ts AS TIMESTAMP) AS ts, CAST(received_at AS TIMESTAMP) AS accepted_at,
    {_NO_NAN}
  FROM ranked WHERE arrival_rank = 1
)"""

SENSOR_INGEST_SQL = f"WITH {CLEAN_READINGS_CTE} SELECT * FROM clean"

_MOMENTS = ",\n    ".join(
    f"avg(CAST({f} AS DOUBLE)) AS m_{f}, stddev_pop(CAST({f} AS DOUBLE)) AS s_{f}" for f in _FEATURES
)
_Z = ",\n  ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN s_{f} = 0 THEN 0.0 ELSE (CAST({f} AS DOUBLE) - m_{f}) / s_{f} END AS z_{f}"
    for f in _FEATURES
)

SENSOR_STANDARDIZE_SQL = f"""
WITH {CLEAN_READINGS_CTE},
moments AS (SELECT
    {_MOMENTS}
  FROM clean)
SELECT unit, cycle, ts,
  {_Z}
FROM clean CROSS JOIN moments
"""

SENSOR_FIRST_DIFFERENCE_SQL = f"""
WITH {CLEAN_READINGS_CTE},
lagged AS (
  SELECT unit, cycle, ts,
    sensor11 - lag(sensor11) OVER (PARTITION BY unit ORDER BY cycle, ts) AS diff,
    row_number() OVER (PARTITION BY unit ORDER BY cycle, ts) AS rn
  FROM clean
)
SELECT unit, cycle, ts, diff FROM lagged WHERE rn > 1
"""

_DESCRIBE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max
FROM clean"""
    for c in SENSOR_COLUMNS
)

SENSOR_DESCRIBE_SQL = f"WITH {CLEAN_READINGS_CTE}\n{_DESCRIBE}"

_ZROW = ", ".join(f"z_{f}" for f in _FEATURES)

SENSOR_WINDOWS_SQL = f"""
WITH standardized AS ({SENSOR_STANDARDIZE_SQL}),
framed AS (
  SELECT unit, cycle AS end_cycle, ts AS end_ts,
    list([{_ZROW}]) OVER w AS rows,
    row_number() OVER (PARTITION BY unit ORDER BY cycle, ts) AS rn
  FROM standardized
  WINDOW w AS (PARTITION BY unit ORDER BY cycle, ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT unit, end_cycle, end_ts, flatten(rows) AS features FROM framed WHERE rn >= 50
"""

LATEST_WINDOW_PER_UNIT_SQL = f"""
WITH windows AS ({SENSOR_WINDOWS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unit ORDER BY end_cycle DESC, end_ts DESC) AS newest
  FROM windows
)
SELECT unit, end_cycle, end_ts, features FROM ranked WHERE newest = 1
"""

# Readings that arrived at most six hours after their event time, deduplicated as in ingest.
ON_TIME_CTE = f"""
on_time AS (
  SELECT * FROM sensor_readings WHERE received_at <= ts + INTERVAL 6 HOUR
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unit, cycle, ts ORDER BY received_at DESC) AS arrival_rank
  FROM on_time
),
clean AS (
  SELECT unit, cycle, CAST(ts AS TIMESTAMP) AS ts,
    {_NO_NAN}
  FROM ranked WHERE arrival_rank = 1
)"""

SENSOR_STREAM_INGEST_SQL = f"""
WITH {ON_TIME_CTE}
SELECT unit, cycle, ts, sensor2, sensor3, sensor4, sensor7, sensor11, sensor12, sensor15, setting1, setting2, setting3
FROM clean
"""

RECENT_POINTS_STREAM_SQL = f"""
WITH {ON_TIME_CTE},
ranked_points AS (
  SELECT unit, cycle, ts, sensor11 AS value,
    CAST(row_number() OVER (PARTITION BY unit ORDER BY cycle DESC, ts DESC) AS INTEGER) AS position
  FROM clean
)
SELECT unit, position, cycle, ts, value FROM ranked_points WHERE position <= 50
"""

UNIT_SENSOR_SHIFT_SQL = f"""
WITH clean AS ({SENSOR_INGEST_SQL}),
dated AS (
  SELECT *, row_number() OVER (PARTITION BY unit ORDER BY cycle DESC, ts DESC) <= 50 AS is_recent FROM clean
),
readings AS (
  SELECT unit, is_recent, sensor, value
  FROM dated UNPIVOT INCLUDE NULLS (value FOR sensor IN ({", ".join(f"sensor{i}" for i in range(1, 22))}))
),
moments AS (
  SELECT unit, sensor,
    avg(value) FILTER (is_recent) AS recent_mean,
    avg(value) FILTER (NOT is_recent) AS earlier_mean,
    stddev_samp(value) FILTER (NOT is_recent) AS deviation,
    min(value) FILTER (NOT is_recent) < max(value) FILTER (NOT is_recent) AS varies
  FROM readings GROUP BY unit, sensor
)
SELECT unit, sensor, recent_mean, earlier_mean,
  CASE WHEN varies THEN (recent_mean - earlier_mean) / deviation END AS shift
FROM moments
"""
