"""DuckDB SQL asking the same questions as the readings jobs, over a view named
``readings`` holding the raw table. Tests run it beside the Spark jobs and
compare the results."""

# White space trimmed from raw fields: space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _whole(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, {_WS}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({col}, {_WS}) AS INTEGER) END")


def _decimal(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, {_WS}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({col}, {_WS}) AS DOUBLE) END")


LOADED_READINGS_SQL = f"""
SELECT station, {_whole('month')} AS month, {_whole('day')} AS day, {_whole('hour')} AS hour,
       (({_decimal('temp')} / 10) - 32) * 5 / 9 AS celsius, flag,
       {_decimal('latitude')} AS latitude, {_decimal('longitude')} AS longitude,
       {_decimal('elevation')} AS elevation, state, name
FROM readings WHERE {_whole('month')} IS NOT NULL
"""

TOP_STATE_PER_MONTH_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL}),
g AS (SELECT state, month, avg(celsius) AS avg_temp FROM loaded GROUP BY state, month
      HAVING avg(celsius) IS NOT NULL)
SELECT state, month, avg_temp FROM (SELECT *, max(avg_temp) OVER (PARTITION BY month) AS best FROM g)
WHERE avg_temp >= best - 1e-9 * greatest(1.0, abs(best))
"""

TOP_STATE_PER_SEASON_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL}),
s AS (SELECT *, CASE WHEN month IN (3,4,5) THEN 'spring' WHEN month IN (6,7,8) THEN 'summer'
                     WHEN month IN (9,10,11) THEN 'autumn' WHEN month IN (12,1,2) THEN 'winter' END AS season
      FROM loaded),
g AS (SELECT state, season, avg(celsius) AS avg_temp FROM s GROUP BY state, season
      HAVING avg(celsius) IS NOT NULL)
SELECT state, season, avg_temp FROM (SELECT *, max(avg_temp) OVER (PARTITION BY season) AS best FROM g)
WHERE avg_temp >= best - 1e-9 * greatest(1.0, abs(best))
"""

SUMMER_STATE_RANKING_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL})
SELECT state, avg(celsius) AS avg_temp FROM loaded WHERE month BETWEEN 6 AND 8
GROUP BY state ORDER BY avg_temp DESC NULLS LAST, state NULLS FIRST
"""

MEAN_TEMP_BY_STATE_MONTH_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL})
SELECT state, month, avg(celsius) AS avg_temp, CAST(count(*) AS BIGINT) AS reading_count
FROM loaded GROUP BY state, month
"""

_STEP_DELTAS_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY month NULLS FIRST, day NULLS FIRST,
                                   hour NULLS FIRST, celsius NULLS FIRST, state NULLS FIRST) AS rn
      FROM loaded),
d AS (SELECT o.*, lag(celsius) OVER w AS prev_celsius, lag(month) OVER w AS prev_month,
             lag(day) OVER w AS prev_day, lag(hour) OVER w AS prev_hour,
             lag(celsius) OVER w - celsius AS delta
      FROM o WINDOW w AS (PARTITION BY station ORDER BY rn))
"""

STEP_CHANGE_EXTREMES_SQL = _STEP_DELTAS_SQL + """
SELECT state, station, max(delta) AS max_delta, min(delta) AS min_delta FROM d GROUP BY station, state
"""

# Hours since January 1 of a non-leap year, null for an invalid time.
_HOY = """CASE WHEN {m} BETWEEN 1 AND 12 AND {h} BETWEEN 0 AND 23
  AND {d} BETWEEN 1 AND [31,28,31,30,31,30,31,31,30,31,30,31][{m}]
  THEN (([0,31,59,90,120,151,181,212,243,273,304,334][{m}] + {d} - 1) * 24 + {h}) END"""

STEP_CHANGE_EXTREMES_CONSECUTIVE_SQL = _STEP_DELTAS_SQL + f"""
, c AS (SELECT *, CASE WHEN ({_HOY.format(m='month', d='day', h='hour')})
                          - ({_HOY.format(m='prev_month', d='prev_day', h='prev_hour')}) = 1
                       THEN delta END AS cdelta FROM d)
SELECT state, station, max(cdelta) AS max_delta, min(cdelta) AS min_delta FROM c
GROUP BY station, state HAVING max(cdelta) IS NOT NULL
"""

LARGEST_STEP_CHANGE_SQL = _STEP_DELTAS_SQL + """
SELECT state, station, delta, month, day, hour FROM (
  SELECT *, row_number() OVER (PARTITION BY station, state
      ORDER BY abs(delta) DESC, month NULLS FIRST, day NULLS FIRST, hour NULLS FIRST, delta DESC) AS r
  FROM d WHERE delta IS NOT NULL)
WHERE r = 1
"""

HOTTEST_JULY_NOON_PER_STATION_SQL = f"""
WITH r AS (SELECT station, {_whole('month')} AS month, {_whole('day')} AS day, {_whole('hour')} AS hour,
                  {_decimal('temp')} AS temp_raw FROM readings),
k AS (SELECT * FROM r WHERE month = 7 AND hour = 12 AND day IS NOT NULL AND temp_raw IS NOT NULL)
SELECT station, day, temp_raw FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY temp_raw DESC, day) AS rn FROM k)
WHERE rn = 1
"""

SNAPSHOT_AT_SQL = f"""
SELECT station, name, {_decimal('temp')} AS temp_raw FROM readings
WHERE {_whole('month')} = 9 AND {_whole('day')} = 22 AND {_whole('hour')} = 17
ORDER BY name NULLS FIRST, temp_raw NULLS FIRST, station NULLS FIRST
"""

COUNT_READINGS_AT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS reading_count FROM readings
WHERE {_whole('month')} = 9 AND {_whole('day')} = 22 AND {_whole('hour')} = 17
"""

READINGS_CSV_ROUNDTRIP_SQL = """
SELECT """ + ", ".join(f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" for c in
                       ["station", "month", "day", "hour", "temp", "flag", "latitude", "longitude",
                        "elevation", "state", "name"]) + """
FROM readings
"""

RESTATED_READINGS_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL}),
v AS (SELECT DISTINCT station, month, day, hour, celsius FROM loaded
      WHERE day IS NOT NULL AND hour IS NOT NULL AND celsius IS NOT NULL)
SELECT station, month, day, hour, min(celsius) AS min_celsius, max(celsius) AS max_celsius,
       CAST(count(*) AS BIGINT) AS distinct_values
FROM v GROUP BY ALL HAVING count(*) > 1
"""

STATION_COVERAGE_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL}),
h AS (SELECT DISTINCT station, {_HOY.format(m='month', d='day', h='hour')} AS h FROM loaded
      WHERE celsius IS NOT NULL),
g AS (SELECT station, h, h - lag(h) OVER (PARTITION BY station ORDER BY h) - 1 AS gap FROM h WHERE h IS NOT NULL)
SELECT station, CAST(count(*) AS BIGINT) AS usable_hours, count(*) / 8760.0 AS coverage,
       CAST(max(gap) AS BIGINT) AS longest_gap_hours
FROM g GROUP BY station
"""

_HEADER = " AND ".join(f"{c} = '{c.upper()}'" for c in
                       ["station", "month", "day", "hour", "temp", "flag", "latitude", "longitude",
                        "elevation", "state", "name"])
READINGS_QUALITY_SQL = f"""
WITH c AS (
  SELECT state, CAST(count(*) AS BIGINT) AS raw_rows,
         CAST(count(*) FILTER (WHERE coalesce({_HEADER}, false)) AS BIGINT) AS header_rows,
         CAST(count(*) FILTER (WHERE {_whole('month')} IS NULL) AS BIGINT) AS no_month_rows,
         CAST(count(*) FILTER (WHERE {_whole('month')} IS NOT NULL AND {_decimal('temp')} IS NULL) AS BIGINT)
           AS no_temp_rows
  FROM readings GROUP BY state),
r AS (SELECT state, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
        SELECT state, count(*) AS n FROM readings
        GROUP BY station, month, day, hour, temp, flag, latitude, longitude, elevation, state, name)
      GROUP BY state)
SELECT c.state, raw_rows, header_rows, no_month_rows, no_temp_rows, repeated_rows
FROM c JOIN r ON c.state IS NOT DISTINCT FROM r.state
"""

MONTHLY_ANOMALIES_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL}),
s AS (SELECT state, month, avg(celsius) AS mean_celsius, stddev_samp(celsius) AS sd FROM loaded GROUP BY ALL)
SELECT l.station, l.state, l.month, l.day, l.hour, l.celsius, s.mean_celsius,
       (l.celsius - s.mean_celsius) / s.sd AS z_score
FROM loaded l JOIN s ON l.state IS NOT DISTINCT FROM s.state AND l.month = s.month
WHERE l.celsius IS NOT NULL AND s.sd > 0 AND abs((l.celsius - s.mean_celsius) / s.sd) > 3
"""

FLAG_SUMMARY_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL})
SELECT state, flag, CAST(count(*) AS BIGINT) AS readings, CAST(count(celsius) AS BIGINT) AS with_temp,
       avg(celsius) AS avg_temp
FROM loaded GROUP BY state, flag
"""

SEASONAL_STEP_CHANGES_SQL = _STEP_DELTAS_SQL + """
SELECT state, CASE WHEN month IN (3,4,5) THEN 'spring' WHEN month IN (6,7,8) THEN 'summer'
                   WHEN month IN (9,10,11) THEN 'autumn' WHEN month IN (12,1,2) THEN 'winter' END AS season,
       max(delta) AS max_delta, min(delta) AS min_delta, CAST(count(*) AS BIGINT) AS changes
FROM d WHERE delta IS NOT NULL GROUP BY 1, 2
"""

STATION_MOVES_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL})
SELECT * FROM (
  SELECT station, CAST(count(DISTINCT latitude) AS BIGINT) AS latitudes,
         CAST(count(DISTINCT longitude) AS BIGINT) AS longitudes,
         CAST(count(DISTINCT elevation) AS BIGINT) AS elevations,
         min(latitude) AS min_latitude, max(latitude) AS max_latitude,
         min(longitude) AS min_longitude, max(longitude) AS max_longitude,
         min(elevation) AS min_elevation, max(elevation) AS max_elevation
  FROM loaded GROUP BY station)
WHERE latitudes > 1 OR longitudes > 1 OR elevations > 1
"""

HOTTEST_STATION_PER_STATE_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL}),
g AS (SELECT state, month, station, avg(celsius) AS avg_temp FROM loaded GROUP BY ALL
      HAVING avg(celsius) IS NOT NULL)
SELECT state, month, station, avg_temp FROM (
  SELECT *, max(avg_temp) OVER (PARTITION BY state, month) AS best FROM g)
WHERE avg_temp >= best - 1e-9 * greatest(1.0, abs(best))
"""

READINGS_DAILY_RANGE_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL})
SELECT station, month, day, min(celsius) AS min_celsius, max(celsius) AS max_celsius,
       CAST(count(*) AS BIGINT) AS readings, max(celsius) - min(celsius) AS spread
FROM (SELECT DISTINCT station, month, day, hour, celsius FROM loaded WHERE day IS NOT NULL AND celsius IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1
"""
