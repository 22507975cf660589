"""DuckDB SQL asking the same questions as the hourly series jobs. Changes are
found there by joining every row with every row one hour later."""

from quarry.plans.readings_sql import _HOY, _decimal, _whole

_USABLE_SQL = f"""
p AS (SELECT station, state, {_whole('month')} AS m, {_whole('day')} AS d, {_whole('hour')} AS h, {_decimal('temp')} AS t
      FROM readings),
u AS (SELECT station, state, {_HOY.format(m='m', d='d', h='h')} AS hr, t, ((t / 10) - 32) * 5 / 9 AS celsius FROM p
      WHERE t IS NOT NULL AND {_HOY.format(m='m', d='d', h='h')} IS NOT NULL)
"""

_CALENDAR = """CAST(month(DATE '2001-01-01' + CAST(hr // 24 AS INTEGER)) AS INTEGER) AS month,
  CAST(day(DATE '2001-01-01' + CAST(hr // 24 AS INTEGER)) AS INTEGER) AS day, CAST(hr % 24 AS INTEGER) AS hour"""

HOURLY_STATION_SERIES_SQL = f"""
WITH {_USABLE_SQL},
v AS (SELECT station, hr, avg(DISTINCT celsius) AS c FROM u GROUP BY station, hr),
span AS (SELECT station, unnest(range(min(hr), max(hr) + 1)) AS hr FROM v GROUP BY station),
known AS (SELECT s.station, s.hr, b.hr AS hr0, b.c AS c0 FROM span s ASOF JOIN v b ON s.station = b.station AND s.hr >= b.hr),
both_ends AS (SELECT k.*, a.hr AS hr1, a.c AS c1 FROM known k ASOF JOIN v a ON k.station = a.station AND k.hr <= a.hr)
SELECT station, {_CALENDAR}, CASE WHEN hr = hr0 THEN c0 ELSE c0 + (c1 - c0) * (hr - hr0) / (hr1 - hr0) END AS celsius,
       hr = hr0 AS measured
FROM both_ends
"""

LARGEST_HOURLY_CHANGES_SQL = f"""
WITH {_USABLE_SQL},
c AS (SELECT b.state, b.station, b.hr, round(a.t - b.t, 6) AS size, a.celsius - b.celsius AS delta
      FROM u a JOIN u b ON a.station = b.station AND b.hr = a.hr + 1),
r AS (SELECT *, CASE WHEN size > 0 THEN 'drop' ELSE 'rise' END AS direction FROM c WHERE size <> 0)
SELECT state, station, direction, delta, {_CALENDAR} FROM r
QUALIFY row_number() OVER (PARTITION BY station, state, direction ORDER BY abs(size) DESC, hr) = 1
"""
