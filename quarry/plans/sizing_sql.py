"""DuckDB SQL asking the same questions as the sizing and profiling jobs, over
views named after the tables."""


_SEGS = "(SELECT * REPLACE (upper(site) AS site, upper(env) AS env) FROM catalog_segments)"
_COLS = "(SELECT * REPLACE (upper(site) AS site, upper(env) AS env) FROM catalog_columns)"
_KEYS = "(SELECT * REPLACE (upper(site) AS site, upper(env) AS env) FROM catalog_keys)"
_TABS = "(SELECT DISTINCT * REPLACE (upper(site) AS site, upper(env) AS env) FROM catalog_tables)"
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

TABLE_SIZES_SQL = f"""
SELECT site, env, segment_name AS table_name, sum(bytes) / 1048576.0 AS size_mb FROM {_SEGS}
WHERE segment_type = 'TABLE' GROUP BY ALL
"""

TOTAL_SIZE_SQL = f"SELECT site, env, sum(bytes) / 1073741824.0 AS size_gb FROM {_SEGS} GROUP BY ALL"

TOTAL_SIZE_BY_SEGMENT_TYPE_SQL = f"""
SELECT site, env, segment_type, sum(bytes) / 1073741824.0 AS size_gb FROM {_SEGS} GROUP BY ALL
"""

SEGMENT_ORPHANS_SQL = f"""
SELECT site, env, segment_name, segment_type, CAST(sum(bytes) AS BIGINT) AS bytes FROM {_SEGS} s
WHERE segment_type = 'TABLE'
  AND NOT EXISTS (SELECT 1 FROM {_COLS} c WHERE c.site = s.site AND c.env = s.env AND c.table_name = s.segment_name)
GROUP BY ALL
"""

_ROWS = f"trim(rows_reported, {_WS})"
_DATA = f"trim(substr(data, 1, length(data) - 3), {_WS})"
TABLE_ROWS_AND_SIZE_SQL = f"""
SELECT * FROM (
  SELECT site, env, table_name,
         CASE WHEN regexp_full_match({_ROWS}, '[+-]?[0-9]+') THEN TRY_CAST({_ROWS} AS BIGINT) END AS row_count,
         CASE WHEN regexp_full_match({_DATA}, '[+-]?[0-9]+') THEN TRY_CAST({_DATA} AS BIGINT) / 1024.0 END
           AS data_mb
  FROM {_TABS})
WHERE row_count IS NOT NULL AND data_mb IS NOT NULL
"""

TABLE_VOLUME_REPORT_SQL = f"""
SELECT t.site, t.env, t.table_name, t.row_count, c.column_count, t.data_mb
FROM ({TABLE_ROWS_AND_SIZE_SQL}) t
JOIN (SELECT site, env, table_name, CAST(count(DISTINCT column_name) AS BIGINT) AS column_count
      FROM {_COLS} GROUP BY ALL) c
  ON t.site = c.site AND t.env = c.env AND t.table_name = c.table_name
"""

TABLE_OVERVIEW_SQL = f"""
WITH c AS (SELECT site, env, table_name, CAST(count(DISTINCT column_name) AS BIGINT) AS column_count
           FROM {_COLS} GROUP BY ALL),
s AS ({TABLE_SIZES_SQL}),
k AS (SELECT site, env, table_name, CAST(count(DISTINCT column_name) AS BIGINT) AS pk_columns FROM {_KEYS}
      WHERE upper(constraint_type) IN ('P', 'PRIMARY KEY') GROUP BY ALL)
SELECT coalesce(c.site, s.site, k.site) AS site, coalesce(c.env, s.env, k.env) AS env,
       coalesce(c.table_name, s.table_name, k.table_name) AS table_name, column_count, size_mb, pk_columns
FROM c FULL JOIN s ON c.site = s.site AND c.env = s.env AND c.table_name = s.table_name
FULL JOIN k ON coalesce(c.site, s.site) = k.site AND coalesce(c.env, s.env) = k.env
           AND coalesce(c.table_name, s.table_name) = k.table_name
"""

_TABLES = ["readings", "verses", "roster_lines", "deposits", "movies", "reviewers", "ratings",
           "match_results", "catalog_columns", "catalog_keys", "catalog_segments", "catalog_tables"]

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _TABLES)

# String columns of the data tables, in table order.
_STRING_COLUMNS = {
    "readings": ["station", "month", "day", "hour", "temp", "flag", "latitude", "longitude", "elevation",
                 "state", "name"],
    "verses": ["line"],
    "roster_lines": ["line"],
    "deposits": ["site_name", "country", "province", "dev_status", "ore_type", "commodity"],
    "movies": ["title", "director"],
    "reviewers": ["name"],
    "match_results": ["note"],
    "catalog_columns": ["site", "env", "table_name", "column_name", "data_type", "is_pk", "model_data_type",
                        "table_comment", "column_comment"],
    "catalog_keys": ["site", "env", "owner", "table_name", "constraint_name", "constraint_type", "column_name"],
    "catalog_segments": ["site", "env", "owner", "segment_name", "segment_type"],
    "catalog_tables": ["site", "env", "table_catalog", "table_schema", "table_name", "table_type",
                       "rows_reported", "reserved", "data", "index_size", "unused"],
}

MAX_VALUE_BYTES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max(strlen({c})) AS BIGINT) AS max_bytes FROM {t}"
    for t, cols in _STRING_COLUMNS.items() for c in cols)

SCOPE_VOLUME_REPORT_SQL = f"""
WITH t AS (SELECT upper(site) AS site, upper(env) AS env, * EXCLUDE (site, env) FROM catalog_tables),
b AS (SELECT * FROM t WHERE table_type = 'BASE TABLE' AND table_catalog = 'main' AND table_schema = 'dbo'),
s AS (SELECT DISTINCT n.site, e.env, n.table_name FROM b n JOIN t e ON e.site = n.site WHERE n.env = 'PRD'),
c AS (SELECT upper(site) AS site, upper(env) AS env, table_name, count(DISTINCT column_name) AS n FROM catalog_columns GROUP BY ALL),
r AS (SELECT site, env, table_name, max(TRY_CAST(trim(rows_reported) AS BIGINT)) AS row_count,
             max(TRY_CAST(trim(left(data, -3)) AS BIGINT)) / 1024 AS data_mb FROM b GROUP BY ALL)
SELECT s.site, s.env, s.table_name, r.site IS NOT NULL AS found, row_count,
       CASE WHEN r.site IS NOT NULL THEN coalesce(n, 0) END AS column_count, data_mb
FROM s LEFT JOIN r USING (site, env, table_name) LEFT JOIN c ON c.site = s.site AND c.env = s.env AND c.table_name = s.table_name
"""
