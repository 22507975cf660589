"""DuckDB SQL asking the same questions as the catalog jobs, over views
``catalog_columns``, ``catalog_keys``, ``catalog_tables``."""

_COLS = """(SELECT * REPLACE (upper(site) AS site, upper(env) AS env) FROM catalog_columns)"""
_DCOLS = f"(SELECT DISTINCT * FROM {_COLS})"
_KEYS = """(SELECT * REPLACE (upper(site) AS site, upper(env) AS env) FROM catalog_keys)"""
_TABS = """(SELECT * REPLACE (upper(site) AS site, upper(env) AS env) FROM catalog_tables)"""
_PK = "upper(constraint_type) IN ('P', 'PRIMARY KEY')"
_EFF = ("CAST(CASE WHEN lower(data_type) IN ('nvarchar', 'nchar') THEN octet_length "
        "ELSE coalesce(char_length, 0) END AS BIGINT) AS eff_length")
_NUMERIC = ("upper(data_type) NOT LIKE '%CHAR%' AND upper(data_type) IN ('NUMBER', 'NUMERIC', 'DECIMAL', "
            "'DOUBLE', 'FLOAT', 'INT', 'INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT')")
_TEMPORAL = "(upper(data_type) IN ('DATE', 'DATETIME') OR starts_with(upper(data_type), 'TIMESTAMP'))"
_BINARY = "(upper(data_type) NOT LIKE '%CHAR%' AND upper(data_type) IN ('BLOB', 'VARBINARY', 'BINARY', 'IMAGE'))"
_FAMILY = """CASE WHEN upper(data_type) LIKE '%CHAR%' THEN 'character'
  WHEN upper(data_type) IN ('NUMBER', 'NUMERIC', 'DECIMAL', 'DOUBLE', 'FLOAT', 'INT', 'INTEGER', 'BIGINT',
                            'SMALLINT', 'TINYINT') THEN 'numeric'
  WHEN upper(data_type) IN ('DATE', 'DATETIME') OR starts_with(upper(data_type), 'TIMESTAMP') THEN 'temporal'
  WHEN upper(data_type) IN ('BLOB', 'VARBINARY', 'BINARY', 'IMAGE') THEN 'binary'
  WHEN upper(data_type) IN ('TEXT', 'CLOB', 'STRING') THEN 'long_text' ELSE 'other' END"""

LIST_TABLES_SQL = f"""
SELECT DISTINCT site, env, table_catalog, table_schema, table_name FROM {_TABS}
WHERE table_type = 'BASE TABLE'
ORDER BY site, env, table_name, table_catalog NULLS FIRST, table_schema NULLS FIRST
"""

CATALOG_TOTALS_SQL = f"""
SELECT site, env, CAST(count(DISTINCT table_name) AS BIGINT) AS table_count,
       CAST(count(DISTINCT CASE WHEN is_pk = 'Y' THEN table_name END) AS BIGINT) AS pk_table_count
FROM {_COLS} GROUP BY site, env
"""

COLUMN_COUNTS_SQL = f"""
SELECT site, env, table_name, CAST(count(DISTINCT column_name) AS BIGINT) AS column_count
FROM {_COLS} GROUP BY site, env, table_name
"""

DESCRIBE_TABLES_SQL = f"""
SELECT site, env, table_name, column_name, data_type, data_length, column_order, is_pk, num_precision,
       num_scale, model_data_type, table_comment, column_comment, char_length, octet_length
FROM {_COLS} WHERE starts_with(table_name, 'ACCOUNT') OR starts_with(table_name, 'Account')
"""

TYPE_HISTOGRAM_SQL = f"""
SELECT site, env, data_type, CAST(count(*) AS BIGINT) AS column_count FROM {_DCOLS} GROUP BY ALL
"""

TYPE_SIGNATURES_SQL = f"""
SELECT site, env, data_type, eff_length, num_precision, num_scale, CAST(count(*) AS BIGINT) AS column_count
FROM (SELECT *, {_EFF} FROM {_DCOLS}) GROUP BY ALL
"""

OVERSIZED_TYPES_SQL = f"""
SELECT DISTINCT site, env, data_type, eff_length, num_precision, num_scale FROM (SELECT *, {_EFF} FROM {_COLS})
WHERE eff_length > 4000 OR num_precision > 4000 OR num_scale > 4000
"""

NONSTANDARD_TYPES_SQL = f"""
SELECT DISTINCT site, env, data_type, eff_length, num_precision, num_scale FROM (SELECT *, {_EFF} FROM {_COLS})
WHERE data_type IS NOT NULL
  AND lower(data_type) NOT IN ('char', 'nchar', 'varchar', 'nvarchar', 'numeric', 'date', 'datetime')
"""

SPECIAL_TYPE_COUNTS_SQL = f"""
SELECT site, env, table_name, data_type, CAST(count(*) AS BIGINT) AS column_count FROM {_DCOLS}
WHERE ({_FAMILY}) IN ('binary', 'long_text', 'other') GROUP BY ALL
"""

PRECISION_SCALE_HISTOGRAM_SQL = f"""
SELECT site, env, num_precision, num_scale,
       coalesce(CAST(num_precision AS VARCHAR), '') || '.' || coalesce(CAST(num_scale AS VARCHAR), '') AS label,
       CAST(count(*) AS BIGINT) AS column_count
FROM {_DCOLS} WHERE {_NUMERIC} GROUP BY ALL
"""

CHAR_LENGTH_HISTOGRAM_SQL = f"""
SELECT site, env, data_type, data_length, CAST(count(*) AS BIGINT) AS column_count FROM {_DCOLS}
WHERE upper(data_type) LIKE '%CHAR%' GROUP BY ALL
"""

CHAR_WIDTH_PER_TABLE_SQL = f"""
SELECT site, env, table_name, CAST(sum(data_length) AS BIGINT) AS char_width FROM {_DCOLS}
WHERE upper(data_type) LIKE '%CHAR%' GROUP BY ALL ORDER BY char_width DESC NULLS LAST, table_name, site, env
"""

ROW_WIDTH_PER_TABLE_SQL = f"""
SELECT site, env, table_name, CAST(sum(data_length + coalesce(num_precision, 0)) AS BIGINT) AS row_width
FROM {_DCOLS} WHERE NOT coalesce({_BINARY}, false) GROUP BY ALL ORDER BY row_width DESC NULLS LAST, table_name, site, env
"""

BINARY_COLUMNS_SQL = f"SELECT DISTINCT site, env, table_name, column_name, data_type FROM {_COLS} WHERE {_BINARY}"

TEMPORAL_COLUMNS_SQL = f"""
SELECT DISTINCT site, env, table_name, column_name, data_type FROM {_COLS} WHERE {_TEMPORAL}
ORDER BY column_name, table_name, site, env, data_type
"""

TEMPORAL_NAME_FREQUENCY_SQL = f"""
SELECT site, env, column_name, CAST(count(DISTINCT table_name) AS BIGINT) AS table_count FROM {_COLS}
WHERE {_TEMPORAL} GROUP BY ALL
"""

TEMPORAL_TABLES_SQL = f"SELECT DISTINCT site, env, table_name FROM {_COLS} WHERE {_TEMPORAL}"

TABLES_WITH_PK_SQL = f"SELECT DISTINCT site, env, table_name FROM {_KEYS} WHERE {_PK}"

TEMPORAL_TABLES_WITH_PK_SQL = f"""
SELECT * FROM ({TEMPORAL_TABLES_SQL}) t
WHERE EXISTS (SELECT 1 FROM ({TABLES_WITH_PK_SQL}) k
              WHERE k.site = t.site AND k.env = t.env AND k.table_name = t.table_name)
"""

TYPE_VARIETY_SQL = f"""
SELECT site, env, table_name, CAST(count(DISTINCT data_type) AS BIGINT) AS type_count FROM {_COLS} c
WHERE EXISTS (SELECT 1 FROM {_COLS} h WHERE h.site = c.site AND h.env = c.env AND h.table_name = c.table_name
              AND upper(h.data_type) = 'TIMESTAMP(6)')
GROUP BY ALL
"""

TABLES_WITHOUT_PK_SQL = f"""
SELECT DISTINCT site, env, table_name FROM {_TABS} t WHERE table_type = 'BASE TABLE'
AND NOT EXISTS (SELECT 1 FROM ({TABLES_WITH_PK_SQL}) k
                WHERE k.site = t.site AND k.env = t.env AND k.table_name = t.table_name)
"""

PK_COLUMN_COUNTS_SQL = f"""
SELECT t.site, t.env, t.table_name, CAST(coalesce(k.n, 0) AS BIGINT) AS pk_columns
FROM (SELECT DISTINCT site, env, table_name FROM {_TABS}) t
LEFT JOIN (SELECT site, env, table_name, count(DISTINCT column_name) AS n FROM {_KEYS} WHERE {_PK} GROUP BY ALL) k
  ON k.site = t.site AND k.env = t.env AND k.table_name = t.table_name
"""

KEY_COLUMN_COUNTS_SQL = f"""
SELECT t.site, t.env, t.table_name, CAST(coalesce(k.n, 0) AS BIGINT) AS key_columns
FROM (SELECT DISTINCT site, env, table_name FROM {_TABS} WHERE table_type = 'BASE TABLE') t
LEFT JOIN (SELECT c.site, c.env, c.table_name, count(DISTINCT c.column_name) AS n FROM {_COLS} c
           WHERE EXISTS (SELECT 1 FROM {_KEYS} k WHERE k.site = c.site AND k.env = c.env
                         AND k.table_name = c.table_name AND k.column_name = c.column_name)
           GROUP BY ALL) k
  ON k.site = t.site AND k.env = t.env AND k.table_name = t.table_name
"""

LOAD_CATALOG_SNAPSHOT_SQL = f"""
SELECT table_name, column_name, data_type, data_length, column_order, is_pk, num_precision, num_scale,
       model_data_type, table_comment, column_comment, char_length, octet_length
FROM {_COLS} WHERE env = 'PRD' AND site = (SELECT min(site) FROM {_COLS})
"""

EXTRA_TABLES_SQL = f"""
SELECT p.site, e.env, p.table_name
FROM (SELECT DISTINCT site, table_name FROM {_COLS} WHERE env = 'PRD' AND table_name IS NOT NULL) p
JOIN (SELECT DISTINCT site, env FROM {_COLS} WHERE env <> 'PRD') e ON p.site = e.site
WHERE NOT EXISTS (SELECT 1 FROM {_COLS} o WHERE o.site = p.site AND o.env = e.env AND o.table_name = p.table_name)
"""

_PAIRS = f"""
SELECT p.site, o.env, p.table_name, p.column_name,
       p.data_type AS data_type_prd, p.data_length AS data_length_prd, p.is_pk AS is_pk_prd,
       p.num_precision AS num_precision_prd, p.num_scale AS num_scale_prd,
       o.data_type AS data_type_other, o.data_length AS data_length_other, o.is_pk AS is_pk_other,
       o.num_precision AS num_precision_other, o.num_scale AS num_scale_other
FROM {_DCOLS} p JOIN {_DCOLS} o
  ON p.site = o.site AND p.table_name = o.table_name AND p.column_name = o.column_name
WHERE p.env = 'PRD' AND o.env <> 'PRD'
  AND (p.data_type IS DISTINCT FROM o.data_type OR p.data_length IS DISTINCT FROM o.data_length
       OR p.is_pk IS DISTINCT FROM o.is_pk OR p.num_precision IS DISTINCT FROM o.num_precision
       OR p.num_scale IS DISTINCT FROM o.num_scale)
"""

CHANGED_COLUMNS_SQL = _PAIRS

EXTRA_COLUMNS_SQL = f"""
SELECT p.site, e.env, p.table_name, p.column_name
FROM (SELECT DISTINCT site, table_name, column_name FROM {_COLS} WHERE env = 'PRD') p
JOIN (SELECT DISTINCT site, env, table_name FROM {_COLS} WHERE env <> 'PRD') e
  ON p.site = e.site AND p.table_name = e.table_name
WHERE NOT EXISTS (SELECT 1 FROM {_COLS} o WHERE o.site = p.site AND o.env = e.env
                  AND o.table_name = p.table_name AND o.column_name = p.column_name)
"""

CATALOG_KEY_VIOLATIONS_SQL = f"""
SELECT site, env, table_name, column_name, 'duplicate_key' AS problem, CAST(count(*) AS BIGINT) AS row_count
FROM {_COLS} GROUP BY site, env, table_name, column_name HAVING count(*) > 1
UNION ALL
SELECT site, env, table_name, column_name, 'null_required', CAST(count(*) AS BIGINT) FROM {_COLS}
WHERE table_name IS NULL OR column_name IS NULL OR data_type IS NULL OR data_length IS NULL
GROUP BY site, env, table_name, column_name
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
SELECT site, env, 'extra_table' AS kind, table_name, CAST(NULL AS VARCHAR) AS column_name FROM ({EXTRA_TABLES_SQL})
UNION ALL SELECT site, env, 'extra_column', table_name, column_name FROM ({EXTRA_COLUMNS_SQL})
UNION ALL SELECT DISTINCT site, env, 'changed_column', table_name, column_name FROM ({_PAIRS})
"""

DRIFT_SUMMARY_SQL = f"""
SELECT site, env, kind, CAST(count(*) AS BIGINT) AS findings FROM ({SCHEMA_DRIFT_REPORT_SQL}) GROUP BY ALL
"""

_PKS = f"(SELECT DISTINCT site, env, table_name, column_name FROM {_KEYS} WHERE {_PK})"
KEY_DRIFT_SQL = f"""
WITH pk AS {_PKS},
both_sides AS (SELECT DISTINCT p.site, o.env, p.table_name FROM pk p JOIN pk o
               ON p.site = o.site AND p.table_name = o.table_name WHERE p.env = 'PRD' AND o.env <> 'PRD')
SELECT b.site, b.env, b.table_name, p.column_name, 'production_only' AS side
FROM both_sides b JOIN pk p ON p.site = b.site AND p.table_name = b.table_name AND p.env = 'PRD'
WHERE NOT EXISTS (SELECT 1 FROM pk o WHERE o.site = b.site AND o.env = b.env AND o.table_name = b.table_name
                  AND o.column_name = p.column_name)
UNION ALL
SELECT b.site, b.env, b.table_name, o.column_name, 'environment_only'
FROM both_sides b JOIN pk o ON o.site = b.site AND o.env = b.env AND o.table_name = b.table_name
WHERE NOT EXISTS (SELECT 1 FROM pk p WHERE p.site = b.site AND p.env = 'PRD' AND p.table_name = b.table_name
                  AND p.column_name = o.column_name)
"""

ENV_COVERAGE_SQL = f"""
SELECT site, bool_or(env = 'DEV') AS has_dev, bool_or(env = 'SIT') AS has_sit, bool_or(env = 'UAT') AS has_uat,
       bool_or(env = 'PRD') AS has_prd, CAST(count(*) AS BIGINT) AS snapshots
FROM (SELECT DISTINCT site, env FROM {_COLS}) GROUP BY site
"""
