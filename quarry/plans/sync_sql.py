"""DuckDB SQL listing the changes that bring environments in line with
production, one kind of change at a time."""

SCHEMA_SYNC_PLAN_SQL = """
WITH s AS (SELECT DISTINCT upper(site) AS site, upper(env) AS env, table_name, column_name,
                  data_type, data_length, is_pk, num_precision, num_scale FROM catalog_columns),
p AS (SELECT * FROM s WHERE env = 'PRD'),
o AS (SELECT * FROM s WHERE env <> 'PRD' AND site IN (SELECT site FROM p)),
e AS (SELECT DISTINCT site, env FROM o),
pt AS (SELECT DISTINCT e.site, e.env, table_name FROM p JOIN e ON e.site = p.site),
ot AS (SELECT DISTINCT site, env, table_name FROM o),
pc AS (SELECT DISTINCT e.site, e.env, table_name, column_name FROM p JOIN e ON e.site = p.site),
oc AS (SELECT DISTINCT site, env, table_name, column_name FROM o),
-- definitions on one side only make a column of both sides a changed one
pd AS (SELECT e.site, e.env, p.* EXCLUDE (site, env) FROM p JOIN e ON e.site = p.site),
diff AS ((SELECT * FROM pd EXCEPT SELECT * FROM o) UNION ALL (SELECT * FROM o EXCEPT SELECT * FROM pd)),
changed AS (SELECT DISTINCT site, env, table_name, column_name FROM diff SEMI JOIN pc USING (site, env, table_name, column_name)
            SEMI JOIN oc USING (site, env, table_name, column_name)),
missing AS (SELECT * FROM pc EXCEPT SELECT * FROM oc),
touched AS (SELECT *, 'change_column' AS action FROM changed UNION ALL SELECT *, 'add_column' FROM missing),
one AS (SELECT site, table_name, column_name, count(*) AS n, any_value(struct_pack(
          a := data_type, b := data_length, c := is_pk, d := num_precision, e := num_scale)) AS d FROM p GROUP BY ALL)
SELECT site, env, 'create_table' AS action, table_name, NULL AS column_name, NULL AS data_type, NULL AS data_length,
       NULL AS is_pk, NULL AS num_precision, NULL AS num_scale FROM (SELECT * FROM pt EXCEPT SELECT * FROM ot)
UNION ALL SELECT site, env, 'drop_table', table_name, NULL, NULL, NULL, NULL, NULL, NULL FROM (SELECT * FROM ot EXCEPT SELECT * FROM pt)
UNION ALL SELECT site, env, 'drop_column', table_name, column_name, NULL, NULL, NULL, NULL, NULL
  FROM (SELECT * FROM oc EXCEPT SELECT * FROM pc) SEMI JOIN pt USING (site, env, table_name)
UNION ALL SELECT t.site, env, CASE WHEN n > 1 THEN 'review_column' ELSE action END, t.table_name, t.column_name,
  CASE WHEN n = 1 THEN d.a END, CASE WHEN n = 1 THEN d.b END, CASE WHEN n = 1 THEN d.c END,
  CASE WHEN n = 1 THEN d.d END, CASE WHEN n = 1 THEN d.e END
  FROM touched t JOIN one USING (site, table_name, column_name)
"""
