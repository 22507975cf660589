"""DuckDB SQL asking the same questions as the deposit jobs, over a view ``deposits``."""

DEDUPE_AND_NUMBER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, commodity NULLS FIRST) AS BIGINT) AS id,
       country, commodity
FROM (SELECT DISTINCT country, commodity FROM deposits)
"""

WRITE_DEPOSITS_BY_COUNTRY_SQL = f"""
SELECT id, commodity, CASE WHEN country = '' THEN NULL ELSE country END AS country
FROM ({DEDUPE_AND_NUMBER_SQL})
"""

COUNTRY_COMMODITY_SETS_SQL = """
SELECT country, list_sort(list_distinct(list(commodity) FILTER (WHERE commodity IS NOT NULL))) AS min_list
FROM deposits GROUP BY country
"""

COUNTRIES_WITH_COMMODITY_SQL = """
SELECT DISTINCT country FROM deposits WHERE commodity = 'Diamond' AND country IS NOT NULL
"""

COUNTRIES_WITH_COMMODITY_PART_SQL = """
SELECT DISTINCT country FROM deposits
WHERE country IS NOT NULL AND list_contains(list_transform(string_split(commodity, ','), lambda x: trim(x)), 'Gold')
"""

DEPOSIT_CHANGES_SQL = """
SELECT country, commodity, 'before' AS side, CAST(count(*) - 1 AS BIGINT) AS copies
FROM deposits GROUP BY country, commodity HAVING count(*) > 1
"""

DEPOSITS_CSV_ROUNDTRIP_SQL = """
SELECT dep_id, CASE WHEN country = '' THEN NULL ELSE country END AS country,
       CASE WHEN commodity = '' THEN NULL ELSE commodity END AS commodity
FROM deposits
"""

COMMODITY_PART_COUNTS_SQL = """
SELECT country, commodity, CAST(count(*) AS BIGINT) AS deposits FROM (
  SELECT DISTINCT country, dep_id, lower(trim(part, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS commodity
  FROM (SELECT country, dep_id, unnest(string_split(commodity, ',')) AS part FROM deposits
        WHERE commodity IS NOT NULL))
WHERE length(commodity) > 0
GROUP BY ALL
"""

COMMODITY_BY_STATUS_SQL = """
SELECT commodity, dev_status, CAST(count(*) AS BIGINT) AS deposits FROM (
  SELECT DISTINCT dep_id, dev_status,
         lower(trim(part, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS commodity
  FROM (SELECT dep_id, dev_status, unnest(string_split(commodity, ',')) AS part FROM deposits
        WHERE commodity IS NOT NULL))
WHERE length(commodity) > 0
GROUP BY ALL
"""

DEPOSITS_NEAR_DUPLICATES_SQL = """
SELECT site_name, country, CAST(count(DISTINCT dep_id) AS BIGINT) AS ids, min(dep_id) AS min_dep_id,
       max(dep_id) AS max_dep_id
FROM deposits WHERE site_name IS NOT NULL AND country IS NOT NULL
GROUP BY site_name, country HAVING count(DISTINCT dep_id) > 1
"""

DEPOSITS_BY_PROVINCE_SQL = """
SELECT country, province, dev_status, CAST(count(*) AS BIGINT) AS deposits
FROM (SELECT DISTINCT country, province, dev_status, dep_id FROM deposits) GROUP BY ALL
"""

COMMODITY_ASSOCIATIONS_SQL = """
WITH c AS (SELECT DISTINCT dep_id, lower(trim(part, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS c
           FROM (SELECT dep_id, unnest(string_split(commodity, ',')) AS part FROM deposits)
           WHERE length(trim(part, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) > 0),
n AS (SELECT c, count(*) AS n FROM c GROUP BY c), t AS (SELECT count(DISTINCT dep_id) AS t FROM c),
p AS (SELECT a.c AS a, b.c AS b, count(*) AS n FROM c a JOIN c b ON a.dep_id = b.dep_id AND a.c < b.c GROUP BY ALL)
SELECT a AS commodity_a, b AS commodity_b, p.n AS deposits_both, x.n AS deposits_a, y.n AS deposits_b, p.n * t / (x.n * y.n) AS lift
FROM p JOIN n x ON x.c = a JOIN n y ON y.c = b, t
"""
