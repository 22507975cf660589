"""DuckDB SQL asking the same questions as the player jobs. It takes the words
of a line apart from its end, instead of matching the whole line."""

LOAD_PLAYERS_SQL = r"""
WITH w AS (SELECT line_no, regexp_extract_all(line, '[^ \t]+') AS w FROM roster_lines),
y AS (SELECT *, regexp_full_match(w[-1], '[0-9]{4}') AND regexp_full_match(w[-2], '[0-9]{1,4}')
             AND regexp_full_match(w[-3], '[MF]|[A-Z]{2,3}') AS has_year FROM w),
r AS (SELECT line_no, CASE WHEN has_year THEN w[-1] END AS birth_year, CASE WHEN has_year THEN w[:-2] ELSE w END AS w FROM y),
t AS (SELECT line_no, birth_year, w[-1] AS rating, w[:-2] AS w FROM r),
s AS (SELECT line_no, birth_year, rating, CASE WHEN regexp_full_match(w[-1], '[A-Z]{2,3}') THEN w[-1] END AS title,
             CASE WHEN regexp_full_match(w[-1], '[A-Z]{2,3}') THEN w[:-2] ELSE w END AS w FROM t)
SELECT line_no, CAST(w[1] AS BIGINT) AS player_id, array_to_string(w[2:-3], ' ') AS name, upper(w[-2]) AS federation,
       w[-1] AS sex, title, CAST(rating AS INTEGER) AS rating, CAST(birth_year AS INTEGER) AS birth_year
FROM s WHERE len(w) >= 4 AND regexp_full_match(w[1], '[0-9]{1,18}') AND regexp_full_match(w[-2], '[A-Za-z]{3}')
  AND regexp_full_match(w[-1], '[MF]') AND regexp_full_match(rating, '[0-9]{1,4}')
"""

FEDERATION_RANKING_SQL = f"""
WITH p AS (SELECT federation, player_id, max(rating) AS rating FROM ({LOAD_PLAYERS_SQL}) GROUP BY ALL),
f AS (SELECT federation, count(*) AS players, list_sum(list_sort(list(rating), 'DESC')[:10]) / 10 AS mean_rating
      FROM p GROUP BY federation HAVING count(*) >= 10)
SELECT rank() OVER (ORDER BY mean_rating DESC) AS position, federation, players, mean_rating FROM f
"""
