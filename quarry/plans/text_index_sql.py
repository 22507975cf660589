"""DuckDB SQL asking the same questions as the word index jobs."""

from quarry.plans.text_sql import _EDGE, _KEYED_SQL, _TOKEN

_LABELLED_SQL = f"""
SELECT line_no, label, trim(tok, '{_EDGE}') AS word FROM (
  SELECT k.line_no, split_part(v.line, chr(9), 1) AS label, unnest(regexp_extract_all(lower(text), {_TOKEN})) AS tok
  FROM ({_KEYED_SQL}) k JOIN verses v ON v.line_no = k.line_no WHERE text IS NOT NULL)
WHERE length(trim(tok, '{_EDGE}')) > 0
"""

CONCORDANCE_SQL = f"SELECT word, line_no, label, count(*) AS occurrences FROM ({_LABELLED_SQL}) GROUP BY ALL"

BOOK_KEYWORDS_SQL = f"""
WITH w AS (SELECT CASE WHEN contains(label, ' ') THEN regexp_replace(label, ' [^ ]*$', '') ELSE label END AS book, word
           FROM ({_LABELLED_SQL})),
n AS (SELECT count(*) AS n FROM w),
t AS (SELECT book, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY word) - count(*) AS b,
             sum(count(*)) OVER (PARTITION BY book) AS c FROM w GROUP BY book, word),
e AS (SELECT *, c * (a + b) / n AS e, (n - c) * (a + b) / n AS f FROM t, n),
k AS (SELECT *, 2 * (a * ln(a / e) + CASE WHEN b > 0 THEN b * ln(b / f) ELSE 0 END) AS keyness FROM e WHERE a > e)
SELECT book, row_number() OVER (PARTITION BY book ORDER BY round(keyness, 9) DESC, word) AS position, word, a AS occurrences, keyness
FROM k QUALIFY position <= 10
"""
