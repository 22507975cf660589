"""DuckDB SQL asking the same questions as the text jobs, over views ``verses`` and
``roster_lines``."""

# Line with one trailing carriage return removed, its label and its body.
_LINE = "regexp_replace(line, '\\r$', '')"
_KEYED_SQL = f"""
SELECT line_no, {_LINE} AS l,
       CASE WHEN strpos({_LINE}, chr(9)) > 0 THEN split_part({_LINE}, chr(9), 1) ELSE {_LINE} END AS ref,
       CASE WHEN strpos({_LINE}, chr(9)) > 0 THEN split_part({_LINE}, chr(9), 2) END AS text
FROM verses
"""
# A token: a run of characters other than space, tab, LF, CR, FF, VT.
_TOKEN = "'[^ \\t\\n\\r\\f\\x0b]+'"


def _words(strip: str, keep_empty: bool) -> str:
    cond = "" if keep_empty else "WHERE length(word) > 0"
    return f"""
SELECT trim(tok, '{strip}') AS word FROM (
  SELECT unnest(regexp_extract_all(lower(text), {_TOKEN})) AS tok FROM ({_KEYED_SQL}) WHERE text IS NOT NULL)
{cond}
"""


_EDGE = ".,;:?!()"
_PUNCT_NO_DQUOTE = "!#$%&''()*+,-./:;<=>?@[\\]^_`{|}~"

PARSE_KEYED_TEXT_SQL = f"SELECT line_no, ref, text FROM ({_KEYED_SQL})"

WORD_COUNT_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({_words(_EDGE, False)}) GROUP BY word"

WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(length(word) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS count
FROM ({_words(_EDGE, True)}) GROUP BY 1
"""

TOP_WORDS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({_words(_PUNCT_NO_DQUOTE, False)})
GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

EXACT_VOCABULARY_SIZE_SQL = f"""
SELECT CAST(count(DISTINCT word) AS BIGINT) AS distinct_words FROM ({_words(_EDGE, False)})
"""

LONGEST_RECORDS_SQL = f"""
SELECT lower(ref) AS ref, CAST(len(regexp_extract_all(text, {_TOKEN})) AS BIGINT) AS token_count
FROM ({_KEYED_SQL}) WHERE text IS NOT NULL ORDER BY token_count DESC, ref LIMIT 1
"""

_DEL = "translate({x}, ',.;?!-', '')"
MOST_DISTINCT_WORDS_SQL = f"""
SELECT lower({_DEL.format(x='ref')}) AS ref,
       CAST(len(list_distinct(regexp_extract_all(lower({_DEL.format(x='text')}), {_TOKEN}))) AS BIGINT)
         AS distinct_words
FROM ({_KEYED_SQL}) WHERE text IS NOT NULL ORDER BY distinct_words DESC, ref LIMIT 1
"""

_DELIM = "[ \\t\\n\\r\\f\\x0b.,;:!]"
COUNT_RECORDS_WITH_WORD_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS record_count FROM ({_KEYED_SQL})
WHERE regexp_matches(l, '{_DELIM}(men|Men){_DELIM}')
"""

COUNT_RECORDS_WITH_SUFFIX_SQL = """
SELECT CAST(count(*) AS BIGINT) AS record_count FROM verses
WHERE contains(line, 'men!') OR contains(line, 'Men!')
"""

_FORM_DELIM = "[ \\t\\n\\r\\f\\x0b[:punct:]]"
WORD_FORM_HISTOGRAM_SQL = f"""
SELECT replace(replace(m, ' ', ''), chr(9), '') AS form, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT unnest(regexp_extract_all(l, '(?:^|{_FORM_DELIM})(?:men|Men)(?:{_FORM_DELIM}|$)')) AS m
  FROM ({_KEYED_SQL}))
GROUP BY 1
"""

OVERSIZED_VALUES_SQL = """
SELECT line_no, CAST(strlen(line) AS BIGINT) AS value_bytes FROM verses WHERE strlen(line) > 10000
"""

PLAYERS_BY_FEDERATION_SEX_SQL = """
SELECT substr(m, 11, 3) AS federation, substr(m, 15, 1) AS sex, CAST(count(*) AS BIGINT) AS player_count
FROM (SELECT unnest(regexp_extract_all(line, ' {10}[A-Z]{3} [MF]')) AS m FROM roster_lines)
GROUP BY 1, 2
"""

COUNT_PLAYERS_SQL = f"""
WITH top AS (SELECT federation FROM ({PLAYERS_BY_FEDERATION_SEX_SQL}) GROUP BY federation
             ORDER BY sum(player_count) DESC, federation LIMIT 1)
SELECT 'M' AS sex, CAST(count(*) FILTER (WHERE contains(line, (SELECT federation FROM top) || ' M')) AS BIGINT)
       AS player_count FROM roster_lines
UNION ALL
SELECT 'F', CAST(count(*) FILTER (WHERE contains(line, (SELECT federation FROM top) || ' F')) AS BIGINT)
FROM roster_lines
"""

RECORD_LENGTHS_BY_BOOK_SQL = f"""
SELECT regexp_replace(ref, '\\s+\\S*$', '') AS book, CAST(count(*) AS BIGINT) AS records,
       avg(len(regexp_extract_all(text, {_TOKEN}))) AS mean_tokens,
       CAST(max(len(regexp_extract_all(text, {_TOKEN}))) AS BIGINT) AS max_tokens
FROM ({_KEYED_SQL}) WHERE text IS NOT NULL GROUP BY 1
"""
