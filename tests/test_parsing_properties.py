"""The number parsers agree with a plain reading of their rules on random
dirty strings (digits, signs, points, white space, letters, control
characters)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.parsing import decimal_number, whole_number

WS = " \t\n\r\f\u000b"
ALPHABET = "0123456789+-.eE " + "\t\r\nxM" + "\u000b\u0001"


def _whole(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def _decimal(s):
    if s is None:
        return None
    t = s.strip(WS)
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=150, max_size=150))
def test_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(whole_number("v").alias("w"), decimal_number("v").alias("d"), F.col("v")).collect()
    for row in got:
        assert row.w == _whole(row.v), repr(row.v)
        assert row.d == _decimal(row.v), repr(row.v)


LINE_ALPHABET = "ab M.,!()'\"\t\r\n\u000bé"


def _keyed(line):
    if line is None:
        return None, None
    if line.endswith("\r"):
        line = line[:-1]
    if "\t" not in line:
        return line, None
    parts = line.split("\t")
    return parts[0], parts[1]


def _word_count_tokens(text):
    if text is None:
        return []
    words = [t.strip(".,;:?!()") for t in re.split(r"[ \t\n\r\f\u000b]+", text.lower()) if t]
    return [w for w in words if w]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=LINE_ALPHABET, max_size=20)), min_size=100, max_size=100))
def test_keyed_lines_and_tokens_follow_their_rules(spark, lines):
    from collections import Counter

    from quarry.plans.text import parse_keyed_text, word_count
    rows = [(i, v) for i, v in enumerate(lines) if v is not None]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = {r.line_no: (r.ref, r.text) for r in parse_keyed_text(df).collect()}
    assert got == {i: _keyed(v) for i, v in rows}
    counts = {r.word: r["count"] for r in word_count(df).collect()}
    want = Counter(w for _, v in rows for w in _word_count_tokens(_keyed(v)[1]))
    assert counts == dict(want)
