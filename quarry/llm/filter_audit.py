"""How quality filters overlap: what each removes in every order, and its fair share.

Whether a text fails a filter does not depend on the other filters, so the
number of texts per set of failed filters tells how all orders turn out. A
coalition of filters removes the texts that fail any of them. Differences
between coalitions are the steps of an order. The potential of a coalition
(Hart and Mas-Colell) follows from those of the coalitions with one filter
less; a filter's Shapley value is the potential of all filters minus that
without it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.line_chunks import let
from quarry.llm.words import arrow_schema
from quarry.sources.tables import read_table

#: A: few words, B: few distinct words, C: many capitals, D: symbols, E: copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_COPY = 1 << FILTERS.index("E")

STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
         "good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_by_itself(text: Column) -> Column:
    """The filters A to D that a text fails, as bits of a number."""
    def bits(words: Column) -> Column:
        n = F.size(words)
        return (F.when(n < LEAST_WORDS, 1).otherwise(0)
                + F.when(100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * n, 2).otherwise(0))

    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint")
    return (let(F.array_remove(F.split(text, WHITE_SPACE, -1), ""), bits)
            + F.when(100 * capitals > MOST_CAPITALS_PERCENT * F.length(text).cast("bigint"), 4).otherwise(0)
            + F.when(text.rlike(SYMBOLS), 8).otherwise(0))


def tally_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of ``docs`` (doc_id, text, source) per part and set of failed
    filters: part, failed (bits in order of FILTERS), n, good and toxic, the
    texts that ``labels`` (doc_id, quality, toxic) marks 1.

    Equal texts fail the same filters, but for the first of them, which is not
    a copy. They are counted together before the first is told apart, so a text
    with very many copies is one row per task. Null texts and sources are
    empty. The smallest doc_id comes first, null last; rows that share it and
    the text count as copies."""
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    marked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed_by_itself(F.col("text")).alias("failed"))
    known = marked.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    copies = known.groupBy("digest", "failed", "part").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "part", "good", "toxic")).alias("first"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("digest", "failed"))
    row = lambda failed, n, good, toxic: F.struct(failed.alias("failed"), n.alias("n"), good.alias("good"), toxic.alias("toxic"))
    as_copies = row(F.col("failed") + _COPY, F.col("n"), F.col("good"), F.col("toxic"))
    apart = F.array(row(F.col("failed"), F.lit(1).cast("bigint"), F.col("first.good").cast("bigint"), F.col("first.toxic").cast("bigint")),
                    row(F.col("failed") + _COPY, F.col("n") - 1, F.col("good") - F.col("first.good"), F.col("toxic") - F.col("first.toxic")))
    return (copies.withColumn("is_first", is_first).select("part", F.inline(F.when(F.col("is_first"), apart).otherwise(F.array(as_copies))))
            .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]))


def potentials(worth: list[int]) -> tuple[list[int], int]:
    """The potential of every coalition (a set of bits), from what each is
    worth; and the number by which all are multiplied to stay whole."""
    players = (len(worth) - 1).bit_length()
    scale = math.lcm(*range(1, players + 1))
    found = [0] * len(worth)
    for group in range(1, len(worth)):
        without = sum(found[group & ~(1 << i)] for i in range(players) if group >> i & 1)
        found[group] = (scale * worth[group] + without) // group.bit_count()
    return found, scale


def removal_steps(tallies: list[dict], filters: str = FILTERS) -> Iterator[dict]:
    """One row per order of ``filters`` and step, from the tallies (failed, n,
    good, toxic) of one part."""
    groups = range(1 << len(filters))
    removed, good, toxic = ([sum(t[c] for t in tallies if t["failed"] & g) for g in groups] for c in ("n", "good", "toxic"))
    total, everyone = sum(t["n"] for t in tallies), groups[-1]
    potential, scale = potentials(removed)
    orders = math.factorial(len(filters))
    bit = {f: 1 << i for i, f in enumerate(filters)}
    share = {f: orders * (potential[everyone] - potential[everyone & ~b]) // scale for f, b in bit.items()}
    for order in permutations(filters):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | bit[f]
            yield {"filter_order": "".join(order), "step": step, "kept": total - removed[after],
                   "removed": removed[after] - removed[before], "redundant": removed[bit[f]] - removed[after] + removed[before],
                   "unique_fails": removed[everyone] - removed[everyone & ~bit[f]], "good_lost": good[after] - good[before],
                   "toxic_lost": toxic[after] - toxic[before], "shapley": share[f]}
            before = after


def _steps(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            part, tallies = batch.slice(at, 1).to_pylist()[0].values()
            yield pa.RecordBatch.from_pylist([{"part": part} | row for row in removal_steps(tallies)], schema)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per source of
    ``docs``. ``removed`` fail it and none before it; ``redundant`` fail it but
    are gone already; ``unique_fails`` fail it alone; ``good_lost`` and
    ``toxic_lost`` are removed texts with these labels. ``shapley`` is the sum
    of ``removed`` over all orders. An empty table gives no rows."""
    per_part = tally_failures(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("tallies"))
    schema = arrow_schema(STEPS)
    return per_part.mapInArrow(lambda batches: _steps(batches, schema), STEPS)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The filter audit of ``documents``, with ``labels``."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
