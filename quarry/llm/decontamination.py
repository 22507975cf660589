"""Benchmark decontamination: find passages of test items in training texts.

Test items are cut into windows of consecutive words. Their hashes are
broadcast, every document is scanned once, and each hash hit is verified on
the words themselves before it counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import arrow_schema, find_words, slices
from quarry.sources.tables import read_table

WINDOW = 10
SPAN = "struct<word_from: bigint, word_to: bigint, char_from: bigint, char_to: bigint>"
_FILTER_BITS = 20


class ItemWindows:
    """All windows of some test items. Per window length: a bitmap over hashes
    that lets most words pass at once, the sorted hashes, and where in the
    items each window begins. Takes about ten bytes per byte of text."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        self.ids = [item_id for item_id, _ in items]
        self.words = find_words([text for _, text in items])
        self.words.sums = self.words.sums[:0]
        lengths = np.minimum(window, self.words.counts())
        self.seen = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            at, found = self.words.runs(length)
            own = lengths[self.words.doc[at]] == length
            order = np.argsort(found[own], kind="stable")
            every = found[own][order]
            bitmap = np.zeros(1 << _FILTER_BITS, dtype=bool)
            bitmap[every >> np.uint64(64 - _FILTER_BITS)] = True
            self.seen[length] = (bitmap, every, at[own][order])

    def occurrences(self, words, length: int) -> Iterator[tuple[int, set]]:
        """Positions of words at which a window of ``length`` words begins, and
        the ids of the items that hold it, compared by their text."""
        bitmap, every, begins = self.seen[length]
        at, found = words.runs(length)
        near = bitmap[found >> np.uint64(64 - _FILTER_BITS)]
        at, found = at[near], found[near]
        low, high = np.searchsorted(every, found, "left"), np.searchsorted(every, found, "right")
        known: dict[bytes, set] = {}
        for i in np.flatnonzero(high > low).tolist():
            text = window_text(words, int(at[i]), length)
            if (ids := known.get(text)) is None:
                ids = known[text] = {self.ids[self.words.doc[j]] for j in begins[low[i]:high[i]].tolist()
                                     if window_text(self.words, j, length) == text}
            if ids:
                yield int(at[i]), ids


def window_text(words, at: int, length: int) -> bytes:
    return b" ".join(words.data[words.start[i]:words.end[i]].lower() for i in range(at, at + length))


def _scan(batches: Iterator[pa.RecordBatch], windows: ItemWindows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        words = find_words(texts)
        hit = np.zeros(len(words.hash) + 1, dtype=np.int32)
        items = defaultdict(set)
        for length in windows.seen:
            for i, found in windows.occurrences(words, length):
                items[int(words.doc[i])] |= found
                hit[i] += 1
                hit[i + length] -= 1
        covered = np.cumsum(hit[:-1]) > 0
        first_word = np.searchsorted(words.doc, np.arange(len(texts) + 1))
        spans = [_spans(words, covered, first_word[d], first_word[d + 1], texts[d], d) if d in items else []
                 for d in range(len(texts))]
        ids = [sorted(items[d], key=lambda x: (x is not None, x)) if d in items else [] for d in range(len(texts))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(first_word)), pa.array(ids, schema.field("items").type),
             pa.array(spans, schema.field("spans").type)], schema=schema)


def _spans(words, covered: np.ndarray, low: int, high: int, text: bytes, doc: int) -> list[dict]:
    """Runs of covered words of one text, in words and in characters."""
    edges = np.flatnonzero(np.diff(covered[low:high].view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    spans, begin = [], int(words.first_byte[doc])
    for a, b in edges.reshape(-1, 2).tolist():
        start, end = int(words.start[low + a]) - begin, int(words.end[low + b - 1]) - begin
        chars = len(text[:start].decode())
        spans.append({"word_from": a, "word_to": b, "char_from": chars,
                      "char_to": chars + len(text[start:end].decode())})
    return spans


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               max_block_bytes: int = 16 << 20) -> DataFrame:
    """Occurrences of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but not none, is one window. One row per document: doc_id, n_words,
    items (ids of the items with a window in it, sorted), spans (the runs of
    words inside any occurrence, in words and in characters).

    The item windows are broadcast in blocks of at most ``max_block_bytes`` of
    item text, measured first: a larger benchmark takes one scan per block and
    the findings are merged, so no broadcast grows with the benchmark. The
    result is the same for any size of block; repeated rows stay.

    Null and empty texts have no words; other columns are ignored."""
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    texts = benchmark.select("item_id", F.encode("text", "UTF-8").alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * size // max_block_bytes)) if size > max_block_bytes else 1
    source = docs.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    if blocks > 1:  # rows are told apart by doc_id and text
        source = source.select(F.struct("doc_id", F.sha2("text", 256).alias("digest")).alias("doc_id"), "text")
    out = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words bigint, items array<{item_type}>, spans array<{SPAN}>"
    schema = arrow_schema(out)
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(ItemWindows([tuple(r) for r in part.collect()], window))
        one = source.mapInArrow(lambda batches, sent=sent: _scan(batches, sent.value, schema), out)
        found = one if found is None else found.union(one)
    return found if blocks == 1 else merge_findings(found, blocks)


def merge_findings(found: DataFrame, scans: int) -> DataFrame:
    """The findings of several scans, whose doc_id also has a digest of the
    text, as one row per document. Equal rows are merged and repeated again."""
    joined = found.groupBy("doc_id", "n_words").agg(
        (F.count(F.lit(1)) / scans).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    merged = F.expr(f"""
        aggregate(spans, cast(array() as array<{SPAN}>), (done, s) ->
            case when size(done) > 0 and element_at(done, -1).word_to >= s.word_from then
                concat(slice(done, 1, size(done) - 1), array(named_struct(
                    'word_from', element_at(done, -1).word_from,
                    'word_to', greatest(element_at(done, -1).word_to, s.word_to),
                    'char_from', element_at(done, -1).char_from,
                    'char_to', greatest(element_at(done, -1).char_to, s.char_to))))
            else concat(done, array(s)) end)""")
    return joined.withColumn("spans", merged).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id.doc_id", "n_words", "items", "spans")


def hit_words() -> F.Column:
    """Number of words inside any occurrence."""
    return F.expr("aggregate(spans, 0L, (n, s) -> n + s.word_to - s.word_from)")


def remove_spans(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``docs`` with the found passages cut out of their texts. Repeated rows
    stay, as do all other columns. Rows with a null doc_id are left as they
    are, and of different texts with one doc_id none is cut, since it is not
    known which of them a passage is in."""
    kept = F.expr("""
        aggregate(_spans, named_struct('at', 0L, 'text', ''),
            (a, s) -> named_struct('at', s.char_to,
                'text', concat(a.text, substring(text, cast(a.at + 1 as int), cast(s.char_from - a.at as int)))),
            a -> concat(a.text, substring(text, cast(a.at + 1 as int), length(text))))""")
    spans = leaks.groupBy(F.col("doc_id").alias("_leak_id")).agg(F.min("spans").alias("_spans"), F.max("spans").alias("_last")).where(
        (F.size("_spans") > 0) & (F.col("_spans") == F.col("_last")))
    joined = docs.join(spans, F.col("doc_id") == F.col("_leak_id"), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def drop_leaking(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a passage was found."""
    hit = leaks.where(F.size("spans") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``, what it holds of ``benchmark``."""
    leaks = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return leaks.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
