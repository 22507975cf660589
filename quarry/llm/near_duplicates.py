"""Near-duplicate texts by weighted MinHash.

A text is a set of five-word shingles, each weighted by how often it occurs
and how rare it is (TF-IDF). Improved consistent weighted sampling draws
samples that two texts share with a probability equal to their weighted
Jaccard similarity. Texts that agree in a band of samples are compared on all
their shingles: first with a few of them, then, where that leaves several
groups in a band, with every text whose rarest shingles allow for enough
similarity. The links found are joined into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.llm.words import find_words, mix, slices
from quarry.session import fresh_dir
from quarry.sources.tables import read_table, write_new_parquet

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the threshold shares no band in 1 of 5,000 cases: (1 - 0.8**4)**16.
BANDS, ROWS = 16, 4
#: How many texts of a band the others are compared with in each turn.
LEADERS = (1, 4)
#: Document counts of shingles are kept by hash in this many buckets. Against
#: the number of documents, unrelated shingles add about (shingles of a text /
#: buckets) to a count, at any size of the corpus.
COUNT_BUCKETS = 1 << 18
#: Shingles in fewer than this share of documents all count as equally rare.
RARE = 0.02


class Shingles:
    """The distinct shingles of each text of a block, with their counts,
    ordered by text and hash. A text of fewer words is one shingle."""

    def __init__(self, texts: list[bytes]):
        words = find_words(texts)
        counts = words.counts()
        docs, hashes = [], []
        for length in range(1, SHINGLE + 1):
            if length == SHINGLE or (counts == length).any():
                at, found = words.runs(length)
                own = counts[words.doc[at]] == length if length < SHINGLE else slice(None)
                docs.append(words.doc[at][own])
                hashes.append(found[own])
        doc, hashes = np.concatenate(docs), np.concatenate(hashes)
        keys = np.sort((doc.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
        first = np.flatnonzero(np.diff(keys, prepend=np.uint64(2**64 - 1)))
        self.count = np.diff(first, append=len(keys))
        self.key = keys[first] & np.uint64(2**44 - 1)
        self.doc = (keys[first] >> np.uint64(44)).astype(np.int64)
        self.begin = np.searchsorted(self.doc, np.arange(len(texts) + 1))

    def bucket(self) -> np.ndarray:
        return (self.key & np.uint64(COUNT_BUCKETS - 1)).astype(np.int64)

    def weights(self, rarity: np.ndarray) -> np.ndarray:
        return self.count * rarity[self.bucket()]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNT_BUCKETS, dtype=np.int64)
    for batch in slices(batches, "text"):
        total += np.bincount(Shingles(batch.column("text").to_pylist()).bucket(), minlength=COUNT_BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def _documents_by_bucket(texts: DataFrame) -> DataFrame:
    return texts.select("text").mapInArrow(_count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by count bucket, over all of ``texts``
    (text as UTF-8 bytes). Its size does not depend on the data, and only
    buckets that common shingles fall into differ from the rest."""
    documents = texts.count()
    rarity = np.full(COUNT_BUCKETS, np.log(1 + 1 / RARE), dtype=np.float32)
    for bucket, n in _documents_by_bucket(texts).where(F.col("n") > RARE * documents).toLocalIterator():
        rarity[bucket] = np.log(1 + documents / n)
    return rarity


class Sampler:
    """Consistent samples of weighted sets. The random numbers of a shingle
    come from its hash: quantiles of Gamma(2, 1) from tables, a uniform shift
    from the remaining bits."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.scale = _gamma_quantiles(1 << 12)
        self.log_scale = np.log(_gamma_quantiles(1 << 16))

    def bands(self, shingles: Shingles, weights: np.ndarray) -> np.ndarray:
        """For every text with words, in order, a 64-bit key for each band."""
        begin = np.flatnonzero(np.diff(shingles.doc, prepend=-1))
        log_weight = np.log(weights).astype(np.float32)
        samples = np.empty((len(begin), len(self.factors)), dtype=np.uint64)
        for k, factor in enumerate(self.factors):
            x = (shingles.key + np.uint64(1)) * factor
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            r = self.scale[x >> np.uint64(52)]
            shift = ((x >> np.uint64(20)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
            step = np.floor(log_weight / r + shift)
            value = self.log_scale[(x >> np.uint64(36)) & np.uint64(0xFFFF)] - r * (step - shift) - r
            low = mix(x + step.astype(np.int64).view(np.uint64)) >> np.uint64(32)
            ordered = (value + np.float32(256)).view(np.uint32).astype(np.uint64) << np.uint64(32)
            samples[:, k] = np.minimum.reduceat(ordered | low, begin) & np.uint64(0xFFFFFFFF)
        keys = np.zeros((len(begin), BANDS), dtype=np.uint64)
        for row in range(ROWS):
            keys = mix(keys * np.uint64(31) + samples[:, row::ROWS])
        return keys + np.arange(BANDS, dtype=np.uint64)


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of Gamma(2, 1), whose distribution is 1 - (1 + x) exp(-x)."""
    at = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + at) * np.exp(-at), at).astype(np.float32)


def _signed(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    sampler = Sampler()
    for batch in slices(batches, "text", 1 << 20):
        shingles = Shingles(batch.column("text").to_pylist())
        keys = sampler.bands(shingles, shingles.weights(rarity)) if len(shingles.key) else np.empty(0, np.uint64)
        offsets = np.searchsorted(np.unique(shingles.doc), np.arange(batch.num_rows + 1)) * BANDS
        bands = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), bands], names=["id", "digest", "bands"])


def _compared(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(slices(batches, "text_a"), "text_b"):
        one, two = (Shingles(batch.column(c).to_pylist()) for c in ("text_a", "text_b"))
        keys = ((x.doc.astype(np.uint64) << np.uint64(44)) | x.key for x in (one, two))
        _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
        weight_one, weight_two, n = one.weights(rarity), two.weights(rarity), batch.num_rows
        shared = np.bincount(one.doc[i], np.minimum(weight_one[i], weight_two[j]), n)
        either = np.bincount(one.doc, weight_one, n) + np.bincount(two.doc, weight_two, n) - shared
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared / either)],
                                         names=["a", "b", "similarity"])


def _rarest(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, documents: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, up to the first that has more than
    ``1 - threshold`` of the weight before it and itself. ``rest`` is the weight
    from a shingle on, ``total`` that of the text."""
    for batch in slices(batches, "text"):
        shingles = Shingles(batch.column("text").to_pylist())
        order = np.lexsort((shingles.key, documents[shingles.bucket()], shingles.doc))
        weight, doc = shingles.weights(rarity)[order].astype(np.float64), shingles.doc[order]
        total = np.bincount(doc, weight, batch.num_rows)[doc]
        before = np.cumsum(weight) - weight
        rest = total - (before - before[shingles.begin[doc]])
        kept = np.flatnonzero(rest >= threshold * total - 1e-6)
        columns = [batch.column(c).take(pa.array(doc[kept])) for c in ("id", "component", "open")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(shingles.key[order][kept].view(np.int64)), pa.array(rest[kept]), pa.array(total[kept])],
            names=["id", "component", "open", "shingle", "rest", "total"])


def _compare(pairs: DataFrame, texts: DataFrame, rarity: Broadcast) -> DataFrame:
    """``pairs`` (a, b) with their similarity."""
    with_texts = pairs.select("a", "b").distinct().join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return write_new_parquet(
        with_texts.mapInArrow(lambda batches: _compared(batches, rarity.value), "a bigint, b bigint, similarity double"),
        fresh_dir(pairs.sparkSession, "compared"))


def similar_pairs(bands: DataFrame, texts: DataFrame, rarity: Broadcast, threshold: float) -> DataFrame:
    """Links (a, b, similarity) that connect all similar texts of each band.

    ``bands`` has id and band. Of the texts of a band one leads, and the others
    are compared with it; those that are not similar to it are compared with
    four more leaders. Where a band then still has several groups,
    ``missing_pairs`` finds the links between them."""
    spark = bands.sparkSession
    left, links = bands, spark.createDataFrame([], "a bigint, b bigint, similarity double")
    for leaders in LEADERS:
        part = F.pmod(F.xxhash64("id", "band"), F.lit(leaders))
        led = bands.groupBy("band", part.alias("part")).agg(
            F.min(F.struct(F.xxhash64("id", "band", F.lit(1)), "id")).alias("first")).select("band", F.col("first.id").alias("leader"))
        pairs = left.join(led, "band").where("id <> leader").select(
            "id", "band", F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        pairs = write_new_parquet(pairs, fresh_dir(spark, "pairs"))
        if pairs.isEmpty():
            return links
        similar = _compare(pairs, texts, rarity).where(F.col("similarity") >= threshold)
        links = links.union(similar)
        done = pairs.join(similar, ["a", "b"]).select("band", "id")
        left = pairs.select("id", "band").distinct().join(done, ["band", "id"], "left_anti")
    missing = missing_pairs(bands, texts, links, rarity, threshold)
    return links.union(_compare(missing, texts, rarity).where(F.col("similarity") >= threshold)).distinct()


def missing_pairs(bands: DataFrame, texts: DataFrame, links: DataFrame, rarity: Broadcast, threshold: float) -> DataFrame:
    """Pairs (a, b) that ``links`` don't connect and that may be similar,
    among them all similar ones that share a band.

    In each band, the texts outside its largest group are open: one of each
    missing pair is. Two similar texts share one of their rarest shingles, and
    from the first they share on, both have the weight that their similarity
    takes. Few other pairs do, as what many texts have in common comes last."""
    spark = bands.sparkSession
    members = bands.join(connected_components(links.select("a", "b")), "id", "left").select(
        "id", "band", F.coalesce("component", "id").alias("component"))
    members = write_new_parquet(members, fresh_dir(spark, "members"))
    groups = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    mixed = members.join(groups, "band").groupBy("id").agg(
        F.first("component").alias("component"), F.max(F.col("component") != F.col("largest.component")).alias("open"))
    mixed = write_new_parquet(mixed.join(texts, "id"), fresh_dir(spark, "mixed"))
    documents = np.zeros(COUNT_BUCKETS, dtype=np.int64)
    for bucket, n in _documents_by_bucket(mixed).toLocalIterator():
        documents[bucket] = n
    documents = spark.sparkContext.broadcast(documents)
    rarest = write_new_parquet(mixed.mapInArrow(
        lambda batches: _rarest(batches, rarity.value, documents.value, threshold),
        "id bigint, component bigint, open boolean, shingle bigint, rest double, total double"), fresh_dir(spark, "rarest"))
    one, other = rarest.where("open").alias("one"), rarest.alias("other")
    enough = F.least("one.rest", "other.rest") * (1 + threshold) >= (F.col("one.total") + F.col("other.total")) * threshold - 1e-6
    return one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.component") != F.col("other.component"))
                    & (~F.col("other.open") | (F.col("one.id") < F.col("other.id"))) & enough).select(
        F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Groups of ``docs`` (doc_id bigint, text) whose texts are copies or have
    a weighted Jaccard similarity of at least ``threshold``, directly or over
    others.

    One row per doc_id: ``class_id``, the smallest doc_id of its group;
    ``copy_of``, the smallest doc_id with exactly its text; ``n_links``, the
    number of different texts it was compared with and found similar to. Texts without words are
    only grouped with exact copies, null texts with nothing. Rows without a
    doc_id are left out."""
    spark = docs.sparkSession
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("id"), F.encode("text", "UTF-8").alias("text"))
    filled = known.where("text is not null")
    rarity = spark.sparkContext.broadcast(shingle_rarity(filled))
    signed = write_new_parquet(
        filled.select("id", F.sha2("text", 256).alias("digest"), "text").mapInArrow(
            lambda batches: _signed(batches, rarity.value), "id bigint, digest string, bands array<bigint>"),
        fresh_dir(spark, "signed"))
    first = signed.groupBy("digest").agg(F.min("id").alias("copy_of"))
    bands = (signed.join(first.select(F.col("copy_of").alias("id")), "id", "left_semi").dropDuplicates(["id"])
             .select("id", F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    bands = write_new_parquet(bands.join(shared, "band", "left_semi"), fresh_dir(spark, "bands"))
    texts = write_new_parquet(filled.join(bands.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]),
                              fresh_dir(spark, "candidates"))
    links = similar_pairs(bands, texts, rarity, threshold)
    ends = links.select(F.col("a").alias("copy_of")).union(links.select("b"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("id", "copy_of")
    found = (signed.select("id", "digest").join(first, "digest").groupBy("id").agg(F.min("copy_of").alias("copy_of"))
             .join(groups, "copy_of", "left")
             .join(ends.groupBy("copy_of").agg(F.count(F.lit(1)).alias("n_links")), "copy_of", "left"))
    return known.select("id").distinct().join(found, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "copy_of", "id").alias("class_id"),
        F.coalesce("copy_of", "id").alias("copy_of"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of copies and near copies in ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near duplicates: that with
    the smallest doc_id. Rows without a doc_id stay."""
    spare = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
