"""Toxicity of texts from subword embeddings.

A text is read in overlapping windows of words. The embeddings of a window's
words and of the character n-grams inside them are averaged and fed to a
linear softmax; embeddings and softmax are trained together. Misspelled or
inflected insults share n-grams with known ones. The score of a text is that
of its worst window, so one insult counts as much in a long text as in a
short one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.words import Words, find_words, return_memory, run_hashes, slices
from quarry.sources.tables import read_table

BUCKETS = 1 << 17
NGRAMS = (3, 5)
DIMENSIONS = 4
WINDOW, STEP = 4, 2
ROUNDS, EPOCHS, RATE, DECAY = 8, 20, 0.1, 0.02
#: A window with fewer subwords is averaged as if it had zero vectors besides.
LEAST_SUBWORDS = 32
#: Subwords in fewer training texts than this are left out.
LEAST_TEXTS = 5
#: Windows of a clean text to train on, the worst ones first.
CLEAN_WINDOWS = 8
#: Labelled texts of each class that the model is trained on, at most, and
#: their greatest length in characters: training happens in one process.
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 50_000


@dataclass
class Features:
    """Subwords of a block of texts: bucket and byte position of each, in
    order of position; and windows of words: text, first and last subword."""

    bucket: np.ndarray
    doc: np.ndarray
    low: np.ndarray
    high: np.ndarray


def features(words: Words) -> Features:
    """Buckets of every word and of the n-grams inside it, and the windows.
    A word that repeats the one before it adds nothing."""
    fresh = np.flatnonzero((np.diff(words.hash, prepend=np.uint64(0)) != 0) | (np.diff(words.doc, prepend=-1) != 0))
    hashes, places = [words.hash[fresh]], [words.start[fresh]]
    for n in NGRAMS:
        at, found = run_hashes(words, n, fresh)
        hashes.append(found + np.uint64(n))
        places.append(at)
    place = np.concatenate(places)
    order = np.argsort(place, kind="stable")
    bucket = (np.concatenate(hashes) >> np.uint64(64 - 17)).astype(np.int32)[order]
    counts = words.counts()
    per_doc = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1) * (counts > 0)
    doc = np.repeat(np.arange(len(counts)), per_doc)
    step = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    last_word = np.cumsum(counts)[doc]
    first = last_word - counts[doc] + step * STEP
    last = np.minimum(first + WINDOW, last_word) - 1
    place = place[order]
    return Features(bucket, doc, np.searchsorted(place, words.start[first]) if len(doc) else first,
                    np.searchsorted(place, words.end[last]) if len(doc) else last)


def _joined(parts: list[Features], texts_each: int) -> Features:
    """The features of several blocks of ``texts_each`` texts as one."""
    before = np.cumsum([0, *(len(p.bucket) for p in parts)])
    return Features(np.concatenate([p.bucket for p in parts]),
                    np.concatenate([p.doc + i * texts_each for i, p in enumerate(parts)]),
                    np.concatenate([p.low + n for p, n in zip(parts, before)]),
                    np.concatenate([p.high + n for p, n in zip(parts, before)]))


@dataclass
class Model:
    """What a subword adds to the logit, and the logit of a text without words."""

    weight: np.ndarray
    bias: float

    def window_logits(self, f: Features) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weight[f.bucket], dtype=np.float64)])
        return self.bias + (sums[f.high] - sums[f.low]) / np.maximum(LEAST_SUBWORDS, f.high - f.low)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        f = features(find_words(texts))
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, f.doc, self.window_logits(f))
        worst[np.isinf(worst)] = self.bias
        return 1 / (1 + np.exp(-np.clip(worst, -30, 30)))


def train(texts: list[bytes], toxic: np.ndarray, seed: int = 0) -> Model:
    """Train embeddings and softmax on labelled texts.

    Only some windows of a toxic text are toxic, so each round trains on the
    window of every text that the last round found worst, and on a random one
    of every clean text. Texts without words are left out; without texts of
    both classes, the model scores everything by the share of toxic texts, and
    without any text below one half."""
    rng = np.random.default_rng(seed)
    if not texts:
        return Model(np.zeros(BUCKETS, dtype=np.float32), -1.0)
    f = _joined([features(find_words(texts[i:i + 100])) for i in range(0, len(texts), 100)], 100)
    return_memory()
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model = Model(np.zeros(BUCKETS, dtype=np.float32), float(np.log(share / (1 - share))))
    if len(np.unique(toxic[f.doc])) < 2:
        return model
    begin, until = (np.flatnonzero(np.diff(f.doc, prepend=-1)), np.flatnonzero(np.diff(f.doc, append=-1)))
    whole = Features(f.bucket, f.doc[begin], f.low[begin], f.high[until])
    kept = _frequent(whole)
    embedding = (rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * kept[:, None]).astype(np.float32)
    softmax = np.vstack([rng.normal(0, 1, (DIMENSIONS, 2)), [[0, 0]]]).astype(np.float32)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (embedding, softmax)]
    for turn in range(ROUNDS):
        if turn == 0:
            rows, low, high = whole.doc, whole.low, whole.high
        else:
            chosen = _worst(f, model.window_logits(f), toxic)
            rows, low, high = f.doc[chosen], f.low[chosen], f.high[chosen]
        is_toxic = toxic[rows].astype(np.int64)
        sizes = high - low
        divisor = np.maximum(LEAST_SUBWORDS, sizes).astype(np.float32)
        row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        shift = (low - np.cumsum(sizes) + sizes).astype(np.int32)
        place = shift[row]
        place += np.arange(len(row), dtype=np.int32)
        bucket = f.bucket[place]
        known = kept[bucket]
        row, bucket = row[known], bucket[known]
        del place, known
        order = np.argsort(bucket, kind="stable")
        by_bucket, in_order = row[order], bucket[order]
        del order
        # both are sorted, so values begin where they change
        begins, starts = (np.flatnonzero(np.diff(x, prepend=np.int32(-1))) for x in (in_order, row))
        used, full = in_order[begins], row[starts]
        del row, in_order
        weight = 0.5 / np.bincount(is_toxic, minlength=2)[is_toxic]
        for epoch in range(EPOCHS):
            mean = np.zeros((len(sizes), DIMENSIONS + 1), dtype=np.float32)
            for d in range(DIMENSIONS):
                mean[full, d] = np.add.reduceat(embedding[:, d][bucket], starts) / divisor[full]
            mean[:, -1] = 1
            logits = mean @ softmax
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(p)), is_toxic] -= 1
            error = (p * weight[:, None]).astype(np.float32)
            back = (error @ softmax[:-1].T) / divisor[:, None]
            step = turn * EPOCHS + epoch + 1
            _adam(softmax, slice(None), mean.T @ error, moments[1], step)
            gradient = np.column_stack([np.add.reduceat(back[:, d][by_bucket], begins) for d in range(DIMENSIONS)])
            _adam(embedding, used, gradient, moments[0], step)
            embedding *= 1 - DECAY
        difference = softmax[:, 1] - softmax[:, 0]
        model = Model(embedding @ difference[:-1], float(difference[-1]))
    return model


def _worst(f: Features, logits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The worst window of every toxic text and the worst few of every clean one."""
    order = np.lexsort((-logits, f.doc))
    begins = np.flatnonzero(np.diff(f.doc[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
    return order[place < np.where(toxic[f.doc[order]] == 1, 1, CLEAN_WINDOWS)]


def _frequent(whole: Features) -> np.ndarray:
    """Which buckets occur in enough texts to learn from."""
    texts = np.zeros(BUCKETS, dtype=np.int32)
    for low, high in zip(whole.low, whole.high):
        texts[np.unique(whole.bucket[low:high])] += 1
    return texts >= LEAST_TEXTS


def _adam(values: np.ndarray, rows, gradient: np.ndarray, moments: list[np.ndarray], step: int) -> None:
    first, second = moments
    first[rows] = 0.9 * first[rows] + 0.1 * gradient
    second[rows] = 0.99 * second[rows] + 0.01 * gradient**2
    values[rows] -= RATE * (first[rows] / (1 - 0.9**step)) / (np.sqrt(second[rows] / (1 - 0.99**step)) + 1e-10)


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> list:
    """Rows (text, toxic) to train on: of each class the documents that come
    first in an order by hash, so that the sample does not depend on how the
    tables are stored. Only these rows reach the caller. Labels other than 0
    and 1, null texts and texts over SAMPLE_CHARS are left out."""
    fit = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id")
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").join(fit, "doc_id", "left_semi")
    order = [F.xxhash64("doc_id"), "doc_id", "toxic"]
    ids = [r for toxic in (0, 1) for r in known.where(F.col("toxic") == toxic).orderBy(*order).limit(per_class).collect()]
    chosen = docs.sparkSession.createDataFrame(ids, known.schema)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(*order, "text").select("text", "toxic").collect()


def train_model(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the texts of ``docs`` (doc_id, text) that ``labels``
    (doc_id, toxic) marks."""
    rows = training_sample(docs, labels)
    model = train([r.text.encode() for r in rows], np.array([r.toxic for r in rows], dtype=np.int64))
    del rows
    return_memory()
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        scores = model.scores([t or b"" for t in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Columns of ``docs`` other than text, and ``score`` (0 to 1) of the
    whole text. Null and empty texts get the score of a text without words. A
    column named ``score`` of ``docs`` is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "score")]
    schema = StructType([*docs.select(*others).schema, StructField("score", DoubleType())])
    source = docs.select(*others, F.encode("text", "UTF-8").alias("text"))
    return source.mapInArrow(lambda batches: _scored(batches, sent.value), schema)


def held_out() -> F.Column:
    """A fifth of all documents, by a checksum of their id; never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from the labelled
    documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_model(docs, read_table(spark, root, "labels").where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a model trained on them rejects. Rows
    are scored with all their columns, so repeated rows keep or go together."""
    sent = docs.sparkSession.sparkContext.broadcast(train_model(docs, labels))
    return docs.mapInArrow(lambda batches: _clean(batches, sent.value), docs.schema)


def _clean(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        scores = model.scores([(t or "").encode() for t in batch.column("text").to_pylist()])
        yield batch.filter(pa.array(scores < 0.5))
