"""Byte-pair encoding of whole texts by walking a trie of their words.

In a byte-pair encoding, the encoding of a prefix ends in exactly one token t
such that the text before t ends in a token that stays apart from t. So the
last token of every prefix follows from the last tokens of shorter prefixes,
and words that share a prefix share all of its states. The distinct words of
a block of texts are visited in depth-first order of their trie (which is
their sorted order), and each shared prefix is worked out once."""

from __future__ import annotations

import json
import math
import os
import re
import sys
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from quarry.llm.words import slices
from quarry.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Letters and numbers below this code point are the same in all Unicode versions in use.
_STABLE = 0x530
#: Words whose encoding a worker remembers, at about 140 bytes each.
_MAX_CACHED = 400_000


def _char_class(first_letters: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(_STABLE) if unicodedata.category(chr(c))[0] in first_letters)


def _splitter() -> re.Pattern:
    """The byte-level splitting rule for texts of stable characters."""
    letter, number, space = _char_class("L"), _char_class("N"), r"\t\n\v\f\r \x85\xa0"
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, then U+0100 upwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary with its merges, read from tokenizer JSON."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        of = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        size = max(*self.ids.values(), *self.special.values()) + 1
        self.token = [b""] * size
        for token, i in chain(self.ids.items(), ((s.encode(), i) for s, i in self.special.items())):
            self.token[i] = token
        #: Rank of each merge, and for a merged token its two parts and that rank.
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (bytes(of[c] for c in part) for part in (merge if isinstance(merge, list) else merge.split(" ")))
            one, two, both = self.ids[left], self.ids[right], self.ids[left + right]
            self.rank[one << 32 | two] = rank
            self.parts.setdefault(both, (one, two, rank))
        self.edges: tuple[dict, dict] = {}, {}
        lengths = defaultdict(set)
        for token in self.ids:
            lengths[token[-3:]].add(len(token))
        #: By the last three bytes of a text, the lengths of tokens it may end in, longest first.
        self.lengths = {end: sorted(found.union(*(lengths.get(end[i:], ()) for i in range(1, len(end)))), reverse=True)
                        for end, found in lengths.items() if len(end) == 3}
        self.apart: dict[int, bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.tokens: pa.Array | None = None
        self.split_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pattern = _splitter()
        self.unstable = re.compile(f"[^\x00-{chr(_STABLE - 1)}]")

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts at the left (0) or right (1) edge of a token while it is
        merged, from its byte to itself, each with the rank that ends it."""
        if (found := self.edges[side].get(token)) is None:
            found, part, until = [], token, math.inf
            while True:
                found.append((part, until))
                if part not in self.parts:
                    break
                until = self.parts[part][2]
                part = self.parts[part][side]
            self.edges[side][token] = found = found[::-1]
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side encode to themselves: at no time
        does a merge across their border come before the merges beside it
        (of equal merges, the left one comes first)."""
        ones, twos, i, j, apart = self.edge(left, 1), self.edge(right, 0), 0, 0, True
        while apart:
            (one, one_until), (two, two_until) = ones[i], twos[j]
            across = self.rank.get(one << 32 | two, math.inf)
            if across < one_until and across <= two_until:
                apart = False
            elif one_until == two_until == math.inf:
                break
            elif one_until <= two_until:
                i += 1
            else:
                j += 1
        self.apart[left << 32 | right] = apart
        return apart

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words, each shared prefix once."""
        id_of, lengths, apart, token, encoded = self.ids.get, self.lengths.get, self.apart.get, self.token, self.encoded
        before, last = b"", [0]
        for word, text in sorted((w.encode(), w) for w in words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths(word[end - 3:end], (2, 1)) if end > 2 else (2, 1):
                    start = end - length
                    if start >= 0 and (i := id_of(word[start:end])) is not None:
                        if not start:
                            break
                        fits = apart(last[start] << 32 | i)
                        if fits or fits is None and self.stay_apart(last[start], i):
                            break
                last.append(i)
            before, found, end = word, [], len(word)
            while end:
                found.append(last[end])
                end -= len(token[last[end]])
            found.reverse()
            encoded[text] = array("i", found).tobytes()

    def pieces(self, text: str) -> list[str]:
        """Words as the byte-level rule splits them."""
        if self.unstable.search(text) is None:
            return self.pattern.findall(text)
        rule = ByteLevel(add_prefix_space=False)
        return [text[a:b] for _, (a, b) in rule.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as the bytes of 32-bit numbers."""
        split = []
        for text in texts:
            parts, at = [], 0
            for m in self.split_special.finditer(text):
                parts += [self.pieces(text[at:m.start()]), self.special[m[0]]]
                at = m.end()
            split.append([*parts, self.pieces(text[at:] if at else text)])
        words = set().union(*(p for parts in split for p in parts if isinstance(p, list)))
        if len(self.encoded) > _MAX_CACHED:
            self.encoded.clear()
            self.apart.clear()
        self.learn(words - self.encoded.keys())
        known = self.encoded.__getitem__
        return [b"".join(chain.from_iterable(
            map(known, p) if isinstance(p, list) else [p.to_bytes(4, sys.byteorder)] for p in parts)) for parts in split]

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """The text of each list of token ids; null for null."""
        if self.tokens is None:
            self.tokens = pa.array(self.token, pa.large_binary())
        flat = self.tokens.take(ids.flatten())
        lengths = np.diff(np.frombuffer(flat.buffers()[1], dtype=np.int64, count=len(flat) + 1)) if len(flat) else []
        data, ends = flat.buffers()[2] or b"", np.concatenate([[0], np.cumsum(lengths)])
        counts = np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
        bounds = ends[counts].astype(np.int64).tolist()
        return [str(data[a:b], "utf-8", "replace") if known else None
                for a, b, known in zip(bounds, bounds[1:], ids.is_valid().to_pylist())]


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = vocabulary.encode([t or "" for t in batch.column("text").to_pylist()])
        offsets = np.zeros(len(found) + 1, dtype=np.int32)
        np.cumsum([len(ids) // 4 for ids in found], out=offsets[1:])
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*batch.schema.names[:-1], "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vocabulary.decode(part.column("ids")), pa.string())],
                                             names=[*part.schema.names, "decoded"])


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Columns of ``docs`` other than text, and ``ids``: the token ids of the
    whole text, as ``array<int>``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file; the
    parsed vocabulary, whose size does not depend on the data, is broadcast.
    A null or empty text has no tokens. Strings of special tokens in a text
    become those tokens. A column named ``ids`` of ``docs`` is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_json))
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "ids")], "text")
    schema = StructType([*kept.drop("text").schema, StructField("ids", ArrayType(IntegerType()))])
    return kept.mapInArrow(lambda batches: _encoded(batches, sent.value), schema)


def decode_tokens(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text of its ``ids``, special tokens
    included; null ids give a null text."""
    sent = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_json))
    kept = encoded.select(*[F.col(f"`{c}`") for c in encoded.columns if c not in ("ids", "decoded")], "ids")
    schema = StructType([*kept.schema, StructField("decoded", StringType())])
    return kept.mapInArrow(lambda batches: _decoded(batches, sent.value), schema)


def read_vocabulary(folder: str | None = None) -> str:
    """Content of the vocabulary file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document, how many tokens its text has, and digests of the token
    ids and of the text decoded from them."""
    both = decode_tokens(encode_texts(docs.select("doc_id", "text"), tokenizer_json), tokenizer_json)
    return both.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every text of ``documents``."""
    return token_digests(read_table(spark, root, "documents"), read_vocabulary())
