"""Fingerprints of texts from closed syncmers.

A text is cut into pieces of up to four characters that start anew at every
word and punctuation mark; in scripts without spaces every character is one.
Of all runs of five pieces, those are chosen whose smallest inner pair stands
at either edge. The choice depends on the run alone, so a passage has the same
anchors in every text. The smallest hashes of the anchors are the fingerprint;
two versions of a text are matched by the positions of their anchors.
DataFrame functions do all the work."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.line_chunks import let

# Letters and digits of scripts with spaces between words, up to four at a time; any other character alone.
PIECE = r"([a-z0-9A-Z\x{80}-\x{DFF}\x{10A0}-\x{167F}\x{1E00}-\x{1FFF}\x{A000}-\x{F8FF}]{1,4}|\S)"
RUN = 5
#: Hashes kept of a text: at least so many, and one in so many.
SKETCH = 64
ONE_IN = 16


def anchors(text: Column) -> Column:
    """Closed syncmers of a text: hash and position (in pieces) of each. A
    text without any, such as one of fewer than five pieces, has one anchor
    for the whole of it. Null counts as empty."""
    def chosen(pairs: Column) -> Column:
        inner = lambda i: F.least(F.get(pairs, i + 1), F.get(pairs, i + 2))
        edges = lambda first, i: F.least(first, F.get(pairs, i + 3))
        run = lambda first, i: F.when(
            (i < F.size(pairs) - RUN + 1) & (edges(first, i) <= inner(i)),
            F.struct(F.xxhash64(first, F.get(pairs, i + 2), F.get(pairs, i + 3)).alias("hash"), i.alias("position")))
        return F.filter(F.transform(pairs, run), lambda a: a.isNotNull())

    whole = F.coalesce(text, F.lit(""))
    found = let(F.regexp_extract_all(whole, F.lit(PIECE), F.lit(1)), lambda pieces: let(
        F.transform(pieces, lambda p, i: F.xxhash64(p, F.get(pieces, i + 1))), chosen))
    return let(found, lambda a: F.when(F.size(a) > 0, a).otherwise(
        F.array(F.struct(F.xxhash64(whole).alias("hash"), F.lit(0).alias("position")))))


def hashes(found: Column) -> Column:
    """The smallest distinct hashes of anchors, in order: 64, or a sixteenth of
    them if that is more, so that long texts that share little still show it."""
    return let(F.sort_array(F.array_distinct(F.transform(found, lambda a: a.hash))), lambda all_: F.slice(
        all_, F.lit(1), F.greatest(F.lit(SKETCH), F.ceil(F.size(all_) / ONE_IN).cast("int"))))


def sketch(text: Column) -> Column:
    """The smallest distinct hashes of the anchors of a text, in order."""
    return hashes(anchors(text))


def fingerprint(sketched: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of anchors that two texts have in common, from their
    sketches: how many of the smallest hashes of both are in either. Both
    sketches are complete up to the largest hash of the shorter one."""
    known = F.greatest(F.lit(SKETCH), F.least(F.size(one), F.size(other)))
    return let(F.slice(F.sort_array(F.array_union(one, other)), F.lit(1), known), lambda b: F.size(
        F.array_intersect(b, F.array_intersect(one, other))) / F.size(b))


def unmoved(one: Column, other: Column) -> Column:
    """How many anchors two versions of a text have at the same position."""
    places = lambda found: F.transform(found, lambda a: F.xxhash64(a.hash, a.position))
    return F.size(F.array_intersect(places(one), places(other)))
