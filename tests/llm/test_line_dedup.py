"""Removal of repeated passages against a comparison of all runs of lines. All
texts are made up for the tests."""

from __future__ import annotations

import random

from quarry.llm import line_chunks


def without_repeats(docs, least_words):
    """Texts without runs of lines that stand in an earlier document."""
    seen, cut = set(), {}
    for doc_id, text in docs:
        lines = text.split("\n")
        words = [len(line.split()) for line in lines]
        runs = [(a, b) for a in range(len(lines)) for b in range(a, len(lines)) if words[a] and words[b] and sum(words[a:b + 1]) >= least_words]
        gone = set()
        for a, b in runs:
            if "\n".join(lines[a:b + 1]) in seen:
                while b + 1 < len(lines) and not words[b + 1]:
                    b += 1
                gone |= set(range(a, b + 1))
        seen |= {"\n".join(lines[a:b + 1]) for a, b in runs}
        cut[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return cut


def test_cut_texts_equal_a_comparison_of_all_runs(spark):
    rnd = random.Random(10)
    shared = [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(1, 5))) for _ in range(12)] + ["", "  ", "\t", "a  b\tc"]
    docs = []
    for i in range(150):
        at = rnd.randrange(16)
        lines = [f"own {i} {j}" for j in range(rnd.randrange(4))] + (shared * 2)[at:at + rnd.randrange(2, 12)] + [f"more {i}"]
        docs.append((i, "\n".join(lines)))
    found = line_chunks.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), least_words=8)
    expected = without_repeats(docs, 8)
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert sum(expected[i] != text for i, text in docs) > 30


def test_padding_does_not_count_as_words(spark):
    """Closing braces and table cells stay, however far they are indented."""
    padded = [" " * 52 + "}", "| total" + " " * 60 + "| 7 |", "\t" * 60 + "x", "a" + " " * 3 + "é" + " " * 70]
    docs = [(i, "\n".join([f"own {i}", *padded])) for i in range(3)]
    found = line_chunks.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == dict(docs)


def test_very_many_runs_in_one_text(spark):
    rnd = random.Random(3)
    lines = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(50)) for _ in range(3000)]
    mixed = [line for i, text in enumerate(lines) for line in (text, f"own {i}")]
    found = line_chunks.remove_repeated_lines(spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(mixed))], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: "\n".join(lines), 2: "\n".join(f"own {i}" for i in range(3000))}
