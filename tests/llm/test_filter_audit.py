"""The filter audit against filters applied one after another, text by text.
All texts and labels are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from quarry.llm import filter_audit


def failed(docs):
    """Part and failed filters of every text, the labels not counted."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield source or "", {f for f, fails in {
            "A": len(words) < 50, "B": len(set(words)) < 0.65 * len(words), "C": len(re.findall("[A-Z]", text)) > 0.05 * len(text),
            "D": bool(set(text) & set("#$%&*|")), "E": doc_id is None or first[text] < doc_id}.items() if fails}


def test_steps_equal_filters_applied_in_turn(spark):
    rnd = random.Random(11)
    text = lambda: rnd.choice(("", "#", "A B ")) + " ".join(f"w{rnd.randrange(rnd.choice((30, 900)))}" for _ in range(rnd.choice((3, 49, 50, 70))))
    texts = [text() for _ in range(25)] + [None, "", " \t\n", "é" * 40_000, "x " * 30_000]
    docs = [(i, rnd.choice(texts), rnd.choice(("web", "books", "", None))) for i in range(150)]
    docs += [(None, "w1 alone", "web"), (7, "é only here", "web")]
    labels = [(i, rnd.choice((0, 1, None)), rnd.choice((0, 1))) for i in range(0, 150, 2)]
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    marked = [(part, fails, i in good, i in toxic) for (i, *_), (part, fails) in zip(docs, failed(docs))]
    # a text without a doc_id comes last, so one that has no copy is the first of its kind
    marked[150] = ("web", {"A"}, False, False)
    expected = {}
    for part in {m[0] for m in marked}:
        rows, total = [m for m in marked if m[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [m for m in left if f in m[1]], [m for m in left if f not in m[1]]
                total[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in m[1] for m in rows) - len(gone), sum(m[1] == {f} for m in rows),
                    sum(m[2] for m in gone), sum(m[3] for m in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(total[order[step - 1]])
    found = filter_audit.audit_filters(spark.createDataFrame(docs, "doc_id long, text string, source string"),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == expected


def test_odd_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "web", 5, 6)], "doc_id long, text string, source string, good int, failed int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, part string")
    assert filter_audit.audit_filters(docs, labels).where("filter_order = 'ABCDE' and step = 1").first().removed == 1
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_potential_gives_each_filter_its_fair_share():
    # two filters that remove the same 6 texts share them; the third removes 4 more alone
    worth = [0, 6, 6, 6, 4, 10, 10, 10]
    potential, scale = filter_audit.potentials(worth)
    assert [(potential[7] - potential[7 & ~(1 << i)]) / scale for i in range(3)] == [3, 3, 4]
