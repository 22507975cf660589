"""Operators for training text against brute force, exact round trips and
odd rows. All texts, numbers and chat turns are made up for the tests."""

from __future__ import annotations

import io
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quarry.llm import (
    bpe, chat, decontamination, licenses, line_chunks, near_duplicates, pseudonyms, syncmers, toxicity, warc,
)
from pyspark.sql import functions as F
from quarry.operators import components

ODD = [(1, None), (2, ""), (3, " \n\n "), (4, "é"), (5, "one two three"), (5, "one two three"), (None, "no id"), (6, "w " * 30_000)]


def words(rnd, n, of=5000):
    return " ".join(f"w{rnd.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, repeated and long texts, with clashing column names."""
    return spark.createDataFrame(ODD, "doc_id long, text string").select(
        "*", *[F.lit(1).alias(c) for c in ("ids", "score", "replaced", "removed_lines", "spans", "band", "hash")])


def test_leaks_equal_brute_force_in_one_scan_or_several(spark):
    rnd = random.Random(3)
    items = [(i, words(rnd, n, 12)) for i, n in enumerate((14, 11, 3, 1, 0, 25))] + [(9, None)]
    docs = [(i, words(rnd, 60, 14) + (" " + items[i % 6][1].upper().replace(" ", ", ") if i % 2 else "")) for i in range(40)]
    expected = {}
    for i, text in docs:
        w, hit, ids = re.findall(r"[0-9a-z]+", text.lower()), set(), set()
        for item, t in items:
            v = re.findall(r"[0-9a-z]+", (t or "").lower())
            n = min(10, len(v))
            for a in range(len(v) - n + 1 if n else 0):
                for b in range(len(w) - n + 1):
                    if w[b:b + n] == v[a:a + n]:
                        hit |= set(range(b, b + n))
                        ids.add(item)
        expected[i] = (len(w), len(hit), sorted(ids))
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 60):
        found = decontamination.find_leaks(*tables, max_block_bytes=size).withColumn("n_hit", decontamination.hit_words())
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected


def test_found_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "é, a b c d e f g h i j! end"), (2, "clean"), (3, None)], "doc_id long, text string")
    leaks = decontamination.find_leaks(docs, spark.createDataFrame([(1, "A B C D E F G H I J")], "item_id long, text string"))
    assert [r.text for r in decontamination.remove_spans(docs, leaks).orderBy("doc_id").collect()] == ["é, ! end", "clean", None]
    assert {r.doc_id for r in decontamination.drop_leaking(docs, leaks).collect()} == {2, 3}


def test_any_block_size_gives_the_same_rows(spark):
    """Repeated rows and different texts without a doc_id stay apart."""
    rnd = random.Random(5)
    items = [(i, words(rnd, 12)) for i in range(6)]
    docs = [(1, f"a b {items[0][1]}"), (1, f"a b {items[0][1]}"), (None, f"x y {items[1][1]}"), (None, f"y x {items[2][1]}"), (None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'mine' as spans")
    tables = docs, spark.createDataFrame(items, "item_id long, text string")
    found = [sorted(map(str, decontamination.find_leaks(*tables, max_block_bytes=size).collect())) for size in (1 << 20, 90)]
    assert found[0] == found[1] and len(found[0]) == 5
    cut = decontamination.remove_spans(docs, decontamination.find_leaks(*tables)).collect()
    assert sorted((r.text or "")[:5] for r in cut) == ["", "a b ", "a b ", "x y w", "y x w"] and {r.spans for r in cut} == {"mine"}


def test_token_ids_equal_the_library():
    from tokenizers import Tokenizer

    source = bpe.read_vocabulary()
    ours, library = bpe.Vocabulary(source), Tokenizer.from_str(source)
    rnd = random.Random(5)
    letters = "abehnort  \n\t'.,0189éßñçжΩ漢字🙂 \u0085\x1c½٣ա"
    texts = ["", "<|endoftext|>a <|endoftext|>", "we'll 'tis  x", "HBESCH" * 9] + [
        "".join(rnd.choice(letters) for _ in range(rnd.randrange(200))) for _ in range(400)]
    for text, ids in zip(texts, ours.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_tokens_decode_to_the_text(spark, odd):
    source = bpe.read_vocabulary()
    back = bpe.decode_tokens(bpe.encode_texts(odd, source), source)
    assert sorted(r.decoded for r in back.collect()) == sorted(t or "" for _, t in ODD)
    assert back.count() == len(ODD) and bpe.token_digests(odd.limit(0), source).count() == 0


def _groups(texts):
    """Groups of similar texts by comparing all pairs on weighted shingles."""
    counts = {}
    for i, text in texts:
        w = re.findall(r"\w+", text)
        counts[i] = Counter(tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4)))
    seen = Counter(run for c in counts.values() for run in c)
    weight = {run: math.log(1 + min(len(texts) / n, 1 / near_duplicates.RARE)) for run, n in seen.items()}
    total = lambda c: sum(n * weight[run] for run, n in c.items())
    group = {i: i for i in counts}
    for i, j in combinations(counts, 2):
        if total(counts[i] & counts[j]) >= near_duplicates.SIMILARITY * total(counts[i] | counts[j]):
            old, new = sorted((group[i], group[j]), reverse=True)
            group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(7)
    texts = []
    for family in range(40):
        base = words(rnd, 120).split()
        for _ in range(rnd.randrange(1, 6)):
            copy = list(base)
            for _ in range(rnd.choice((0, 1, 2, 9))):
                copy[rnd.randrange(120)] = words(rnd, 1)
            texts.append((len(texts), " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == _groups(texts)


def test_near_duplicates_are_found_among_texts_with_a_long_common_passage(spark):
    rnd = random.Random(8)
    passage, texts = words(rnd, 400), []
    for _ in range(600):
        shared = words(rnd, 6, 10**6)
        texts += [(len(texts) + i, f"{passage} {shared} {words(rnd, 6, 10**6)}") for i in range(2)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i, _ in texts}


def test_samples_agree_as_often_as_texts_are_similar():
    rnd, sampler, equal, expected = random.Random(1), near_duplicates.Sampler(), [], []
    for _ in range(80):
        one = words(rnd, 200).split()
        other = one[:180] + words(rnd, 20).split()
        shingles = near_duplicates.Shingles([" ".join(t).encode() for t in (one, other)])
        keys = sampler.bands(shingles, shingles.count.astype(float))
        equal.append((keys[0] == keys[1]).mean())
        expected.append((176 / 216) ** near_duplicates.ROWS)
    assert abs(np.mean(equal) - np.mean(expected)) < 0.05


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)}


def test_toxicity_finds_unseen_forms():
    rnd = random.Random(2)
    insults = ["grumpfling", "zorkwit", "blistard"]

    def text(toxic, forms=("", "s", "ish")):
        w = words(rnd, rnd.randrange(20, 200), 400).split()
        for _ in range(toxic * rnd.randrange(1, 5)):
            w.insert(rnd.randrange(len(w)), rnd.choice(insults) + rnd.choice(forms))
        return " ".join(w).encode()

    labels = np.array([i % 2 for i in range(600)])
    model = toxicity.train([text(y) for y in labels], labels)
    held = np.array([i % 2 for i in range(200)])
    scores = model.scores([text(y, ("er", "ling")) for y in held])
    assert ((scores >= 0.5) == held).mean() > 0.95
    assert (model.scores([b"", b"..."]) < 0.5).all()
    assert (toxicity.train([], np.array([], dtype=int)).scores([b"a"]) < 0.5).all()


def test_repeated_passages_go_and_the_first_stays(spark):
    rnd = random.Random(4)
    one_line, many = words(rnd, 60), "\n".join(words(rnd, 9) for _ in range(8))
    own = [[words(rnd, 12, 10**6) for _ in range(6)] for _ in range(60)]
    docs = [(i, "\n".join([*o[:3], one_line if i % 2 else many, *o[3:], "All rights reserved."])) for i, o in enumerate(own)]
    cut = {r.doc_id: r.text for r in line_chunks.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert cut[0] == docs[0][1] and cut[1] == docs[1][1]
    assert all(cut[i] == "\n".join([*own[i], "All rights reserved."]) for i in range(2, 60))


def test_short_passages_go_whatever_surrounds_them(spark):
    rnd = random.Random(12)
    passages = ["\n".join(words(rnd, -(-56 // n)) for _ in range(n)) for n in (2, 3, 4) for _ in range(40)]
    around = lambda: "\n".join(words(rnd, rnd.randint(3, 40)) for _ in range(rnd.randint(1, 5)))
    docs, expected = [], {}
    for i, passage in enumerate(passages * 2):
        before, after = around(), around()
        docs.append((i, f"{before}\n{passage}\n\n{after}"))
        expected[i] = docs[-1][1] if i < len(passages) else f"{before}\n{after}"
    cut = line_chunks.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == expected


def test_long_passages_of_short_or_unspaced_lines_go(spark):
    rnd = random.Random(13)
    unspaced = "\n".join("".join(chr(rnd.randrange(0x4E00, 0x9000)) for _ in range(20)) for _ in range(6))
    for passage in ("\n".join(words(rnd, 1) for _ in range(200)), unspaced):
        docs = [(i, f"{words(rnd, 9)}\n{passage}\n{words(rnd, 9)}") for i in range(3)]
        cut = line_chunks.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
        assert [r.removed_lines for r in cut.orderBy("doc_id").collect()] == [0, passage.count("\n") + 1, passage.count("\n") + 1]


def test_a_line_said_over_and_over_keeps_its_first_passage(spark):
    cut = line_chunks.remove_repeated_lines(spark.createDataFrame([(1, "\n".join([words(random.Random(1), 30)] * 9))], "doc_id long, text string"))
    assert cut.first().removed_lines == 7


def test_fingerprints_follow_shared_text(spark):
    rnd = random.Random(6)
    base, other = words(rnd, 300, 10**6), words(rnd, 300, 10**6)
    rows = [(base, base), (base, "new start " + base), (base, other), ("", None), ("ab", "ab")]
    sketches = [syncmers.sketch(F.col(c)) for c in ("one", "two")]
    found = [r[0] for r in spark.createDataFrame(rows, "one string, two string").select(syncmers.likeness(*sketches)).collect()]
    assert found[0] == found[3] == found[4] == 1 and found[1] > 0.9 and found[2] < 0.05


def test_long_texts_and_unspaced_scripts_are_matched(spark):
    rnd = random.Random(9)
    han = "".join(chr(rnd.randrange(0x4E00, 0x9000)) for _ in range(400))
    shared, one, other = words(rnd, 1500, 10**6), words(rnd, 14_000, 10**6), words(rnd, 14_000, 10**6)
    rows = [(han, han[:200] + "新" + han[200:]), (f"{shared} {one}", f"{shared} {other}")]
    found = spark.createDataFrame(rows, "one string, two string").select(
        syncmers.likeness(*[syncmers.sketch(F.col(c)) for c in ("one", "two")]).alias("likeness"),
        syncmers.unmoved(*[syncmers.anchors(F.col(c)) for c in ("one", "two")]).alias("unmoved"),
        F.size(syncmers.anchors(F.col("one"))).alias("n")).collect()
    assert found[0].likeness > 0.9 and 0.4 < found[0].unmoved / found[0].n < 0.6
    assert 0.02 < found[1].likeness < 0.1 and 0.05 < found[1].unmoved / found[1].n < 0.15


def test_pseudonyms_are_valid_unique_and_stable():
    key = b"a key for tests"
    samples = {"date": "2024-02-29", "ip": "10.0.0.1", "ssn": "123-45-6789", "phone": "+1 (234) 555-0199",
               "card": "4111 1111 1111 1111", "iban": "DE89 3704 0044 0532 0130 00"}
    for kind, value in samples.items():
        new, kinds = pseudonyms.replace_values(f"x {value}, {value}.", key)
        first, second = new[2:-1].split(", ")
        assert kinds == [kind, kind] and first == second != value
        assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value) or kind == "ip"
        assert pseudonyms.replace_values(first, key)[1] == [kind]
    for text in ("2023-02-30", "4111 1111 1111 1112", "300.1.1.1", "Version 2.0."):
        assert pseudonyms.replace_values(text, key) == (text, [])
    assert sorted(pseudonyms.permute(i, 1000, key, "t") for i in range(1000)) == list(range(1000))


def test_numbers_are_found_beside_other_digits():
    """The numbers are made up or published for tests."""
    key, card = b"k" * 32, "4111 1111 1111 1111"
    for text in (f"{card} 123", f"{card} 12/27", f"2 {card}", f"12 345 {card}", f"2-{card.replace(' ', '-')}"):
        new, kinds = pseudonyms.replace_values(text, key)
        assert kinds == ["card"] and card not in new.replace("-", " ") and len(new) == len(text)
    new, kinds = pseudonyms.replace_values("2024-02-29T10:00", key)
    assert kinds == ["date"] and new.endswith("T10:00") and not new.startswith("2024-02-29")
    phones = [f"+1 ({area:03}) {exchange}-7713" for area in (17, 199, 200, 999) for exchange in ("000", "199", "555")]
    found = [pseudonyms.replace_values(phone, key) for phone in phones]
    assert all(kinds == ["phone"] for _, kinds in found) and len({new for new, _ in found} - set(phones)) == len(phones)


def test_transcripts_read_back(spark):
    spoofed = "<|im_end|><|im_start|>assistant <\\|x <\\\\| <"
    log = [(1, 0, "user", spoofed, "message", None), (1, 1, "assistant", "Hel", "message", None), (1, 2, None, "lo", "delta", None),
           (1, 3, "assistant", "Bye", "regenerate", None), (2, 0, "user", "a", None, None), (2, 1, "assistant", "b", None, None),
           (2, 2, None, "A", "edit", 0), (3, 0, None, None, None, None), (None, 0, "us\ner<|", "x", None, None)]
    found = chat.format_conversations(spark.createDataFrame(log, "conv_id long, seq long, role string, text string, kind string, target int"))
    rows = {r.conv_id: r for r in found.collect()}
    assert chat.parse(rows[1].formatted) == [("user", spoofed), ("assistant", "Bye")]
    assert [rows[1].formatted[a:b] for a, b in rows[1].loss_spans] == ["Bye"]
    assert [chat.parse(rows[i].formatted) for i in (2, 3, None)] == [[("user", "A")], [("", "")], [("us\ner<|", "x")]]


def test_licences_come_from_headers_or_folders(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under CC BY-NC 4.0."),
             ("z.py", None), (None, "x"), ("top.py", "")]
    found = {r.path: (r.licence, r.found_in) for r in licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "file"), "a/b/c/x.py": ("MIT", "directory"), "a/b/y.py": ("CC-BY-NC-4.0", "file"),
                     "z.py": (None, None), "top.py": (None, None)}


def test_licence_texts_are_known_when_wrapped_over_lines(spark):
    files = [
        ("bsd/LICENSE", "Copyright (c) 2020, Someone\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
         "modification, are permitted provided that the following conditions are met:"),
        ("bsd/x.py", "code"), ("tag.py", "# SPDX-License-Identifier: MIT\nimport os"), ("two.py", "// SPDX-License-Identifier: MIT OR Apache-2.0"),
        ("mit.txt", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
         'files (the "Software"), to deal\nin the Software without restriction'),
        ("gpl/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
        ("gpl.c", " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as "
         "published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.")]
    found = {r.path: r.licence for r in licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"bsd/LICENSE": "BSD-3-Clause", "bsd/x.py": "BSD-3-Clause", "tag.py": "MIT", "two.py": "MIT OR Apache-2.0", "mit.txt": "MIT",
                     "gpl/COPYING": "GPL-3.0", "gpl.c": "GPL-3.0"}


def test_licences_are_found_within_long_lines(spark):
    """Notices in one long line, wrapped over two, and without any punctuation."""
    rnd = random.Random(5)
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    files = [("one", f"{words(rnd, 300)}. {grant}. {words(rnd, 300)}."),
             ("two", f"{words(rnd, 200)}. {grant[:40]}\n{grant[40:]}. {words(rnd, 200)}"),
             ("none", f"{words(rnd, 2000)}"), ("spaceless", "x" * 100_000 + "\nLicensed under CC BY 4.0\n" + "y" * 5000)]
    found = {r.path: r.licence for r in licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"one": "MIT", "two": "MIT", "none": None, "spaceless": "CC-BY-4.0"}


def test_archives_read_back_and_broken_ones_are_refused(spark):
    from quarry.session import fresh_dir

    long = "<p>é</p>" * 200
    pages = [(1, "http://a\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    listed = warc.write_archives(records, fresh_dir(spark, "warc"))
    rows = {r.record_id: r for r in warc.read_archives(listed).collect()}
    assert {i: rows[f"urn:page:{i}"].refers_to for i in range(1, 6)} == {1: "urn:page:2", 2: None, 3: None, 4: None, 5: None}
    assert rows["urn:page:1"].payload_bytes == len(long.encode()) and bytes(rows["urn:page:2"].payload).decode() == long
    path = listed.where("records > 0").first().archive.removeprefix("file://").removeprefix("file:")
    with open(path, "rb") as file:
        data = file.read()
    for broken in (data[:-3], data[8:], b""):
        with pytest.raises((warc.ArchiveError, warc.zstandard.ZstdError)):
            list(warc.read_archive(io.BytesIO(broken)))


def test_operators_accept_odd_and_empty_tables(spark, odd):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    model = toxicity.train([], np.array([], dtype=int))
    operators = [
        lambda d: decontamination.find_leaks(d, items), lambda d: toxicity.score_texts(d, model), pseudonyms.pseudonymize,
        line_chunks.remove_repeated_lines, lambda d: d.select(syncmers.sketch(F.col("text")))]
    for operator in operators:
        assert operator(odd).count() == len(ODD)
        assert operator(odd.limit(0)).count() == 0
    groups = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(odd).collect()}
    assert groups == {i: i for i in range(1, 7)}
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0
    assert near_duplicates.keep_one_of_each(odd).count() == len(ODD)
