"""The stored word index and the words that mark a book. The lines are made up."""

from __future__ import annotations

import math
import re

import pytest

from quarry.plans import text_index
from quarry.session import fresh_dir

LINES = [(1, "One 1:1\tThe cat, the cat!\tnote"), (2, "One 1:2\tthe THE dog\r"), (3, "no tab the"), (4, "Two x 1:1\tthe bird ( )"), (5, "One 1:1\tThe cat, the cat!")]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "line_no long, line string")


def test_index_holds_every_word(lines):
    got = sorted(map(tuple, text_index.concordance(lines).collect()))
    assert got == [("bird", 4, "Two x 1:1", 1), ("cat", 1, "One 1:1", 2), ("cat", 5, "One 1:1", 2), ("dog", 2, "One 1:2", 1),
                   ("the", 1, "One 1:1", 2), ("the", 2, "One 1:2", 2), ("the", 4, "Two x 1:1", 1), ("the", 5, "One 1:1", 2)]


def test_lookup_reads_few_files_and_a_hot_word_lies_in_several(spark):
    many = spark.range(20_000).selectExpr("id line_no", "concat('R ', id, '\tthe word', id % 3000) line").repartition(6)
    path = fresh_dir(spark, "index")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with an index too large for one task
    text_index.store_concordance(text_index.concordance(many), path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    everything = text_index.stored_concordance(spark, path)
    found = text_index.look_up(spark, path, "Word17")
    assert sorted(r.line_no for r in found.collect()) == list(range(17, 20_000, 3000))
    assert everything.count() == 40_000
    plan = found._jdf.queryExecution().executedPlan().toString()
    group = re.search(r"PartitionFilters: \[isnotnull\(word_group#\d+\), \(word_group#\d+ = (\d+)\)\]", plan).group(1)
    in_group = [f for f in everything.inputFiles() if f"word_group={group}/" in f]
    assert 0 < len(in_group) < len(everything.inputFiles()) / 10
    hot = text_index.look_up(spark, path, "the")
    files = hot.selectExpr("input_file_name() f").distinct().count()
    assert hot.count() == 20_000 and files > 1


def test_keyness_by_hand(lines):
    got = {(r.book, r.position): (r.word, r.occurrences, r.keyness) for r in text_index.book_keywords(lines, 2).collect()}
    # book One has 11 words, Two x has 2; 'cat' stands 4 times in One only
    cat, bird = 2 * 4 * math.log(4 / (11 * 4 / 13)), 2 * math.log(1 / (2 * 1 / 13))
    assert got[("One", 1)] == ("cat", 4, pytest.approx(cat)) and got[("One", 2)][0] == "dog"
    assert got[("Two x", 1)] == ("bird", 1, pytest.approx(bird)) and len(got) == 3
