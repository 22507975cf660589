"""Text statistics on made-up keyed lines with the awkward cases spelled out."""

from __future__ import annotations

from collections import Counter

from quarry.plans.text import (
    approx_top_words, approx_vocabulary_size, count_players, count_records_with_suffix, count_records_with_word,
    longest_records, most_distinct_words, players_by_federation_sex, read_verses, top_words, word_count,
    word_form_histogram, word_length_histogram,
)


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def test_word_count_trims_edges_only(spark):
    df = _lines(spark, ["A 1:1\tThe (men), the men's; o'clock!\r", "no tab line", "A 1:2\t... ?", "A 1:3\tTHE\tnote"])
    got = {r.word: r["count"] for r in word_count(df).collect()}
    assert got == {"the": 3, "men": 1, "men's": 1, "o'clock": 1}
    lengths = {r.length: r["count"] for r in word_length_histogram(df).collect()}
    assert lengths == {3: 4, 5: 1, 7: 1, 0: 2}


def test_top_words_ties_and_punctuation(spark):
    df = _lines(spark, ['A 1:1\tb a "c" -a- c\' [b]'])
    assert [(r.word, r["count"]) for r in top_words(df, 2).collect()] == [("a", 2), ("b", 2)]


def test_record_statistics(spark):
    df = _lines(spark, ["Book 1:1\ta b c", "BOOK 1:0\ta b c", "Book 1:2\tx, x. y-z y", "solo"])
    assert [tuple(r) for r in longest_records(df).collect()] == [("book 1:2", 4)]
    assert [tuple(r) for r in most_distinct_words(df).collect()] == [("book 1:0", 3)]


def test_word_matches(spark):
    df = _lines(spark, ["A\tmen", "A\tthe men.", "A\tMen! go", "A\twomen!", "A\tMEN, x", "A\t men?", "A\t(men)"])
    assert count_records_with_word(df).first()[0] == 2
    assert count_records_with_suffix(df).first()[0] == 2
    forms = {r.form: r["count"] for r in word_form_histogram(df).collect()}
    assert forms == {"men": 1, "men.": 1, "Men!": 1, "men?": 1, "(men)": 1}
    consumed = {r.form: r["count"] for r in word_form_histogram(_lines(spark, ["a men men,"])).collect()}
    assert consumed == {"men": 1}


def test_roster_counts(spark):
    # made-up roster lines in the fixed-width layout
    lines = ["Id Player Fed Sex", "1 Abc" + " " * 10 + "QBJ M GM 2400", "2 Def" + " " * 10 + "QBJ F",
             "3 Ghi" + " " * 10 + "qbj M", "4 Jkl\tQBJ M", "", "5 Mno" + " " * 12 + "XYZ ?"]
    df = _lines(spark, lines)
    got = {(r.federation, r.sex): r.player_count for r in players_by_federation_sex(df).collect()}
    assert got == {("QBJ", "M"): 1, ("QBJ", "F"): 1}
    assert {r.sex: r.player_count for r in count_players(df, "QBJ").collect()} == {"M": 2, "F": 1}


def test_approximate_counts_within_bounds(spark, data_dir):
    verses = read_verses(spark, f"{data_dir}/sf0.01")
    exact = {r.word: r["count"] for r in word_count(verses.limit(10 ** 9)).collect()}
    from quarry.functions.text import ASCII_PUNCTUATION_NO_DQUOTE
    from quarry.plans.text import word_tokens
    true = Counter({r.word: r["count"] for r in word_tokens(verses, strip=ASCII_PUNCTUATION_NO_DQUOTE)
                    .groupBy("word").count().collect()})
    n = sum(true.values())
    tenth = sorted(true.values(), reverse=True)[9]
    rough = approx_top_words(verses, 10, tracked=200).collect()
    assert all(abs(r["count"] - true[r.word]) <= 3.5 / 200 * n for r in rough)
    got = {r.word: r["count"] for r in approx_top_words(verses, 10).collect()}
    assert len(got) == 10
    for w, c in got.items():
        assert abs(c - true[w]) <= 0.001 * n
    for w, c in true.items():
        if c > tenth + 0.002 * n:
            assert w in got
    estimate = approx_vocabulary_size(verses).first()[0]
    assert abs(estimate - len(exact)) <= 0.03 * len(exact)
