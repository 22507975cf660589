"""Text statistics over keyed lines and line mining over fixed-width reports.

A keyed line is a label, a tab and a text body (``'Book 3:14<TAB>text'``).
Four tokenising rules coexist because the questions differ: word counts trim
``. , ; : ? ! ( )`` from token ends, the top-words report trims all ASCII
punctuation but the double quote, record lengths count raw tokens, and the
distinct-word count deletes some punctuation everywhere first.

Scale notes: tokens are produced with JVM regular expressions and counted
with hash aggregates that combine map-side, so a word making up a large share
of the corpus never reaches one task as more than one row per map task.
Per-record statistics stay within the record; top-k reports use Spark's
ordered take, which keeps k rows per task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import strip_trailing_cr
from quarry.functions.text import (
    ASCII_PUNCTUATION_NO_DQUOTE, DISTINCT_WORDS_DELETE, EDGE_PUNCTUATION,
    delete_chars, keyed_ref, keyed_text, strip_chars, tokens,
)
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

# Delimiters around a whole word when counting records that hold it:
# white space or one of . , ; : !
WORD_DELIMITERS = r"\s.,;:!"


def read_verses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "verses")


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster_lines")


def parse_keyed_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(line_no, ref, text): the label before the first tab and the body up to
    the second tab; a line with no tab has the whole line as ref and a null
    text. One trailing carriage return is dropped first."""
    line = strip_trailing_cr(line_col)
    return lines.select("line_no", keyed_ref(line).alias("ref"), keyed_text(line).alias("text"))


def word_tokens(lines: DataFrame, strip: str = EDGE_PUNCTUATION, keep_empty: bool = False) -> DataFrame:
    """One row per token of the text bodies (column ``word``): lower-cased,
    split on white space, with ``strip`` trimmed from both ends."""
    body = keyed_text(strip_trailing_cr("line"))
    words = lines.select(F.explode(tokens(F.lower(body))).alias("token")) \
        .select(strip_chars("token", strip).alias("word"))
    return words if keep_empty else words.filter(F.length("word") > 0)


def word_count(lines: DataFrame) -> DataFrame:
    """(word, count) over all text bodies, edge punctuation trimmed."""
    return word_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """(length, count) of tokens by length in characters; tokens emptied by
    trimming are kept with length 0."""
    return (
        word_tokens(lines, keep_empty=True)
        .groupBy(F.length("word").cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words after trimming ASCII punctuation except the
    double quote; ties go to the smaller word."""
    counts = word_tokens(lines, strip=ASCII_PUNCTUATION_NO_DQUOTE) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def longest_records(lines: DataFrame, k: int = 1) -> DataFrame:
    """The k records with the most raw tokens, with their lower-cased label;
    ties go to the smaller label. Lines without a tab are skipped."""
    line = strip_trailing_cr("line")
    recs = lines.select(keyed_ref(line).alias("ref"), keyed_text(line).alias("text")) \
        .filter(F.col("text").isNotNull())
    out = recs.select(F.lower("ref").alias("ref"), F.size(tokens("text")).cast("bigint").alias("token_count"))
    return out.orderBy(F.desc("token_count"), F.asc("ref")).limit(k)


def most_distinct_words(lines: DataFrame, k: int = 1, delete: str = DISTINCT_WORDS_DELETE) -> DataFrame:
    """The k records with the most distinct words once ``delete`` characters
    are removed from label and text and both are lower-cased."""
    line = strip_trailing_cr("line")
    recs = lines.select(keyed_ref(line).alias("ref"), keyed_text(line).alias("text")) \
        .filter(F.col("text").isNotNull())
    out = recs.select(
        F.lower(delete_chars("ref", delete)).alias("ref"),
        F.size(F.array_distinct(tokens(F.lower(delete_chars("text", delete))))).cast("bigint")
        .alias("distinct_words"),
    )
    return out.orderBy(F.desc("distinct_words"), F.asc("ref")).limit(k)


def _word_forms(word: str) -> str:
    """The word with its first letter in either case, as a regex group."""
    variants = sorted({word[:1].lower() + word[1:], word[:1].upper() + word[1:]})
    return "(?:" + "|".join(re.escape(v) for v in variants) + ")"


def count_records_with_word(lines: DataFrame, word: str = "men",
                            delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """Lines holding the word (either initial case) with a delimiter on both
    sides; a line start or end is not a delimiter."""
    pattern = f"[{delimiters}]{_word_forms(word)}[{delimiters}]"
    line = strip_trailing_cr("line")
    return lines.filter(line.rlike(pattern)).agg(F.count(F.lit(1)).alias("record_count"))


def count_records_with_suffix(lines: DataFrame, word: str = "men", suffix: str = "!",
                              whole_word: bool = False) -> DataFrame:
    """Lines in which the word (either initial case) is directly followed by
    ``suffix``; with ``whole_word`` a letter or digit may not precede it."""
    left = r"(?<![\p{L}\p{N}])" if whole_word else ""
    pattern = left + _word_forms(word) + re.escape(suffix)
    return lines.filter(F.col("line").rlike(pattern)).agg(F.count(F.lit(1)).alias("record_count"))


def word_form_histogram(lines: DataFrame, word: str = "men") -> DataFrame:
    """(form, count) of each written form of the word: one delimiter (white
    space or ASCII punctuation, optional at a line end) on each side, found
    left to right without overlap, with spaces and tabs then removed."""
    delim = r"[\s\p{Punct}]"
    pattern = f"(?:^|{delim}){_word_forms(word)}(?:{delim}|\\z)"
    line = strip_trailing_cr("line")
    return (
        lines.select(F.explode(F.regexp_extract_all(line, F.lit(pattern), 0)).alias("m"))
        .select(delete_chars("m", " \t").alias("form"))
        .groupBy("form").agg(F.count(F.lit(1)).alias("count"))
    )


def oversized_values(df: DataFrame, col: str = "line", key: str = "line_no", limit: int = 10000) -> DataFrame:
    """Rows whose value is longer than ``limit`` bytes in UTF-8, with that length."""
    size = F.octet_length(col).cast("bigint")
    return df.select(key, size.alias("value_bytes")).filter(F.col("value_bytes") > limit)


# ---------------------------------------------------------------- approximate

# Words that a frequent-items sketch keeps track of, and the number of
# sketches, each for the words of one hash group.
SKETCH_WORDS = 10_000
SKETCHES = 64


def approx_top_words(lines: DataFrame, k: int = 10, tracked: int = SKETCH_WORDS) -> DataFrame:
    """The k most frequent words (top-words tokens), counted approximately in
    bounded memory. Words are dealt to groups by their hash, each group is
    summarised by frequent-items sketches that combine map-side, and the
    groups' sketches are combined at last. A count is off by at most
    3.5 / ``tracked`` of all tokens."""
    words = word_tokens(lines, strip=ASCII_PUNCTUATION_NO_DQUOTE)
    sketches = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(SKETCHES))).agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"))
    # grouped by a constant, so that there is no row to combine without words
    top = sketches.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {k})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), "t.count") \
        .orderBy(F.desc("count"), F.asc("word"))


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, with a relative
    standard deviation of 0.5% by default). Each task keeps one fixed-size sketch."""
    return word_tokens(lines).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


# ---------------------------------------------------------------- roster

# A roster entry as printed: ten blanks, a three-letter federation in
# capitals, a blank and the sex mark.
ROSTER_ENTRY = r" {10}[A-Z]{3} [MF]"


def players_by_federation_sex(roster: DataFrame, pattern: str = ROSTER_ENTRY) -> DataFrame:
    """(federation, sex, player_count) from every non-overlapping entry found
    in the report lines; the federation is the three characters after the
    ten blanks and the sex the last character of the entry."""
    entries = roster.select(F.explode(F.regexp_extract_all("line", F.lit(pattern), 0)).alias("m"))
    return (
        entries.select(F.substring("m", 11, 3).alias("federation"), F.substring("m", -1, 1).alias("sex"))
        .groupBy("federation", "sex").agg(F.count(F.lit(1)).alias("player_count"))
    )


def count_players(roster: DataFrame, federation) -> DataFrame:
    """Two rows, sex 'M' and 'F': lines containing the federation, a blank and
    that sex mark anywhere (case-sensitive). ``federation`` is a code or a
    Column (such as a scalar subquery)."""
    fed = F.lit(federation) if isinstance(federation, str) else federation
    counts = roster.agg(
        F.count(F.when(F.col("line").contains(F.concat(fed, F.lit(" M"))), 1)).alias("M"),
        F.count(F.when(F.col("line").contains(F.concat(fed, F.lit(" F"))), 1)).alias("F"),
    )
    return counts.select(F.explode(F.array(
        F.struct(F.lit("M").alias("sex"), F.col("M").alias("player_count")),
        F.struct(F.lit("F").alias("sex"), F.col("F").alias("player_count")),
    )).alias("r")).select("r.sex", "r.player_count")


def most_listed_federation(roster: DataFrame) -> Column:
    """The federation with the most entries (ties to the smaller code), as a
    scalar subquery evaluated inside the plan that uses it."""
    top = players_by_federation_sex(roster).groupBy("federation") \
        .agg(F.sum("player_count").alias("n")).orderBy(F.desc("n"), F.asc("federation")).limit(1)
    return top.select("federation").scalar()


# ---------------------------------------------------------------- jobs

def parse_keyed_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Label and body of every verses line."""
    return parse_keyed_text(read_verses(spark, root))


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Count words and save them as 'word<TAB>count' lines; returns the saved counts."""
    counts = word_count(read_verses(spark, root))
    out = fresh_dir(spark, "word_count")
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")) \
        .write.mode("errorifexists").text(out)
    saved = spark.read.text(out)
    return saved.select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("count"),
    )


def word_length_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Verse tokens counted by length, emptied tokens kept as length 0."""
    return word_length_histogram(read_verses(spark, root))


def top_words_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent verse words, ASCII punctuation but the double quote trimmed."""
    return top_words(read_verses(spark, root), 10)


def longest_records_job(spark: SparkSession, root: str) -> DataFrame:
    """The verse with the most raw tokens, label lower-cased."""
    return longest_records(read_verses(spark, root), 1)


def most_distinct_words_job(spark: SparkSession, root: str) -> DataFrame:
    """The verse with the most distinct words after deleting , . ; ? ! -."""
    return most_distinct_words(read_verses(spark, root), 1)


def count_records_with_word_job(spark: SparkSession, root: str) -> DataFrame:
    """Verse lines holding 'men' or 'Men' between delimiters."""
    return count_records_with_word(read_verses(spark, root), "men")


def count_records_with_suffix_job(spark: SparkSession, root: str) -> DataFrame:
    """Verse lines in which 'men' or 'Men' is followed by '!'."""
    return count_records_with_suffix(read_verses(spark, root), "men", "!")


def word_form_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Written forms of 'men' with their adjacent punctuation, counted."""
    return word_form_histogram(read_verses(spark, root), "men")


def oversized_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Verse lines over 10,000 UTF-8 bytes, with their length."""
    return oversized_values(read_verses(spark, root), "line", "line_no", 10000)


def approx_top_words_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent verse words from mergeable frequent-item summaries."""
    return approx_top_words(read_verses(spark, root), 10)


def approx_vocabulary_size_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct verse words."""
    return approx_vocabulary_size(read_verses(spark, root))


def players_by_federation_sex_job(spark: SparkSession, root: str) -> DataFrame:
    """Roster entries counted per federation and sex."""
    return players_by_federation_sex(read_roster(spark, root))


def count_players_job(spark: SparkSession, root: str, federation: str | None = None) -> DataFrame:
    """Men and women of one federation; by default the most listed one."""
    roster = read_roster(spark, root)
    return count_players(roster, federation if federation is not None else most_listed_federation(roster))


def record_lengths_by_book(lines: DataFrame) -> DataFrame:
    """Per book (the label before its last space, e.g. 'Book' of 'Book 3:14'):
    records with a body, their mean and largest raw token count."""
    line = strip_trailing_cr("line")
    recs = lines.select(keyed_ref(line).alias("ref"), keyed_text(line).alias("text")) \
        .filter(F.col("text").isNotNull())
    book = F.regexp_replace("ref", r"\s+\S*$", "")
    sized = recs.select(book.alias("book"), F.size(tokens("text")).alias("n"))
    return sized.groupBy("book").agg(F.count(F.lit(1)).alias("records"), F.avg("n").alias("mean_tokens"),
                                     F.max("n").cast("bigint").alias("max_tokens"))


def record_lengths_by_book_job(spark: SparkSession, root: str) -> DataFrame:
    """Records, mean and largest token count per book of the verses."""
    return record_lengths_by_book(read_verses(spark, root))
