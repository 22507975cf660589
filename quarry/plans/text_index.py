"""An index of the words of keyed lines, and the words that mark each book.

Scale notes: lines are dealt out by number before they are split, so each task
counts the words of its share of lines, and the counts need no further shuffle. The stored index
is laid out by ranges of (word group, word, line): a lookup opens the files of
one group and skips those whose words lie elsewhere, while a word that holds a
large part of the index is spread over many tasks and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import strip_trailing_cr
from quarry.functions.text import EDGE_PUNCTUATION, keyed_ref, keyed_text, strip_chars, tokens
from quarry.operators.dealing import deal_out
from quarry.plans.text import read_verses
from quarry.session import fresh_dir

WORD_GROUPS = 64


def _labelled_words(lines: DataFrame) -> DataFrame:
    """One row per word of the text bodies, with line_no and the line's label;
    the words are those of ``quarry.plans.text.word_count``."""
    body = keyed_text(strip_trailing_cr("line"))
    return lines.select("line_no", keyed_ref("line").alias("label"), F.explode(tokens(F.lower(body))).alias("token")) \
        .select("line_no", "label", strip_chars("token", EDGE_PUNCTUATION).alias("word")).filter(F.length("word") > 0)


def concordance(lines: DataFrame) -> DataFrame:
    """(word, line_no, label, occurrences): every word with each line that
    holds it and how often it stands there."""
    return _labelled_words(deal_out(lines, "line_no")).groupBy("word", "line_no", "label").agg(F.count(F.lit(1)).alias("occurrences")) \
        .select("word", "line_no", "label", "occurrences")


def _word_group(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_GROUPS)).cast("int")


def store_concordance(index: DataFrame, path: str) -> None:
    """Store an index so that one word's lines stand in few files."""
    order = ["word_group", "word", "line_no"]
    index.withColumn("word_group", _word_group(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("errorifexists").partitionBy("word_group").parquet(path)


def stored_concordance(spark: SparkSession, path: str) -> DataFrame:
    """A stored index, whole."""
    return spark.read.schema("word string, line_no bigint, label string, occurrences bigint, word_group int").parquet(path).drop("word_group")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The lines that hold ``word`` (in any case), from a stored index."""
    index = spark.read.schema("word string, line_no bigint, label string, occurrences bigint, word_group int").parquet(path)
    wanted = F.lower(F.lit(word))
    return index.filter((F.col("word_group") == _word_group(wanted)) & (F.col("word") == wanted)).drop("word_group")


def book_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """(book, position, word, occurrences, keyness): the ``k`` words of each
    book that are most over-represented against all other books, by
    log-likelihood. A book is the label up to its last space; repeated lines
    count each time; equal scores are ordered by word."""
    words = _labelled_words(lines).select(F.regexp_replace("label", r"(?s) [^ ]*\z", "").alias("book"), "word")
    counts = words.groupBy("book", "word").agg(F.count(F.lit(1)).cast("double").alias("a"))
    per_word = counts.groupBy("word").agg(F.sum("a").alias("everywhere"))
    per_book = counts.groupBy("book").agg(F.sum("a").alias("c"))
    total = per_book.agg(F.sum("c")).scalar()
    a, b, c, n = F.col("a"), F.col("everywhere") - F.col("a"), F.col("c"), F.col("n")
    joined = counts.join(per_word, "word").join(per_book, "book").withColumn("n", total)
    expected, expected_elsewhere = c * (a + b) / n, (n - c) * (a + b) / n
    score = 2 * (a * F.ln(a / expected) + F.when(b > 0, b * F.ln(b / expected_elsewhere)).otherwise(0.0))
    scored = joined.filter(a * n > c * (a + b)).select("book", "word", a.cast("bigint").alias("occurrences"), score.alias("keyness"))
    best = Window.partitionBy("book").orderBy(F.desc("keyness"), "word")
    return scored.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k) \
        .select("book", "position", "word", "occurrences", "keyness")


# ---------------------------------------------------------------- jobs

def concordance_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the index of the verses, laid out by word, and return it."""
    path = fresh_dir(spark, "concordance")
    store_concordance(concordance(read_verses(spark, root)), path)
    return stored_concordance(spark, path)


def book_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each book of the verses apart."""
    return book_keywords(read_verses(spark, root))
