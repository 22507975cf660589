"""Removal of passages that repeat across documents, by windows of lines.

From every line on, and back from every line, the shortest run of lines with
enough words is a window. A passage with enough words holds a window around
each of its lines, wherever it stands and whatever surrounds it. Windows are
compared by the SHA-256 of their bytes. Those found before are removed; the
first occurrence stays. DataFrame functions do all the work."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.tables import read_table, write_new_parquet

LEAST_WORDS = 50
#: Characters of scripts without spaces between words count as a word each.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, not at each use."""
    return F.transform(F.array(value), body)[0]


def _lines() -> Column:
    return F.split(F.col("text"), "\n", -1)


def _words(line: Column) -> Column:
    """Number of words of a line: runs of characters other than white space."""
    def count(trimmed: Column) -> Column:
        plain = (F.octet_length(line) == F.length(line)) & ~F.contains(trimmed, F.lit("  ")) & ~F.contains(trimmed, F.lit("\t"))
        spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" ")))
        return F.when(trimmed == "", 0).when(plain, spaces + 1).otherwise(
            F.regexp_count(trimmed, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")))

    return let(F.trim(line), count)


def _reach(filled: Column, least_words: int) -> Column:
    """How many lines of ``filled`` it takes to have enough words; null if all
    have too few."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
    return F.aggregate(
        filled, start, lambda sum_, line: F.when(sum_.words >= least_words, sum_).otherwise(
            F.struct((sum_.words + line.words).alias("words"), (sum_.lines + 1).alias("lines"))),
        lambda sum_: F.when(sum_.words >= least_words, sum_.lines))


def _windows(lines: Column, least_words: int) -> Column:
    """The windows of one text. They begin and end with lines that have words,
    so ``least_words`` such lines are always enough. ``blank_to`` is the last
    of the blank lines after a window."""
    most = F.lit(least_words)

    def windows(filled: Column, ahead: Column) -> Column:
        back = F.transform(filled, lambda line, i: F.struct((i + 1 - _reach(F.reverse(F.slice(
            filled, F.greatest(i + 2 - most, F.lit(1)), F.least(i + 1, most))), least_words)).alias("first"), i.alias("last")))
        new = F.filter(back, lambda w: w.first.isNotNull() & ~F.coalesce(F.get(ahead, w.first).last == w.last, F.lit(False)))
        return F.transform(F.concat(F.filter(ahead, lambda w: w.last.isNotNull()), new), lambda w: let(
            F.struct(F.get(filled, w.first).at.alias("begin"), F.get(filled, w.last).at.alias("end")), lambda at: F.struct(
                at.begin.alias("line_from"), at.end.alias("line_to"),
                (F.coalesce(F.get(filled, w.last + 1).at, F.size(lines)) - 1).alias("blank_to"),
                F.unhex(F.sha2(F.array_join(F.slice(lines, at.begin + 1, at.end - at.begin + 1), "\n"), 256)).alias("digest"))))

    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("at"), _words(line).alias("words")))
    return let(F.filter(numbered, lambda line: line.words > 0), lambda filled: let(
        F.transform(filled, lambda line, i: F.struct(
            i.alias("first"), (i - 1 + _reach(F.slice(filled, i + 1, most), least_words)).alias("last"))),
        lambda ahead: windows(filled, ahead)))


def line_windows(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Windows of the texts of ``docs``: doc_id, line_from, line_to, blank_to, digest."""
    return (docs.where("doc_id is not null and text <> ''")
            .select("doc_id", F.explode(let(_lines(), lambda lines: _windows(lines, least_words))).alias("w"))
            .select("doc_id", "w.*"))


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of lines (doc_id, line_from, line_to) that repeat an earlier place
    and have at least ``least_words`` words, with the blank lines after them.
    Places are ordered by doc_id and line. A run that overlaps its first
    occurrence does not count, so that one stays whole."""
    spark = docs.sparkSession
    windows = write_new_parquet(line_windows(docs, least_words), fresh_dir(spark, "windows"))
    firsts = write_new_parquet(
        windows.groupBy("digest").agg(F.min(F.struct("doc_id", "line_from", "line_to")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), fresh_dir(spark, "firsts"))
    return windows.join(firsts, "digest").where("doc_id <> first.doc_id or line_from > first.line_to").select(
        "doc_id", "line_from", F.col("blank_to").alias("line_to"))


def joined_runs(runs: DataFrame) -> DataFrame:
    """``runs`` (doc_id, line_from, line_to), with those that overlap or touch
    made one."""
    in_order = Window.partitionBy("doc_id").orderBy("line_from", "line_to")
    reached = F.max("line_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("line_from") > F.col("reached") + 1, F.lit(True)).cast("int")
    return (runs.withColumn("reached", reached).withColumn("run", F.sum(begins).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run").agg(F.min("line_from").alias("line_from"), F.max("line_to").alias("line_to")).drop("run"))


def _without(lines: Column, runs: Column) -> Column:
    """``lines`` outside of ``runs``, which are sorted and apart: the lines
    between each run and the one before it, and those after the last."""
    def between(i: Column) -> Column:
        begin = F.coalesce(F.get(runs, i - 1).line_to + 1, F.lit(0))
        return F.slice(lines, begin + 1, F.coalesce(F.get(runs, i).line_from, F.size(lines)) - begin)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), between))


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with repeated passages cut out of ``text``, and
    ``removed_lines``, their number of lines.

    Every row stays; a text that only repeats others becomes empty. Null texts
    and rows without a doc_id stay as they are. Rows that share a doc_id count
    as one place and are cut alike. Other columns are kept; one that is named
    ``removed_lines`` is replaced."""
    runs = joined_runs(repeated_runs(docs, least_words)).groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct("line_from", "line_to"))).alias("_runs"))
    cut = F.when(F.col("_runs").isNotNull() & F.col("text").isNotNull(), let(_lines(), lambda lines: let(
        _without(lines, F.col("_runs")), lambda kept: F.struct(
            F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("removed")))))
    joined = docs.join(runs, F.col("doc_id") == F.col("_id"), "left").withColumn("_cut", cut)
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.col("_cut.text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"],
                         F.coalesce("_cut.removed", F.lit(0)).cast("bigint").alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Texts of ``documents`` without the passages that earlier ones have."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
