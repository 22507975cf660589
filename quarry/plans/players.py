"""The player roster as a typed table, and federations ranked by their best players.

Scale notes: a line is parsed on its own. The ranking counts players per
federation and rating, of which there are at most 10,000 per federation, so a
federation with most of the players is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import trim_ws
from quarry.plans.text import read_roster
from quarry.session import fresh_dir, fresh_table_name
from quarry.sources.tables import create_table_as, write_new_parquet

# A player: id, name, federation, sex, optional title, rating, optional birth year.
PLAYER = (r"\A[ \t]*([0-9]{1,18})[ \t]+([^ \t](?s:.*?))[ \t]+([A-Za-z]{3})[ \t]+([MF])(?:[ \t]+([A-Z]{2,3}))?"
          r"[ \t]+([0-9]{1,4})(?:[ \t]+([0-9]{4}))?[ \t]*\z")
_SEPARATOR = "\x1f"


def is_player(line: str = "line") -> Column:
    """Whether the line's words, separated by spaces and tabs, are those of a player."""
    return F.col(line).rlike(PLAYER)


def parse_players(roster: DataFrame) -> DataFrame:
    """(line_no, player_id, name, federation, sex, title, rating, birth_year)
    of every line that is a player. The name's words are joined by single
    spaces, the federation is upper-cased; a missing title or year is null."""
    # the name comes last, so that whatever it holds stays in one piece
    fields = F.split(F.regexp_replace("line", PLAYER, _SEPARATOR.join(["$1", "$3", "$4", "$5", "$6", "$7", "$2"])), _SEPARATOR, 7)
    rows = roster.filter(is_player()).select("line_no", fields.alias("f"))
    return rows.select(
        "line_no", F.col("f")[0].cast("bigint").alias("player_id"),
        F.regexp_replace(F.col("f")[6], r"[ \t]+", " ").alias("name"), F.upper(F.col("f")[1]).alias("federation"),
        F.col("f")[2].alias("sex"), F.nullif(F.col("f")[3], F.lit("")).alias("title"),
        F.col("f")[4].cast("int").alias("rating"), F.nullif(F.col("f")[5], F.lit("")).cast("int").alias("birth_year"))


def other_lines(roster: DataFrame) -> DataFrame:
    """The lines that are neither blank nor a player, such as headers."""
    return roster.filter(~is_player() & (F.length(trim_ws("line")) > 0))


def federation_ranking(players: DataFrame, best: int = 10) -> DataFrame:
    """(position, federation, players, mean_rating): federations with at least
    ``best`` players by the mean of their ``best`` highest ratings. A player
    listed more than once in a federation counts once, with the highest
    rating; equal means share a position."""
    rated = players.groupBy("federation", "player_id").agg(F.max("rating").alias("rating"))
    counts = rated.groupBy("federation", "rating").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("federation").orderBy(F.desc("rating")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(best) - F.coalesce(F.sum("n").over(higher), F.lit(0))
    taken = counts.withColumn("taken", F.greatest(F.lit(0), F.least("n", left)))
    totals = taken.groupBy("federation").agg(F.sum("n").alias("players"), F.sum(F.col("rating") * F.col("taken")).alias("total")) \
        .filter(F.col("players") >= best)
    # one row per federation: a three-letter code, so at most 17,576 rows
    return totals.select(F.rank().over(Window.orderBy(F.desc("total"))).cast("bigint").alias("position"), "federation", "players",
                         (F.col("total") / best).alias("mean_rating"))


# ---------------------------------------------------------------- jobs

def load_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the roster's players as a typed table and, beside it, the other
    lines that aren't blank; returns the stored players."""
    roster, name = read_roster(spark, root), fresh_table_name("players")
    out = fresh_dir(spark, name)
    write_new_parquet(other_lines(roster), out + "/quarantine")
    return create_table_as(parse_players(roster), name, out + "/players")


def federation_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Federations by the mean rating of their ten best players."""
    return federation_ranking(parse_players(read_roster(spark, root)))
