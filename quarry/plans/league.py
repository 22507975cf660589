"""Match results: opponents per match, league points and appending results.

match_results holds one row per team and match (match_id, team_id, score,
note). Scoring compares every ordered pair of rows of a match with
different teams: 2 points for a win, 1 for a draw, 0 for a loss, and a null
score loses for both sides.

Scale notes: ``league_points`` never builds the pairs. It folds repeated
rows into (match, team, score) counts, and for each such row counts the
opponents' rows scoring lower or equal with running sums over the match's
distinct scores. A match flooded with copies therefore costs as much as its
distinct (team, score) values, not the square of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_dir, fresh_table_name
from quarry.sources.tables import append_to_table, read_table, store_table


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_results")


def opponent_pairs(matches: DataFrame) -> DataFrame:
    """Every ordered pair of rows of the same match with different teams:
    (match_id, team_id, score, opp_team_id, opp_score)."""
    a = matches.select("match_id", "team_id", "score")
    b = matches.select("match_id", F.col("team_id").alias("opp_team_id"), F.col("score").alias("opp_score"))
    return a.join(b, (a["match_id"] == b["match_id"]) & (a["team_id"] != b["opp_team_id"])) \
        .select(a["match_id"], "team_id", "score", "opp_team_id", "opp_score")


def _pair_counts(matches: DataFrame) -> DataFrame:
    """Per (match, team, score) row and its copies ``c``: opponents' rows in
    the match, and how many of them it beats and draws with (a null score
    beats nothing and draws with nothing), without building the pairs."""
    rows = matches.filter(F.col("match_id").isNotNull() & F.col("team_id").isNotNull()) \
        .groupBy("match_id", "team_id", "score").agg(F.count(F.lit(1)).alias("c"))
    scored = F.when(F.col("score").isNotNull(), F.col("c")).otherwise(0)
    # Two orderings serve every count: rows of the match and rows of the team
    # within the match, both by score; frames pick all rows, lower scores, or
    # equal scores. Rows of the same team and score are the row itself (c).
    m = Window.partitionBy("match_id").orderBy("score")
    mt = Window.partitionBy("match_id", "team_id").orderBy("score")
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    lower = (Window.unboundedPreceding, -1)
    counted = rows.select(
        "match_id", "team_id", "score", "c",
        F.sum("c").over(m.rangeBetween(*everything)).alias("rows_m"),
        F.sum("c").over(mt.rangeBetween(*everything)).alias("rows_mt"),
        F.coalesce(F.sum(scored).over(m.rangeBetween(*lower)), F.lit(0)).alias("below_m"),
        F.coalesce(F.sum(scored).over(mt.rangeBetween(*lower)), F.lit(0)).alias("below_mt"),
        F.sum("c").over(m.rangeBetween(0, 0)).alias("equal_m"),
        F.col("c").alias("equal_mt"),
    )
    opponents = F.col("rows_m") - F.col("rows_mt")
    wins = F.when(F.col("score").isNotNull(), F.col("below_m") - F.col("below_mt")).otherwise(0)
    draws = F.when(F.col("score").isNotNull(), F.col("equal_m") - F.col("equal_mt")).otherwise(0)
    return counted.filter(opponents > 0).select(
        "match_id", "team_id", "c", opponents.alias("opponents"), wins.alias("wins"), draws.alias("draws"))


def league_points(matches: DataFrame, win: int = 2, draw: int = 1, loss: int = 0) -> DataFrame:
    """(team_id, points) summed over all ordered pairs of rows of a match
    with different teams; teams never paired get no row."""
    p = _pair_counts(matches)
    losses = F.col("opponents") - F.col("wins") - F.col("draws")
    per_row = F.col("c") * (F.col("wins") * win + F.col("draws") * draw + losses * loss)
    return p.groupBy("team_id").agg(F.sum(per_row).cast("bigint").alias("points"))


def league_table(matches: DataFrame, win: int = 2, draw: int = 1, loss: int = 0) -> DataFrame:
    """A printable league table: per team the matches played (with an
    opponent), the pairings won, drawn and lost, and the points, ranked by
    points, then wins, then team id."""
    p = _pair_counts(matches)
    losses = F.col("opponents") - F.col("wins") - F.col("draws")
    table = p.groupBy("team_id").agg(
        F.countDistinct("match_id").alias("played"),
        F.sum(F.col("c") * F.col("wins")).cast("bigint").alias("won"),
        F.sum(F.col("c") * F.col("draws")).cast("bigint").alias("drawn"),
        F.sum(F.col("c") * losses).cast("bigint").alias("lost"),
    )
    points = F.col("won") * win + F.col("drawn") * draw + F.col("lost") * loss
    return table.withColumn("points", points.cast("bigint")) \
        .orderBy(F.desc("points"), F.desc("won"), F.asc("team_id"))


def append_rows(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """``df`` with literal rows added at the end (same columns and types)."""
    extra = df.sparkSession.createDataFrame(rows, df.schema)
    return df.unionByName(extra)


# ---------------------------------------------------------------- jobs

def opponent_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of result rows of a match with different teams."""
    return opponent_pairs(read_matches(spark, root))


def league_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Played, won, drawn, lost and points per team, ranked."""
    return league_table(read_matches(spark, root))


def league_points_job(spark: SparkSession, root: str) -> DataFrame:
    """League points per team: 2 for a win, 1 for a draw, 0 for a loss."""
    return league_points(read_matches(spark, root))


def append_match_result_job(spark: SparkSession, root: str, row: tuple = (357, 3, 3, "no")) -> DataFrame:
    """Store the match table, append one literal result row to the stored
    table and return the whole stored table."""
    matches = read_matches(spark, root)
    table = fresh_table_name("match_results")
    store_table(matches, table, fresh_dir(spark, table))
    return append_to_table(spark.createDataFrame([row], matches.schema), table)


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every two teams that met: matches, wins of each and draws.

    The rows of a team in a match are first folded into their lowest and
    highest score, so copies add nothing. A team wins a match if its lowest
    score is above the other's highest; a draw needs all scores equal. Matches
    with a null score or mixed results count in ``matches`` only."""
    folded = matches.groupBy("match_id", "team_id").agg(
        F.min("score").alias("low"), F.max("score").alias("high"), F.bool_or(F.col("score").isNull()).alias("open"))
    a, b = (folded.toDF("match_id", *(f"{c}_{side}" for c in ("team", "low", "high", "open"))) for side in "ab")
    met = a.join(b, "match_id").where("team_a < team_b")
    known = ~F.col("open_a") & ~F.col("open_b")
    count = lambda result: F.count(F.when(known & result, 1))
    return met.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"), count(F.col("low_a") > F.col("high_b")).alias("wins_a"),
        count(F.col("low_b") > F.col("high_a")).alias("wins_b"),
        count((F.col("low_a") == F.col("high_b")) & (F.col("high_a") == F.col("low_b"))).alias("draws"))


def head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    """Record of every two teams that met."""
    return head_to_head(read_matches(spark, root))
