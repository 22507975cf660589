"""Strength of teams from their results and from the opponents they met.

Every team's strength depends on that of its opponents, so all strengths are
the solution of one linear system with a row per team and an entry per pair of
teams that met. It is solved by conjugate gradients on DataFrames.

Scale notes: a match is reduced to one row per team before teams are paired,
so copies of a result never multiply; after that only counts per pair of teams
remain. Each step of the solver is one join and one aggregate over those
pairs, stored by ``checkpoint`` so that a lost executor repeats one step only.
The driver sees two sums per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.league import read_matches
from quarry.session import ensure_checkpoint_dir

TOLERANCE = 1e-12


def meetings(matches: DataFrame) -> DataFrame:
    """(team_id, opponent, meetings, wins, losses) of every ordered pair of
    teams, from matches both have rows of. A meeting is won if all of a team's
    scores are above all of the other's and drawn if all are equal; meetings
    with a null score or rows that disagree are left out."""
    score = F.col("score")
    sides = matches.groupBy("match_id", "team_id").agg(
        F.min(score).alias("low"), F.max(score).alias("high"), F.count(F.when(score.isNull(), 1)).alias("unknown")) \
        .filter((F.col("unknown") == 0) & F.col("match_id").isNotNull() & F.col("team_id").isNotNull()).drop("unknown")
    others = sides.toDF("match_id", "opponent", "opp_low", "opp_high")
    won, lost = F.col("low") > F.col("opp_high"), F.col("high") < F.col("opp_low")
    drawn = (F.col("low") == F.col("opp_high")) & (F.col("high") == F.col("opp_low"))
    return sides.join(others, "match_id").filter((F.col("team_id") != F.col("opponent")) & (won | lost | drawn)) \
        .groupBy("team_id", "opponent").agg(F.count(F.lit(1)).alias("meetings"), F.count(F.when(won, 1)).alias("wins"),
                                            F.count(F.when(lost, 1)).alias("losses"))


def team_strength(matches: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(team_id, meetings, wins, losses, strength) of every team with a counted
    meeting. The strengths r solve, for all teams together, (2 + meetings) * r
    = 1 + (wins - losses) / 2 + the sum of the opponents' r, one term per
    meeting; their mean is 0.5.

    Rows and columns are scaled by the root of the diagonal, which keeps the
    number of steps small when some teams play far more than others. Steps end
    once the squared error has fallen by ``tolerance`` squared."""
    ensure_checkpoint_dir(matches.sparkSession)
    pairs = meetings(matches).checkpoint()
    teams = pairs.groupBy("team_id").agg(*[F.sum(c).alias(c) for c in ("meetings", "wins", "losses")]) \
        .withColumn("scale", F.sqrt(F.col("meetings") + 2)).checkpoint()
    scales = teams.select(F.col("team_id").alias("opponent"), F.col("scale").alias("opp_scale"))
    weights = pairs.join(teams.select("team_id", "scale"), "team_id").join(scales, "opponent") \
        .select("team_id", "opponent", (F.col("meetings") / (F.col("scale") * F.col("opp_scale"))).alias("weight")).checkpoint()

    # x: scaled solution, r: what is left to explain, p: direction, s: the system applied to p
    state = teams.select("team_id", F.lit(0.0).alias("x"), ((1 + (F.col("wins") - F.col("losses")) / 2) / F.col("scale")).alias("r"),
                         F.lit(0.0).alias("p"), F.lit(0.0).alias("s"))
    first = previous = step = None
    while True:
        pulled = weights.join(state.select(F.col("team_id").alias("opponent"), "r"), "opponent") \
            .groupBy("team_id").agg(F.sum(F.col("weight") * F.col("r")).alias("pulled"))
        state = state.join(pulled, "team_id").select("team_id", "x", "r", "p", "s", (F.col("r") - F.col("pulled")).alias("w")).checkpoint()
        left, curve = state.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("w"))).first()
        first = first if first is not None else left
        if not left or left <= first * tolerance ** 2:
            break
        carry = left / previous if previous else 0.0
        step = left / (curve - carry * left / step) if previous else left / curve
        previous = left
        p, s = F.col("r") + carry * F.col("p"), F.col("w") + carry * F.col("s")
        state = state.select("team_id", (F.col("x") + step * p).alias("x"), (F.col("r") - step * s).alias("r"), p.alias("p"), s.alias("s"))
    return teams.join(state.select("team_id", "x"), "team_id") \
        .select("team_id", "meetings", "wins", "losses", (F.col("x") / F.col("scale")).alias("strength"))


def team_strength_job(spark: SparkSession, root: str) -> DataFrame:
    """Strength of every team, its opponents' strength taken into account."""
    return team_strength(read_matches(spark, root))
