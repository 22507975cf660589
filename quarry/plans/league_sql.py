"""DuckDB SQL asking the same questions as the match jobs, over a view ``match_results``."""

OPPONENT_PAIRS_SQL = """
SELECT a.match_id, a.team_id, a.score, b.team_id AS opp_team_id, b.score AS opp_score
FROM match_results a JOIN match_results b ON a.match_id = b.match_id AND a.team_id <> b.team_id
"""

LEAGUE_POINTS_SQL = f"""
SELECT team_id, CAST(sum(CASE WHEN score > opp_score THEN 2 WHEN score = opp_score THEN 1 ELSE 0 END) AS BIGINT)
       AS points
FROM ({OPPONENT_PAIRS_SQL}) GROUP BY team_id
"""

APPEND_MATCH_RESULT_SQL = """
SELECT match_id, team_id, score, note FROM match_results
UNION ALL SELECT 357, 3, 3, 'no'
"""

LEAGUE_TABLE_SQL = f"""
SELECT team_id, CAST(count(DISTINCT match_id) AS BIGINT) AS played,
       CAST(count(*) FILTER (WHERE score > opp_score) AS BIGINT) AS won,
       CAST(count(*) FILTER (WHERE score = opp_score) AS BIGINT) AS drawn,
       CAST(count(*) FILTER (WHERE NOT coalesce(score >= opp_score, false)) AS BIGINT) AS lost,
       CAST(2 * count(*) FILTER (WHERE score > opp_score) + count(*) FILTER (WHERE score = opp_score) AS BIGINT)
         AS points
FROM ({OPPONENT_PAIRS_SQL}) GROUP BY team_id
ORDER BY points DESC, won DESC, team_id
"""
