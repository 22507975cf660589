"""DuckDB SQL asking the same question as the similar movies job."""

SIMILAR_MOVIES_SQL = """
WITH f AS (SELECT DISTINCT movie_id, reviewer_id FROM ratings WHERE stars >= 4),
s AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared_fans
      FROM f a JOIN f b ON a.reviewer_id = b.reviewer_id AND a.movie_id <> b.movie_id GROUP BY ALL),
n AS (SELECT movie_id, count(*) AS fans FROM f GROUP BY movie_id),
j AS (SELECT s.*, shared_fans / (a.fans + b.fans - shared_fans) AS similarity
      FROM s JOIN n a ON a.movie_id = s.movie_id JOIN n b ON b.movie_id = s.similar_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS position,
       similar_id, shared_fans, similarity
FROM j QUALIFY position <= 10
"""
