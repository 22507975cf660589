"""DuckDB SQL asking the same questions as the rating jobs, over views ``ratings``,
``movies`` and ``reviewers``."""

RATING_DETAILS_SQL = """
SELECT r.reviewer_id, r.movie_id, m.title, v.name, r.stars, r.rating_date
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id JOIN reviewers v ON r.reviewer_id = v.reviewer_id
"""

LATEST_REVIEWED_YEAR_SQL = f"""
SELECT d.name, max(m.release_year) AS latest_year
FROM ({RATING_DETAILS_SQL}) d JOIN movies m ON d.title = m.title GROUP BY d.name
"""

RATING_STATS_SQL = f"""
SELECT title, CAST(count(stars) AS BIGINT) AS rating_count, avg(stars) AS avg_stars
FROM ({RATING_DETAILS_SQL}) GROUP BY title
"""

TOP_RATED_SQL = f"SELECT title, avg_stars FROM ({RATING_STATS_SQL}) WHERE rating_count >= 3"

BEST_RATED_TITLES_SQL = f"""
SELECT title, avg_stars FROM ({TOP_RATED_SQL}) WHERE avg_stars = (SELECT max(avg_stars) FROM ({TOP_RATED_SQL}))
"""

REVIEWER_FAVORITES_SQL = """
SELECT DISTINCT r.reviewer_id, r.movie_id, r.stars FROM ratings r
JOIN (SELECT reviewer_id, max(stars) AS s FROM ratings GROUP BY reviewer_id) b
  ON r.reviewer_id = b.reviewer_id AND r.stars = b.s
"""

RATINGS_BEATING_ALL_SQL = """
SELECT * FROM ratings WHERE stars = (SELECT max(stars) FROM ratings) OR (SELECT max(stars) FROM ratings) IS NULL
"""

LOW_RATINGS_OUTSIDE_YEARS_SQL = """
SELECT r.reviewer_id, r.movie_id, r.stars, r.rating_date, m.release_year
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.stars < 4 AND (m.release_year < 1970 OR m.release_year > 2000)
"""

DELETE_LOW_RATINGS_SQL = """
SELECT * FROM ratings r WHERE NOT EXISTS (
  SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id AND r.stars < 4
    AND (m.release_year < 1970 OR m.release_year > 2000))
"""

RAISE_YEAR_OF_TOP_MOVIES_SQL = """
SELECT m.movie_id, m.title,
       CASE WHEN m.movie_id IN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING avg(stars) >= 4)
            THEN m.release_year + 25 ELSE m.release_year END AS release_year,
       m.director
FROM movies m
"""

INSERT_RATINGS_FOR_REVIEWER_SQL = """
SELECT r.reviewer_id, r.movie_id, 5 AS stars, CAST(NULL AS DATE) AS rating_date FROM ratings r
WHERE r.reviewer_id IN (SELECT reviewer_id FROM reviewers
                        WHERE name = (SELECT name FROM reviewers ORDER BY reviewer_id NULLS LAST LIMIT 1))
  AND r.movie_id IN (SELECT movie_id FROM movies)
"""

MOVIES_AVERAGING_AT_LEAST_SQL = """
SELECT movie_id, avg(stars) AS avg_stars FROM ratings GROUP BY movie_id HAVING avg(stars) >= 4
"""

BEST_STARS_PER_PAIR_SQL = """
SELECT reviewer_id, movie_id, max(stars) AS max_stars FROM ratings GROUP BY reviewer_id, movie_id
"""

MOVIES_WITHOUT_RATINGS_SQL = """
SELECT movie_id, title FROM movies m WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
"""

REVIEWERS_WITH_ORPHAN_RATINGS_SQL = """
SELECT v.reviewer_id, v.name, r.movie_id FROM reviewers v JOIN ratings r ON v.reviewer_id = r.reviewer_id
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""

RATING_KEY_VIOLATIONS_SQL = """
SELECT reviewer_id, movie_id, 'duplicate_key' AS problem, CAST(count(*) AS BIGINT) AS row_count
FROM ratings GROUP BY reviewer_id, movie_id HAVING count(*) > 1
UNION ALL
SELECT reviewer_id, movie_id, 'null_stars', CAST(count(*) AS BIGINT)
FROM ratings WHERE stars IS NULL GROUP BY reviewer_id, movie_id
"""

RATING_TREND_SQL = """
SELECT CAST(year(rating_date) AS INTEGER) AS rating_year, CAST(count(*) AS BIGINT) AS ratings,
       CAST(count(stars) AS BIGINT) AS starred, avg(stars) AS avg_stars
FROM ratings GROUP BY 1
"""

REVIEWER_CONSISTENCY_SQL = """
SELECT reviewer_id, CAST(count(*) AS BIGINT) AS rerated_movies,
       CAST(count(*) FILTER (WHERE spread > 0) AS BIGINT) AS changed_movies, max(spread) AS max_spread
FROM (SELECT reviewer_id, movie_id, count(*) AS n, max(stars) - min(stars) AS spread
      FROM (SELECT DISTINCT * FROM ratings WHERE stars IS NOT NULL) GROUP BY reviewer_id, movie_id)
WHERE n > 1 GROUP BY reviewer_id
"""

TITLE_COLLISIONS_SQL = """
SELECT m.title, m.movie_id, m.release_year, m.director, s.n AS movies_with_title
FROM movies m JOIN (SELECT title, CAST(count(DISTINCT movie_id) AS BIGINT) AS n FROM movies GROUP BY title
                    HAVING count(DISTINCT movie_id) > 1) s ON m.title = s.title
"""

RATING_GAPS_SQL = """
SELECT reviewer_id, CAST(count(*) AS BIGINT) AS rating_days, max(gap) AS longest_gap_days FROM (
  SELECT reviewer_id, rating_date,
         CAST(rating_date - lag(rating_date) OVER (PARTITION BY reviewer_id ORDER BY rating_date) AS INTEGER) AS gap
  FROM (SELECT DISTINCT reviewer_id, rating_date FROM ratings WHERE rating_date IS NOT NULL))
GROUP BY reviewer_id
"""
