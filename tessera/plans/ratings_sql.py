"""Reference SQL (DuckDB dialect) stating what the rating jobs return, over views named after the
tables (``movies``, ``movie_ratings``, ``raters``). Default parameters are written in."""


def enumeration_sql(col: str) -> str:
    """SQL for the numbered list text of a pipe-separated column (null for null or only pipes)."""
    s = f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    stripped = f"regexp_replace({s}, '\\|+$', '')"
    parts = f"(CASE WHEN {s} IS NULL THEN NULL WHEN {s} <> '' AND {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, '|') END)"
    numbered = f"list_transform({parts}, lambda p, i: CAST(i AS VARCHAR) || ') ' || p)"
    k = f"len({parts})"
    return (
        f"(CASE WHEN {parts} IS NULL OR {k} = 0 THEN NULL "
        f"WHEN {k} = 1 THEN {numbered}[1] || ' ' "
        f"ELSE array_to_string({numbered}[1:{k} - 1], ', ') || ' & ' || {numbered}[{k}] || ' ' END)"
    )


GENRE_PAIRS_CTE = """
gl AS (
  SELECT movie_id, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS l FROM movies
), pairs AS (
  SELECT movie_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS genre FROM gl
), mg AS (SELECT DISTINCT movie_id, genre FROM pairs)"""

VALID_CTE = """
v AS (SELECT * FROM movie_ratings WHERE rating BETWEEN 1 AND 5)"""

AUDIENCE_CTE = """
aud AS (SELECT user_id FROM raters WHERE gender = 'F' AND age > 20 AND age < 35 AND regexp_full_match(zip, '1.*'))"""

LOWEST_RATED_AUDIENCE_SQL = f"""
WITH m AS (SELECT movie_id FROM movies WHERE genres = 'Action|War'),
av AS (
  SELECT r.movie_id, avg(r.rating) AS a FROM movie_ratings r JOIN m USING (movie_id)
  WHERE r.rating IS NOT NULL GROUP BY 1
),
worst AS (SELECT movie_id FROM av WHERE a = (SELECT min(a) FROM av)),
{AUDIENCE_CTE}
SELECT r.user_id FROM movie_ratings r JOIN worst USING (movie_id) JOIN aud USING (user_id)
WHERE r.rating IS NOT NULL"""

LOWEST_RATED_AUDIENCE_BY_GENRE_SQL = f"""
WITH av AS (
  SELECT r.movie_id, m.genres, avg(r.rating) AS a FROM movie_ratings r JOIN movies m USING (movie_id)
  WHERE r.rating IS NOT NULL AND m.genres IS NOT NULL GROUP BY 1, 2
),
worst AS (SELECT movie_id, genres FROM av WHERE a = (SELECT min(a) FROM av x WHERE x.genres = av.genres)),
{AUDIENCE_CTE}
SELECT w.genres, r.user_id FROM movie_ratings r JOIN worst w USING (movie_id) JOIN aud USING (user_id)
WHERE r.rating IS NOT NULL"""

GENRE_LOWEST_RATED_MOVIES_SQL = """
WITH m AS (SELECT movie_id, title FROM movies WHERE genres = 'Action|War'),
av AS (
  SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating FROM movie_ratings r JOIN m USING (movie_id)
  WHERE r.rating IS NOT NULL GROUP BY 1, 2
)
SELECT movie_id, title, avg_rating FROM av WHERE avg_rating = (SELECT min(avg_rating) FROM av)"""

RATERS_IN_DEMOGRAPHIC_SQL = f"WITH {AUDIENCE_CTE} SELECT user_id FROM aud"

MOVIE_RATING_GROUPS_SQL = """
WITH keys AS (
  SELECT movie_id FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM movie_ratings)
  ORDER BY movie_id LIMIT 5
), mb AS (
  SELECT movie_id, list({'movie_id': movie_id, 'title': title, 'genres': genres}
    ORDER BY movie_id NULLS FIRST, title NULLS FIRST, genres NULLS FIRST) AS movies
  FROM movies WHERE movie_id IN (SELECT movie_id FROM keys) GROUP BY movie_id
), rb AS (
  SELECT movie_id, list({'user_id': user_id, 'movie_id': movie_id, 'rating': rating, 'rated_at': rated_at}
    ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST, rated_at NULLS FIRST) AS ratings
  FROM movie_ratings WHERE movie_id IN (SELECT movie_id FROM keys) GROUP BY movie_id
)
SELECT k.movie_id, coalesce(mb.movies, []) AS movies, coalesce(rb.ratings, []) AS ratings
FROM keys k LEFT JOIN mb USING (movie_id) LEFT JOIN rb USING (movie_id)"""

EXPORT_RATING_GROUPS_SQL = """
WITH keys AS (
  SELECT movie_id FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM movie_ratings)
  ORDER BY movie_id LIMIT 5
), mb AS (
  SELECT movie_id, string_agg('(' || coalesce(CAST(movie_id AS VARCHAR), '') || ',' || coalesce(title, '') || ','
      || coalesce(genres, '') || ')', ','
    ORDER BY movie_id NULLS FIRST, title NULLS FIRST, genres NULLS FIRST) AS t
  FROM movies WHERE movie_id IN (SELECT movie_id FROM keys) GROUP BY movie_id
), rb AS (
  SELECT movie_id, string_agg('(' || coalesce(CAST(user_id AS VARCHAR), '') || ',' || coalesce(CAST(movie_id AS VARCHAR), '')
      || ',' || coalesce(CAST(rating AS VARCHAR), '') || ',' || coalesce(CAST(rated_at AS VARCHAR), '') || ')', ','
    ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST, rated_at NULLS FIRST) AS t
  FROM movie_ratings WHERE movie_id IN (SELECT movie_id FROM keys) GROUP BY movie_id
)
SELECT '(' || CAST(k.movie_id AS VARCHAR) || ',{' || coalesce(mb.t, '') || '},{' || coalesce(rb.t, '') || '})' AS line
FROM keys k LEFT JOIN mb USING (movie_id) LEFT JOIN rb USING (movie_id)"""

MOVIE_RATING_COGROUP_SQL = """
WITH m AS (SELECT movie_id, count(*) AS n, max(title) AS title FROM movies GROUP BY 1),
r AS (SELECT movie_id, count(*) AS n FROM movie_ratings GROUP BY 1)
SELECT coalesce(m.movie_id, r.movie_id) AS movie_id, m.title,
  coalesce(m.n, 0) AS n_movie_rows, coalesce(r.n, 0) AS n_rating_rows
FROM m FULL OUTER JOIN r ON m.movie_id = r.movie_id"""

GENRE_LISTING_SQL = f"""
SELECT movie_id, title, {enumeration_sql('genres')} || '' AS genre_text
FROM movies WHERE genres IS NOT NULL AND genres <> ''"""

ENUMERATE_GENRES_SQL = f"SELECT movie_id, {enumeration_sql('genres')} AS genre_text FROM movies"

MOVIE_GENRE_PAIRS_SQL = f"WITH {GENRE_PAIRS_CTE} SELECT movie_id, position, genre FROM pairs"

FIRST_MOVIES_PER_GENRE_SQL = f"""
WITH {GENRE_PAIRS_CTE},
r AS (SELECT mg.genre, mg.movie_id, m.title, row_number() OVER (PARTITION BY mg.genre ORDER BY mg.movie_id) AS rk
      FROM mg JOIN movies m USING (movie_id))
SELECT genre, CAST(rk AS INTEGER) AS rank, movie_id, title FROM r WHERE rk <= 5"""

GENRE_AVERAGE_RATINGS_SQL = f"""
WITH {GENRE_PAIRS_CTE}, {VALID_CTE}
SELECT mg.genre, count(*) AS n_ratings, avg(v.rating) AS avg_rating FROM v JOIN mg USING (movie_id) GROUP BY 1"""

DEMOGRAPHIC_GENRE_RATINGS_SQL = f"""
WITH {GENRE_PAIRS_CTE}, {VALID_CTE}
SELECT upper(trim(ra.gender)) AS gender, ra.age, mg.genre, count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM v JOIN raters ra USING (user_id) JOIN mg USING (movie_id) GROUP BY 1, 2, 3"""

MOVIE_AVERAGE_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
  count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS n_invalid
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1"""

RATING_MATRIX_COUNTS_SQL = f"""
WITH {VALID_CTE}
SELECT (SELECT count(*) FROM movie_ratings) AS n_rows, (SELECT count(*) FROM v) AS n_valid,
  (SELECT count(DISTINCT user_id) FROM v) AS n_users, (SELECT count(DISTINCT movie_id) FROM v) AS n_movies,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM v)) AS n_pairs"""

RATER_ACTIVITY_SQL = f"""
WITH {VALID_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
  min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM v GROUP BY 1"""

MONTHLY_RATING_COUNTS_SQL = f"""
WITH {VALID_CTE}
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS n_ratings,
  count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM v WHERE rated_at IS NOT NULL GROUP BY 1"""

RATING_QUALITY_REPORT_SQL = """
SELECT 'rows' AS metric, count(*) AS n FROM movie_ratings
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM movie_ratings)
  - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings))
UNION ALL SELECT 'rating_null', count(*) FROM movie_ratings WHERE rating IS NULL
UNION ALL SELECT 'rating_out_of_range', count(*) FROM movie_ratings WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'rated_at_null', count(*) FROM movie_ratings WHERE rated_at IS NULL
UNION ALL SELECT 'unknown_user', count(*) FROM movie_ratings r WHERE NOT EXISTS (SELECT 1 FROM raters x WHERE x.user_id = r.user_id)
UNION ALL SELECT 'unknown_movie', count(*) FROM movie_ratings r WHERE NOT EXISTS (SELECT 1 FROM movies x WHERE x.movie_id = r.movie_id)
UNION ALL SELECT 'rerated_pairs', count(*) FROM (
  SELECT user_id, movie_id FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT rating) >= 2)"""

LATEST_RATINGS_SQL = """
WITH v AS (SELECT * FROM movie_ratings WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rk,
             count(*) OVER (PARTITION BY user_id, movie_id) AS n_events FROM v)
SELECT user_id, movie_id, rating, rated_at, n_events FROM r WHERE rk = 1"""

APPROX_TOP_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS approx_count FROM movie_ratings GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY approx_count DESC, movie_id) AS INTEGER) AS rank, movie_id, approx_count
FROM c ORDER BY approx_count DESC, movie_id LIMIT 20"""

STREAMING_RATING_QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN rating IS NULL THEN 'rating_null' WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
       ELSE 'rated_at_null' END AS reason
FROM movie_ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5 OR rated_at IS NULL"""

STREAMING_MOVIE_AVERAGES_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM movie_ratings
WHERE rating BETWEEN 1 AND 5 GROUP BY 1"""

APPROX_RATING_MEDIAN_BY_GENRE_SQL = f"""
WITH {GENRE_PAIRS_CTE}, {VALID_CTE},
h AS (SELECT mg.genre, v.rating, count(*) AS c FROM v JOIN mg USING (movie_id) GROUP BY 1, 2),
cum AS (SELECT genre, rating, sum(c) OVER (PARTITION BY genre ORDER BY rating) AS cs,
               sum(c) OVER (PARTITION BY genre) AS total FROM h)
SELECT genre, CAST(min(rating) FILTER (WHERE cs >= 0.5 * total) AS INTEGER) AS median,
  CAST(min(rating) FILTER (WHERE cs >= 0.9 * total) AS INTEGER) AS p90
FROM cum GROUP BY genre"""

RATING_HISTOGRAM_BY_MOVIE_SQL = f"""
WITH {VALID_CTE}
SELECT movie_id, rating, count(*) AS n FROM v GROUP BY 1, 2"""

RATER_GENRE_AFFINITY_SQL = f"""
WITH {GENRE_PAIRS_CTE}, {VALID_CTE}
SELECT v.user_id, mg.genre, count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM v JOIN mg USING (movie_id) GROUP BY 1, 2"""

RATINGS_AGAINST_AVERAGE_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS avg_before
FROM movie_ratings WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
WINDOW earlier AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
