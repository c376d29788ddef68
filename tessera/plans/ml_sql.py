"""Reference SQL (DuckDB dialect) for the ML jobs whose answer SQL can state exactly, over views
named after the tables (``specimens``, ``movie_vectors``, ``movie_ratings``, ``raters``, ``movies``)."""

SPLIT_CTE = """
u AS (
  SELECT * FROM specimens
  WHERE label IS NOT NULL
    AND f1 >= 0 AND f2 >= 0 AND f3 >= 0 AND f4 >= 0 AND f5 >= 0 AND f6 >= 0 AND f7 >= 0 AND f8 >= 0 AND f9 >= 0
), s AS (
  SELECT *, ((((CAST(sample_id AS HUGEINT) * 7919 + 11) % 10007) + 10007) % 10007) % 100 < 60 AS is_train FROM u
)"""

SPECIMEN_SPLIT_SQL = """
SELECT sample_id, ((((CAST(sample_id AS HUGEINT) * 7919 + 11) % 10007) + 10007) % 10007) % 100 < 60 AS is_train
FROM specimens"""

# Arg-max over classes of ln(n_c + 1) + sum_j x_j ln((s_cj + 1) / (S_c + 9)); ties to the smaller label.
BAYES_PREDICTIONS_SQL = f"""
WITH {SPLIT_CTE},
m AS (
  SELECT label, count(*) AS n, sum(f1) AS s1, sum(f2) AS s2, sum(f3) AS s3, sum(f4) AS s4, sum(f5) AS s5,
         sum(f6) AS s6, sum(f7) AS s7, sum(f8) AS s8, sum(f9) AS s9
  FROM s WHERE is_train GROUP BY label
), mt AS (SELECT *, s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 AS st FROM m),
sc AS (
  SELECT t.sample_id, t.label, mt.label AS c,
    ln(mt.n + 1) + t.f1 * ln((mt.s1 + 1) / (mt.st + 9)) + t.f2 * ln((mt.s2 + 1) / (mt.st + 9))
    + t.f3 * ln((mt.s3 + 1) / (mt.st + 9)) + t.f4 * ln((mt.s4 + 1) / (mt.st + 9)) + t.f5 * ln((mt.s5 + 1) / (mt.st + 9))
    + t.f6 * ln((mt.s6 + 1) / (mt.st + 9)) + t.f7 * ln((mt.s7 + 1) / (mt.st + 9)) + t.f8 * ln((mt.s8 + 1) / (mt.st + 9))
    + t.f9 * ln((mt.s9 + 1) / (mt.st + 9)) AS score
  FROM s t CROSS JOIN mt WHERE NOT t.is_train
), r AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, c) AS rk FROM sc)
SELECT sample_id, label, c AS predicted FROM r WHERE rk = 1"""

BAYES_EVALUATION_SQL = f"""
WITH p AS ({BAYES_PREDICTIONS_SQL})
SELECT count(*) AS n_test, count(*) FILTER (WHERE predicted = label) AS n_correct,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE predicted = label) / count(*) END AS accuracy
FROM p"""

NEAREST_CENTRE_SQL = """
WITH v AS (
  SELECT movie_id, features FROM movie_vectors
  WHERE features IS NOT NULL AND len(features) = 40 AND list_count(features) = 40
), c AS (
  SELECT CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS cluster, features AS centre
  FROM v ORDER BY movie_id LIMIT 10
), d AS (
  SELECT v.movie_id, c.cluster,
    list_sum(list_transform(list_zip(v.features, c.centre), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
  FROM v CROSS JOIN c
), r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY d2, cluster) AS rk FROM d)
SELECT movie_id, cluster, sqrt(d2) AS distance FROM r WHERE rk = 1"""

ALS_CONSTANT_START_ITERATION_SQL = """
WITH v AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating BETWEEN 1 AND 5),
u AS (SELECT user_id, sum(0.5 * rating) / (5 * 0.25 * count(*) + 1) AS a FROM v GROUP BY 1),
m AS (
  SELECT v.movie_id, sum(v.rating * u.a) / (5 * sum(u.a * u.a) + 1) AS b FROM v JOIN u USING (user_id) GROUP BY 1
)
SELECT 'user' AS kind, user_id AS id, [a, a, a, a, a] AS factors FROM u
UNION ALL SELECT 'movie', movie_id, [b, b, b, b, b] FROM m"""

PROBE_FACTORS_CTE = """
uf AS (
  SELECT user_id, list_transform(range(5), lambda j: 0.1 + ((user_id * 37 + j * 13) % 89) / 89.0) AS user_factors
  FROM (SELECT DISTINCT user_id FROM raters)
), mf AS (
  SELECT movie_id, list_transform(range(5), lambda j: 0.1 + ((movie_id * 31 + j * 17) % 97) / 97.0) AS movie_factors
  FROM (SELECT DISTINCT movie_id FROM movies)
)"""

SCORE_RATING_PAIRS_SQL = f"""
WITH {PROBE_FACTORS_CTE},
p AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating BETWEEN 1 AND 5)
SELECT p.user_id, p.movie_id, uf.user_factors, mf.movie_factors,
  list_sum(list_transform(list_zip(uf.user_factors, mf.movie_factors), lambda q: q[1] * q[2])) AS prediction
FROM p LEFT JOIN uf USING (user_id) LEFT JOIN mf USING (movie_id)"""

RATING_RESIDUALS_SQL = """
WITH v AS (
  SELECT user_id, rating,
    list_transform(range(5), lambda j: 0.1 + ((user_id * 37 + j * 13) % 89) / 89.0) AS x,
    list_transform(range(5), lambda j: 0.1 + ((movie_id * 31 + j * 17) % 97) / 97.0) AS y
  FROM movie_ratings WHERE rating BETWEEN 1 AND 5
), e AS (
  SELECT user_id, rating - list_sum(list_transform(list_zip(x, y), lambda q: q[1] * q[2])) AS res FROM v
)
SELECT user_id, count(*) AS n_ratings, sum(res * res) AS sse, sqrt(sum(res * res) / count(*)) AS rmse
FROM e GROUP BY 1"""

SIMILAR_MOVIES_SQL = """
WITH cur AS (
  SELECT user_id, movie_id, arg_max(rating, rated_at * 8 + rating) AS r FROM movie_ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL GROUP BY user_id, movie_id
), sq AS (SELECT movie_id, sum(r * r)::HUGEINT AS q FROM cur GROUP BY movie_id),
dots AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.r * b.r)::HUGEINT AS d FROM cur a JOIN cur b
  ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
), ranked AS (
  SELECT d.movie_id, similar_id, d, x.q AS qa, y.q AS qb, row_number() OVER (
    PARTITION BY d.movie_id ORDER BY d * d * 10000000000000000 // y.q DESC, similar_id) AS rank
  FROM dots d JOIN sq x ON x.movie_id = d.movie_id JOIN sq y ON y.movie_id = similar_id
)
SELECT movie_id, rank, similar_id, d / (sqrt(qa) * sqrt(qb)) AS similarity FROM ranked WHERE rank <= 10"""
