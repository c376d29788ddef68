"""Reference SQL (DuckDB dialect) stating what the friend-graph jobs return.

Each constant runs over views named after the Parquet tables (``friend_lists``, ``profiles``) and
is what the tests compare the Spark jobs with. Default parameters are written in.
"""

# Distinct directed edges: comma-split, blank-trimmed whole integers, own id dropped.
EDGES_CTE = """
toks AS (
  SELECT user_id, trim(t) AS tok
  FROM friend_lists, unnest(string_split(friends, ',')) AS u(t)
), edges AS (
  SELECT DISTINCT user_id, TRY_CAST(tok AS BIGINT) AS friend_id
  FROM toks
  WHERE regexp_full_match(tok, '-?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
    AND TRY_CAST(tok AS BIGINT) <> user_id
)"""

# Birth dates M/d/yyyy naming a real day, and the age of members whose rows all agree.
AGES_CTE = """
parts AS (
  SELECT user_id, dob,
    TRY_CAST(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) AS m,
    TRY_CAST(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) AS d,
    TRY_CAST(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) AS y
  FROM profiles
), dated AS (
  SELECT user_id, dob,
    CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND m BETWEEN 1 AND 12 AND d >= 1
          AND d <= CASE WHEN m = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END
                        WHEN m IN (4, 6, 9, 11) THEN 30 ELSE 31 END
         THEN make_date(y, m, d) END AS born
  FROM parts
), ages AS (
  SELECT user_id, CAST(2016 - year(min(born)) AS INTEGER) AS age
  FROM dated GROUP BY user_id
  HAVING count(*) = count(born) AND min(born) = max(born)
)"""

TARGETS_CTE = """
targets(t) AS (VALUES (1), (2), (3), (11), (36), (50), (51), (75), (100), (101))"""

FRIEND_EDGES_SQL = f"WITH {EDGES_CTE} SELECT user_id, friend_id FROM edges"

CO_LISTED_PAIRS_SQL = f"""
WITH {EDGES_CTE}, {TARGETS_CTE}
SELECT a.friend_id AS user_id, b.friend_id AS other_id, a.user_id AS lister_id
FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
WHERE a.friend_id IN (SELECT t FROM targets)"""

RECOMMEND_FRIENDS_SQL = f"""
WITH {EDGES_CTE}, {TARGETS_CTE},
pairs AS (
  SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS mutual_count
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
  WHERE a.friend_id IN (SELECT t FROM targets)
  GROUP BY 1, 2
)
SELECT p.* FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = p.user_id AND e.friend_id = p.candidate_id)"""

RECOMMEND_FRIENDS_REPORT_SQL = f"""
WITH {EDGES_CTE}, {TARGETS_CTE},
pairs AS (
  SELECT a.friend_id AS user_id, b.friend_id AS candidate_id
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
  WHERE a.friend_id IN (SELECT t FROM targets)
), recs AS (
  SELECT DISTINCT p.user_id, p.candidate_id FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = p.user_id AND e.friend_id = p.candidate_id)
), present AS (
  SELECT friend_id AS user_id FROM edges WHERE friend_id IN (SELECT t FROM targets)
  UNION SELECT user_id FROM edges WHERE user_id IN (SELECT t FROM targets)
), lists AS (
  SELECT user_id, string_agg(CAST(candidate_id AS VARCHAR), ',' ORDER BY candidate_id) AS c
  FROM recs GROUP BY user_id
)
SELECT CAST(p.user_id AS VARCHAR) || chr(9) || coalesce(l.c, '') AS line
FROM present p LEFT JOIN lists l USING (user_id)"""

RECOMMEND_FRIENDS_ALL_SQL = f"""
WITH {EDGES_CTE},
pairs AS (
  SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS mutual_count
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
  WHERE a.friend_id IN (SELECT user_id FROM friend_lists)
  GROUP BY 1, 2
), c AS (
  SELECT p.* FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = p.user_id AND e.friend_id = p.candidate_id)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rk FROM c
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, candidate_id, mutual_count FROM r WHERE rk <= 10"""

MUTUAL_FRIENDS_SQL = f"""
WITH {EDGES_CTE}
SELECT friend_id FROM edges WHERE user_id = 3
INTERSECT SELECT friend_id FROM edges WHERE user_id = 11"""

MUTUAL_FRIEND_DETAILS_SQL = f"""
WITH {EDGES_CTE},
m AS (SELECT friend_id FROM edges WHERE user_id = 3 INTERSECT SELECT friend_id FROM edges WHERE user_id = 11)
SELECT DISTINCT p.user_id, p.first_name FROM profiles p WHERE p.user_id IN (SELECT friend_id FROM m)"""

TOP_AVG_FRIEND_AGE_SQL = f"""
WITH {EDGES_CTE}, {AGES_CTE},
av AS (
  SELECT e.user_id, avg(a.age) AS avg_age FROM edges e JOIN ages a ON e.friend_id = a.user_id GROUP BY 1
), top AS (SELECT * FROM av ORDER BY avg_age DESC, user_id LIMIT 20)
SELECT DISTINCT p.user_id, p.street, p.city, p.state, t.avg_age FROM profiles p JOIN top t USING (user_id)"""

TOP_AVG_FRIEND_AGE_REPORT_SQL = f"""
WITH {EDGES_CTE}, {AGES_CTE},
av AS (
  SELECT e.user_id, avg(a.age) AS avg_age, sum(a.age) AS s, count(*) AS n
  FROM edges e JOIN ages a ON e.friend_id = a.user_id GROUP BY 1
), top AS (SELECT * FROM av ORDER BY avg_age DESC, user_id LIMIT 20),
rows AS (
  SELECT DISTINCT p.user_id, p.street, p.city, p.state, t.s, t.n,
    (abs(t.s) * 200 + t.n) // (2 * t.n) AS r
  FROM profiles p JOIN top t USING (user_id)
)
SELECT CAST(user_id AS VARCHAR) || ', ' || coalesce(street, '') || ', ' || coalesce(city, '') || ', '
       || coalesce(state, '') || ', ' || CASE WHEN s < 0 AND r > 0 THEN '-' ELSE '' END
       || CAST(r // 100 AS VARCHAR) || '.' || lpad(CAST(r % 100 AS VARCHAR), 2, '0') AS line
FROM rows"""

FRIEND_AGES_SQL = f"""
WITH {EDGES_CTE}, {AGES_CTE}
SELECT e.user_id, e.friend_id, a.age AS friend_age FROM edges e JOIN ages a ON e.friend_id = a.user_id"""

AVERAGE_FRIEND_AGE_SQL = f"""
WITH {EDGES_CTE}, {AGES_CTE}
SELECT e.user_id, count(*) AS n_friends, avg(a.age) AS avg_age
FROM edges e JOIN ages a ON e.friend_id = a.user_id GROUP BY 1"""

PROFILE_AGES_SQL = f"""
WITH {AGES_CTE}
SELECT DISTINCT user_id, dob, born AS birth_date,
  CAST(2016 - year(born) AS INTEGER) AS age_years,
  (2016 - year(born)) + (3 - month(born)) / 12.0 AS age_fraction
FROM dated"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH {EDGES_CTE},
m AS (
  SELECT a.user_id, a.friend_id, count(*) AS c
  FROM edges a JOIN edges x ON x.user_id = a.user_id JOIN edges y ON y.user_id = a.friend_id AND y.friend_id = x.friend_id
  GROUP BY 1, 2
)
SELECT e.user_id, e.friend_id, coalesce(m.c, 0) AS mutual_count
FROM edges e LEFT JOIN m USING (user_id, friend_id)"""

UNRECIPROCATED_FRIENDSHIPS_SQL = f"""
WITH {EDGES_CTE}
SELECT e.user_id, e.friend_id FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)"""

DANGLING_FRIEND_REFERENCES_SQL = f"""
WITH {EDGES_CTE},
j AS (
  SELECT e.user_id, e.friend_id,
    EXISTS (SELECT 1 FROM friend_lists l WHERE l.user_id = e.friend_id) AS has_list,
    EXISTS (SELECT 1 FROM profiles p WHERE p.user_id = e.friend_id) AS has_profile
  FROM edges e
)
SELECT user_id, friend_id,
  CASE WHEN NOT has_list AND NOT has_profile THEN 'both' WHEN NOT has_list THEN 'list' ELSE 'profile' END AS missing
FROM j WHERE NOT (has_list AND has_profile)"""

FRIEND_DEGREE_DISTRIBUTION_SQL = f"""
WITH {EDGES_CTE},
d AS (
  SELECT l.user_id, (SELECT count(*) FROM edges e WHERE e.user_id = l.user_id) AS degree FROM friend_lists l
)
SELECT degree, count(*) AS n_members FROM d GROUP BY degree"""

PROFILE_DUPLICATES_SQL = """
WITH per_row AS (
  SELECT user_id, count(*) AS c FROM profiles
  GROUP BY user_id, first_name, last_name, street, city, state, zip, country, login, dob
)
SELECT user_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM per_row GROUP BY user_id HAVING sum(c) >= 2"""

INVALID_BIRTH_DATES_SQL = f"""
WITH {AGES_CTE}
SELECT DISTINCT user_id, dob,
  CASE WHEN dob IS NULL OR trim(dob) = '' THEN 'missing'
       WHEN NOT regexp_full_match(dob, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'malformed'
       ELSE 'impossible' END AS reason
FROM dated WHERE born IS NULL"""
