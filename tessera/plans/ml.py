"""Machine-learning jobs: specimen classifiers, movie-vector clustering and rating factorization."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import dot, modular_factor
from tessera.operators import als, classify as c, cluster as k
from tessera.operators.ratings import latest_events, latest_key, valid_ratings
from tessera.operators.recommend import best_movies
from tessera.operators.similar import similar_movies
from tessera.session import run_dir, write_table
from tessera.sources.tables import load

RANK = 5


def movie_probe_factors(col: str = "movie_id", rank: int = RANK):
    """Fixed movie factors used to probe the rating matrix: 0.1 + ((id * 31 + j * 17) mod 97) / 97."""
    return modular_factor(col, rank, 31, 17, 97)


def user_probe_factors(col: str = "user_id", rank: int = RANK):
    """Fixed rater factors used to probe the rating matrix: 0.1 + ((id * 37 + j * 13) mod 89) / 89."""
    return modular_factor(col, rank, 37, 13, 89)


# ---- specimens -----------------------------------------------------------------------------------


def specimen_split_job(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Deterministic 60/40 split of every specimen, keyed by id."""
    return c.keyed_split(load(spark, data_dir, "specimens"), seed).select("sample_id", "is_train")


def _split_usable(spark, data_dir, seed):
    rows = c.keyed_split(c.usable_rows(load(spark, data_dir, "specimens")), seed)
    return rows.where("is_train"), rows.where(~F.col("is_train"))


def bayes_predictions_job(spark: SparkSession, data_dir: str, seed: int = 11, smoothing: float = 1.0) -> DataFrame:
    """Predicted class of every held-out specimen from multinomial naive Bayes."""
    train, test = _split_usable(spark, data_dir, seed)
    return c.classify(c.fit_bayes(train, smoothing=smoothing), test)


def bayes_evaluation_job(spark: SparkSession, data_dir: str, seed: int = 11, smoothing: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Hold-out accuracy of naive Bayes; the fitted model is saved under ``out_dir/model``."""
    out = out_dir or run_dir(spark, "bayes_evaluation")
    train, test = _split_usable(spark, data_dir, seed)
    model = c.fit_bayes(train, smoothing=smoothing)
    c.save_model(model, f"{out}/model")
    return c.accuracy(c.classify(model, test))


def bayes_model_roundtrip_job(spark: SparkSession, data_dir: str, seed: int = 11, smoothing: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Save the naive Bayes model, load it back and score the test rows with the reloaded model."""
    out = out_dir or run_dir(spark, "bayes_model_roundtrip")
    train, test = _split_usable(spark, data_dir, seed)
    c.save_model(c.fit_bayes(train, smoothing=smoothing), f"{out}/model")
    return c.classify(c.load_model(f"{out}/model"), test)


def _tree(spark, data_dir, seed, out_dir, name):
    out = out_dir or run_dir(spark, name)
    train, test = _split_usable(spark, data_dir, seed)
    c.save_model(c.fit_tree(train), f"{out}/model")
    return c.classify(c.load_model(f"{out}/model"), test)


def tree_evaluation_job(spark: SparkSession, data_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Hold-out accuracy of a depth-5 gini tree; the model is saved and scored after reloading."""
    return c.accuracy(_tree(spark, data_dir, seed, out_dir, "tree_evaluation"))


def tree_predictions_job(spark: SparkSession, data_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Predicted class of every held-out specimen from the depth-5 gini tree."""
    return _tree(spark, data_dir, seed, out_dir, "tree_predictions")


# ---- movie vectors -------------------------------------------------------------------------------


def kmeans_clusters_job(spark: SparkSession, data_dir: str, k_clusters: int = 10, max_iter: int = 20, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Cluster the usable movie vectors; the fitted model is saved under ``out_dir/model`` and its
    centres as a table under ``out_dir/centres``."""
    out = out_dir or run_dir(spark, "kmeans_clusters")
    vectors = k.usable_vectors(load(spark, data_dir, "movie_vectors"))
    model = k.fit_kmeans(vectors, k_clusters, max_iter, seed)
    model.write().save(f"{out}/model")
    k.centres_table(spark, model).write.parquet(f"{out}/centres")
    return k.assign_clusters(model, vectors)


def nearest_centre_job(spark: SparkSession, data_dir: str, n_centres: int = 10) -> DataFrame:
    """Assign every usable movie vector to the nearest of the first ``n_centres`` vectors by id."""
    vectors = k.usable_vectors(load(spark, data_dir, "movie_vectors"))
    return k.nearest_of(vectors, k.first_centres(vectors, n_centres))


def cluster_report_job(spark: SparkSession, data_dir: str, k_clusters: int = 10, per_cluster: int = 5, seed: int = 0) -> DataFrame:
    """Per k-means cluster, up to five member movies (lowest ids) with title and genres."""
    vectors = k.usable_vectors(load(spark, data_dir, "movie_vectors"))
    assigned = k.assign_clusters(k.fit_kmeans(vectors, k_clusters, 20, seed), vectors)
    return k.cluster_members(assigned, load(spark, data_dir, "movies"), per_cluster)


def cluster_report_lines_job(spark: SparkSession, data_dir: str, k_clusters: int = 10, per_cluster: int = 5, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """The cluster report as text: a ``Cluster<i>`` header per cluster followed by its members'
    ``id,title,genres`` lines, written as one ordered file (at most k x (per_cluster + 1) lines).
    Returns ``cluster, rank, line``."""
    out = out_dir or run_dir(spark, "cluster_report_lines")
    lines = k.report_lines(cluster_report_job(spark, data_dir, k_clusters, per_cluster, seed))
    lines.repartition(1).sortWithinPartitions("cluster", "rank").select("line").write.text(f"{out}/report")
    return lines


# ---- rating factorization ------------------------------------------------------------------------


def _valid(spark, data_dir):
    return valid_ratings(load(spark, data_dir, "movie_ratings")).select("user_id", "movie_id", "rating")


def als_user_half_step_job(spark: SparkSession, data_dir: str, reg: float = 1.0) -> DataFrame:
    """One ridge update of every rater's factors from the fixed probe movie factors."""
    return als.half_step_inline(_valid(spark, data_dir), "user_id", movie_probe_factors(), RANK, reg)


def als_item_half_step_job(spark: SparkSession, data_dir: str, reg: float = 1.0) -> DataFrame:
    """One ridge update of every movie's factors from the fixed probe rater factors."""
    return als.half_step_inline(_valid(spark, data_dir), "movie_id", user_probe_factors(), RANK, reg)


def als_constant_start_iteration_job(spark: SparkSession, data_dir: str, reg: float = 1.0) -> DataFrame:
    """One full iteration from the all-0.5 start: ``kind, id, factors``."""
    users, movies = als.constant_start_iteration(_valid(spark, data_dir), RANK, reg)
    factors = F.array_repeat(F.col("value"), RANK).alias("factors")
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), factors).unionByName(
        movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), factors)
    )


def _fit(spark, data_dir, iterations, reg, seed, state_dir):
    state = state_dir or run_dir(spark, "als")
    return als.fit_als(spark, _valid(spark, data_dir), state, RANK, iterations, reg, seed)


def als_factors_job(spark: SparkSession, data_dir: str, iterations: int = 10, reg: float = 1.0, seed: int = 42, state_dir: str | None = None) -> DataFrame:
    """Ten-iteration ridge ALS of the whole rating matrix: ``kind, id, factors``.

    Factor tables of every iteration are written below ``state_dir``; rerunning with the same
    ``state_dir`` resumes after the last finished iteration.
    """
    users, movies = _fit(spark, data_dir, iterations, reg, seed, state_dir)
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "factors").unionByName(
        movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "factors")
    )


def predict_ratings_job(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    reg: float = 1.0,
    seed: int = 42,
    state_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Predicted stars from the ten-iteration ALS model of the whole rating matrix.

    By default every distinct (rater, movie) pair of the rating table is scored:
    ``user_id, movie_id, rating, prediction``, where ``rating`` is the pair's latest valid stars
    (null when it has none) so predictions can be checked against it. With ``requests`` (a
    DataFrame of ``user_id, movie_id``) those pairs are scored instead:
    ``user_id, movie_id, prediction``, null for ids the model does not know.
    """
    users, movies = _fit(spark, data_dir, iterations, reg, seed, state_dir)
    if requests is not None:
        asked = requests.select("user_id", "movie_id").distinct()
        return als.score_pairs(asked, users, movies).select("user_id", "movie_id", "prediction")
    ratings = load(spark, data_dir, "movie_ratings")
    valid = (F.col("rating") >= 1) & (F.col("rating") <= 5)
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.max(F.when(valid, latest_key(F.coalesce("rated_at", F.lit(0)).alias("t"), "rating"))).alias("best")
    )
    scored = als.score_pairs(pairs, users, movies, keep=("best",))
    return scored.select("user_id", "movie_id", F.pmod("best", F.lit(8)).cast("int").alias("rating"), "prediction")


def predict_ratings_for_requests_job(spark: SparkSession, data_dir: str, iterations: int = 10, reg: float = 1.0, state_dir: str | None = None) -> DataFrame:
    """Predicted stars for every row of ``rating_requests``: ``request_id, user_id, movie_id, prediction``.

    The model is fitted to all valid ratings. A request whose rater or movie is null or has no valid
    rating gets a null prediction; a pair asked for twice gets the same one twice.
    """
    state = state_dir or run_dir(spark, "als_requests")
    users, movies = als.fit_als(spark, _valid(spark, data_dir), state, RANK, iterations, reg, init="modular")
    asked = load(spark, data_dir, "rating_requests")
    return als.score_pairs(asked, users, movies, keep=("request_id",)).select("request_id", "user_id", "movie_id", "prediction")


def tune_rating_model_job(
    spark: SparkSession, data_dir: str, regs: tuple[float, ...] = (0.1, 1.0, 10.0), iterations: int = 10, state_dir: str | None = None
) -> DataFrame:
    """Held-out error of the rating model for each ridge weight: ``reg, n_test, rmse, best``.

    Six tenths of the (rater, movie) pairs train the model; all ratings of a pair fall on the same side.
    Test ratings of a rater or movie without a training rating are left out. ``best`` marks the lowest
    error, the smaller weight on a tie.
    """
    state = state_dir or run_dir(spark, "als_tuning")
    side = F.pmod(F.pmod("user_id", F.lit(10007)) * 7919 + F.pmod("movie_id", F.lit(10007)) * 104729 + 11, F.lit(10007)) % 100
    valid = _valid(spark, data_dir).withColumn("is_train", side < 60)
    users, movies = als.fit_als(spark, valid.where("is_train"), state, RANK, iterations, regs, init="modular")
    known = als.score_pairs(valid.where("not is_train"), users, movies, keep=("rating",)).where("prediction is not null")
    part = lambda factors, i: F.slice(factors, i * RANK + 1, RANK)
    errors = [F.pow(F.col("rating") - dot(part("user_factors", i), part("movie_factors", i)), 2) for i in range(len(regs))]
    sums = known.agg(F.count(F.lit(1)).alias("n_test"), *[F.sqrt(F.avg(e)).alias(f"e{i}") for i, e in enumerate(errors)])
    errors = sums.select("n_test", F.inline(F.array(*[F.struct(F.lit(float(reg)).alias("reg"), F.col(f"e{i}").alias("rmse")) for i, reg in enumerate(regs)])))
    # One row per weight, so the rows fit in one array.
    row = F.struct("rmse", "reg", "n_test")
    ranked = errors.agg(F.collect_list(row).alias("rows"), F.min(F.when(F.col("rmse").isNotNull(), F.struct("rmse", "reg"))).alias("least"))
    return ranked.select(F.explode("rows").alias("r"), "least").select(
        "r.reg", "r.n_test", "r.rmse", F.coalesce(F.col("r.reg") == F.col("least.reg"), F.lit(False)).alias("best")
    )


def recommend_movies_job(spark: SparkSession, data_dir: str, n: int = 10, iterations: int = 10, reg: float = 1.0, state_dir: str | None = None) -> DataFrame:
    """The ``n`` unseen movies with the highest predicted stars for every rater: ``user_id, rank, movie_id, prediction``.

    Movies come from the catalogue and need a valid rating from someone; any row of a rater and a movie, valid or not, rules it
    out for that rater. Predictions are neither clipped nor rounded.
    """
    state = state_dir or run_dir(spark, "als_recommend")
    users, movies = als.fit_als(spark, _valid(spark, data_dir), state, RANK, iterations, reg, init="modular")
    listed = movies.join(load(spark, data_dir, "movies").select("movie_id"), "movie_id", "left_semi")
    return best_movies(users, listed, load(spark, data_dir, "movie_ratings").select("user_id", "movie_id"), n)


def recommendation_evaluation_job(
    spark: SparkSession, data_dir: str, n: int = 10, cutoff: str = "2019-01-01", iterations: int = 10, reg: float = 1.0, state_dir: str | None = None
) -> DataFrame:
    """How many movies that raters liked after ``cutoff`` (UTC) would have been recommended before it: ``method, n_users, n_hits, recall``.

    ``model`` ranks by the rating model of the earlier ratings, ``popular`` by their number. A rater counts who has earlier
    ratings and later gave 4 or 5 stars to a movie that others had rated, but not they themselves.
    """
    state = state_dir or run_dir(spark, "als_evaluation")
    rows = valid_ratings(load(spark, data_dir, "movie_ratings")).where("rated_at is not null")
    early = F.col("rated_at") < F.unix_timestamp(F.to_timestamp(F.lit(f"{cutoff} 00:00:00+00:00")))
    train = rows.where(early).select("user_id", "movie_id", "rating")
    users, movies = als.fit_als(spark, train, state, RANK, iterations, reg, init="modular")
    liked = rows.where(~early & (F.col("rating") >= 4)).select("user_id", "movie_id").distinct()
    liked = liked.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi").join(train, ["user_id", "movie_id"], "left_anti")
    liked = write_table(liked, f"{state}/liked-{uuid.uuid4().hex[:12]}")
    counted = liked.select("user_id").distinct()
    counts = train.groupBy("movie_id").agg(F.array(F.count(F.lit(1)).cast("double")).alias("factors"))
    seen = train.join(counted, "user_id", "left_semi").select("user_id", "movie_id")
    asked = {"model": (users.join(counted, "user_id", "left_semi"), movies), "popular": (counted.select("user_id", F.array(F.lit(1.0)).alias("factors")), counts)}
    none = F.lit(0).cast("bigint")
    sizes = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).agg(F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n"), none).alias("n_liked"))
    found = sizes.select(F.explode(F.array(*map(F.lit, asked))).alias("method"), "n_users", none.alias("n_hits"), "n_liked")
    for method, (who, what) in asked.items():
        hits = best_movies(who, what, seen, n).join(liked, ["user_id", "movie_id"], "left_semi").agg(F.count(F.lit(1)).alias("n_hits"))
        found = found.unionByName(hits.select(F.lit(method).alias("method"), none.alias("n_users"), "n_hits", none.alias("n_liked")))
    total = found.groupBy("method").agg(*[F.sum(c).alias(c) for c in ("n_users", "n_hits", "n_liked")])
    return total.select("method", "n_users", "n_hits", F.when(F.col("n_liked") > 0, F.col("n_hits") / F.col("n_liked")).alias("recall"))


def similar_movies_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every rated movie the ``n`` movies that the same raters rate most alike: ``movie_id, rank, similar_id, similarity``."""
    return similar_movies(latest_events(load(spark, data_dir, "movie_ratings")), n)


def score_rating_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct valid (rater, movie) pair with the probe factors of known ids."""
    users = load(spark, data_dir, "raters").select("user_id").distinct().select("user_id", user_probe_factors().alias("factors"))
    movies = load(spark, data_dir, "movies").select("movie_id").distinct().select("movie_id", movie_probe_factors().alias("factors"))
    pairs = _valid(spark, data_dir).select("user_id", "movie_id").distinct()
    return als.score_pairs(pairs, users, movies)


def rating_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: squared-error of the probe factors over its valid ratings."""
    v = _valid(spark, data_dir)
    res = F.col("rating") - dot(user_probe_factors(), movie_probe_factors())
    per = v.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(res * res).alias("sse"))
    return per.select("user_id", "n_ratings", "sse", F.sqrt(F.col("sse") / F.col("n_ratings")).alias("rmse"))
