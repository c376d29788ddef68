"""Clustering of dense rating vectors: Euclidean k-means and assignment to fixed centres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import squared_distance


def usable_vectors(vectors: DataFrame, width: int = 40, col: str = "features") -> DataFrame:
    """Rows whose vector is present, exactly ``width`` long and has no null element."""
    f = F.col(col)
    return vectors.where(f.isNotNull() & (F.size(f) == width) & F.forall(f, lambda x: x.isNotNull()))


def fit_kmeans(vectors: DataFrame, k: int = 10, max_iter: int = 20, seed: int = 0, col: str = "features") -> KMeansModel:
    """Euclidean k-means on the unscaled vectors (the id is not a feature)."""
    data = vectors.select(array_to_vector(F.col(col).cast("array<double>")).alias("vec"))
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec", predictionCol="cluster").fit(data)


def centres_table(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """``cluster INT, centre ARRAY<DOUBLE>``: the model's k centres (k rows)."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, centre array<double>")


def assign_clusters(model: KMeansModel, vectors: DataFrame, key: str = "movie_id", col: str = "features") -> DataFrame:
    """``key, cluster, centre`` for every vector, by the model's nearest centre.

    The centre table has k rows, so it is broadcast.
    """
    spark = vectors.sparkSession
    scored = model.transform(vectors.select(key, array_to_vector(F.col(col).cast("array<double>")).alias("vec")))
    return scored.select(key, F.col("cluster").cast("int")).join(F.broadcast(centres_table(spark, model)), "cluster").select(
        key, "cluster", "centre"
    )


def nearest_of(vectors: DataFrame, centres: list[list[float]], key: str = "movie_id", col: str = "features") -> DataFrame:
    """``key, cluster, distance`` to the nearest of the given centres; ties to the smaller index.

    Centres are a short, fixed list, so they travel as literals inside the expression and each
    distance is computed JVM-side in one pass, with no join.
    """
    v = F.col(col).cast("array<double>")
    cands = []
    for i, c in enumerate(centres):
        lit_c = F.array(*[F.lit(float(x)) for x in c])
        cands.append(F.struct(squared_distance(v, lit_c).alias("d"), F.lit(i).alias("i")))
    best = F.least(*cands) if len(cands) > 1 else cands[0]
    return vectors.select(key, best.alias("b")).select(key, F.col("b.i").cast("int").alias("cluster"), F.sqrt("b.d").alias("distance"))


def first_centres(vectors: DataFrame, n: int = 10, key: str = "movie_id", col: str = "features") -> list[list[float]]:
    """The vectors of the n rows with the smallest keys, in key order (n is a small parameter)."""
    rows = vectors.orderBy(key).limit(n).select(F.col(col).cast("array<double>")).collect()
    return [list(r[0]) for r in rows]


def cluster_members(assigned: DataFrame, items: DataFrame, per_cluster: int = 5, key: str = "movie_id") -> DataFrame:
    """Up to ``per_cluster`` members of each cluster, lowest ids first, with their items.

    Vectors without an item row are left out before the cut, so they take no place."""
    w = Window.partitionBy("cluster").orderBy(key)
    known = assigned.select("cluster", key).join(items, key)
    firsts = known.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_cluster)
    return firsts.select("cluster", F.col("rank").cast("int"), key, "title", "genres")


def report_lines(members: DataFrame) -> DataFrame:
    """Text report of ``cluster_members`` rows: ``Cluster<i>`` and then one tab-indented
    ``id,title,genres`` line per member. ``cluster, rank, line`` with rank 0 for the header."""
    body = members.select(
        "cluster",
        "rank",
        F.concat(
            F.lit("\t"),
            F.col("movie_id").cast("string"),
            F.lit(","),
            F.coalesce("title", F.lit("")),
            F.lit(","),
            F.coalesce("genres", F.lit("")),
        ).alias("line"),
    )
    heads = members.select("cluster").distinct().select(
        "cluster", F.lit(0).alias("rank"), F.concat(F.lit("Cluster"), F.col("cluster").cast("string")).alias("line")
    )
    return heads.unionByName(body)
