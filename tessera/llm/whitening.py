"""Whiten embeddings with the exact spectrum of their integer covariance.

Vectors are rounded to whole numbers, so the scatter matrix of the different ones is exact. Its characteristic
polynomial comes from Hessenberg reductions modulo many primes, joined by Chinese remainders. Since all its
roots are real, counting sign changes isolates the largest ones exactly. Each root's component then follows
by inverse iteration in 256-bit arithmetic. Spark reads the vectors and deals out the primes and the components; only
matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps per unit to which entries are rounded down, and what is added to keep them positive.
STEPS, OFFSET = 64, 1_000_000
#: Binary places of the fixed-point numbers that components are computed with.
PLACES = 256
#: Primes that one task reduces together.
TOGETHER = 8


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``_whole``, the entries as whole numbers; rows without a usable vector are dropped.

    A usable vector has no null, infinite or NaN entry and the length that most vectors have.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    good = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)
    lengths = rows.where(good).groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return rows.where(good & (F.size(vector) == (usual.length if usual else 0))).withColumn("_whole", whole)


def scatter(x: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors in column ``_whole``, their sums less the offset, and n times the sum of z z' less the product of sums, all exact."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                z = np.stack(batch["_whole"].to_numpy()) - OFFSET
                z = np.column_stack([np.ones(len(z), np.int64), z])
                # Sums of whole numbers below 2^53 are exact in floating point, which multiplies much faster.
                small = float(np.abs(z).max()) ** 2 * len(z) < 2.0**53
                total = total + ((z.T.astype(float) @ z.astype(float)).astype(np.int64) if small else z.T.astype(object) @ z.astype(object)).astype(object)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": [str(v) for v in total[i, j]]})

    sums = x.select("_whole").mapInPandas(partial, "i int, j int, v string")
    sums = {(r.i, r.j): int(r.v) for r in sums.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()}
    if not sums:
        return 0, [], []
    size = max(i for i, _ in sums)
    n, means = sums[0, 0], [sums[0, i] for i in range(1, size + 1)]
    cell = lambda i, j: n * sums[min(i, j), max(i, j)] - means[i - 1] * means[j - 1]
    return n, means, [[cell(i, j) for j in range(1, size + 1)] for i in range(1, size + 1)]


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top`` (at most 2^31)."""
    small = [p for p in range(2, math.isqrt(top) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found: list[int] = []
    while len(found) < count:
        low = max(2, top - 32 * (count - len(found)) - 1000)
        open_ = np.ones(top - low, bool)
        for p in small:
            open_[-low % p :: p] = False
        found += (low + np.flatnonzero(open_)[::-1]).tolist()
        top = low
    return found[:count]


def polynomials(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials, lowest power first, of one matrix for each of the ``primes``, all below 2^31."""
    a, d = matrices.copy(), matrices.shape[1]
    p1, p2 = primes[:, None], primes[:, None, None]
    for k in range(d - 2):
        for s in np.flatnonzero(a[:, k + 1, k] == 0):
            if len(other := np.flatnonzero(a[s, k + 2 :, k])):
                o = k + 2 + other[0]
                a[s, [k + 1, o]] = a[s, [o, k + 1]]
                a[s][:, [k + 1, o]] = a[s][:, [o, k + 1]]
        inverse = np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(a[:, k + 1, k], primes)])
        u = a[:, k + 2 :, k] * inverse[:, None] % p1
        a[:, k + 2 :] = (a[:, k + 2 :] - u[:, :, None] * a[:, k + 1, None, :] % p2) % p2
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * u[:, None, :] % p2).sum(2)) % p1
    done = np.zeros((len(primes), d + 1, d + 1), np.int64)
    done[:, 0, 0] = 1
    for m in range(1, d + 1):
        # Entries of the column above the diagonal, each times the product of the subdiagonal between.
        factors, product = np.zeros((len(primes), m), np.int64), np.ones(len(primes), np.int64)
        for i in range(m - 1, -1, -1):
            factors[:, i] = a[:, i, m - 1] * product % primes
            if i:
                product = product * a[:, i, i - 1] % primes
        done[:, m, 1:] = done[:, m - 1, :-1]
        done[:, m] = (done[:, m] - (factors[:, :, None] * done[:, :m] % p2).sum(1)) % p1
    return done[:, d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients, lowest power first, for a positive semidefinite matrix of whole numbers."""
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # The coefficients' sizes are the elementary symmetric sums of the roots: largest when all roots are equal.
    bits = max(math.log2(math.comb(d, k)) + k * math.log2(max(1.0, trace / d)) for k in range(d + 1)) + 4
    primes = primes_below(1 << 31, math.ceil(bits / 30.99))
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch["p"].to_numpy(np.int64)[at : at + TOGETHER]
                rest = np.array([[[v % p for v in row] for row in shared.value] for p in part.tolist()], np.int64)
                yield pd.DataFrame({"p": part, "rest": list(polynomials(rest, part))})

    tasks = -(-len(primes) // TOGETHER)
    dealt = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks)
    rests = dealt.mapInPandas(reduce, "p bigint, rest array<bigint>").collect()
    whole = math.prod(primes)
    shares = [(whole // r.p) * pow(whole // r.p, -1, r.p) for r in rests]
    sizes = [sum(s * (r.rest[k] if (d - k) % 2 == 0 else -r.rest[k] % r.p) for s, r in zip(shares, rests)) % whole for k in range(d + 1)]
    return [size if (d - k) % 2 == 0 else -size for k, size in enumerate(sizes)]


def largest_roots(coefficients: list[int], count: int, places: int) -> list[int]:
    """The ``count`` largest roots, repeated as often as they occur, times 2^``places`` and rounded up.

    All roots must be real and not negative. The number of roots above a point is then the number of sign changes in the
    polynomial shifted there. An interval with one root is halved by the polynomial's sign alone.
    """
    d = len(coefficients) - 1
    scaled = [c << places * (d - k) for k, c in enumerate(coefficients)]

    def above(t: int) -> int:
        shifted = scaled[:]
        for i in range(d):
            for j in range(d - 1, i - 1, -1):
                shifted[j] += t * shifted[j + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def sign(t: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * t + c
        return (value > 0) - (value < 0)

    top = -scaled[d - 1]
    known = {0: above(0), top: 0}
    roots = []
    for k in range(min(count, known[0])):
        low = max(t for t, n in known.items() if n > k)
        high = min(t for t, n in known.items() if n <= k)
        while high - low > 1:
            middle = (low + high) // 2
            if known.get(low) == k + 1 and known.get(high) == k:
                found = sign(middle)
                more = found == (-1) ** (k + 1)
            else:
                known[middle] = above(middle)
                more = known[middle] > k
            if more:
                low = middle
                known[low] = known.get(low, k + 1)
            else:
                high = middle
                known[high] = known.get(high, k)
        roots.append(high)
    return roots


def component(matrix: list[list[int]], root: int, places: int, start: int) -> list[int]:
    """A vector of the null space of ``matrix`` less ``root`` / 2^``places``, in fixed point, its largest entry one."""
    d, one = len(matrix), 1 << PLACES
    scale = max(1, sum(matrix[i][i] for i in range(d)) << places)
    a = np.array([[(((v << places) - (root if i == j else 0)) << PLACES) // scale for j, v in enumerate(row)] for i, row in enumerate(matrix)], object)
    order, steps = np.arange(d), np.zeros((d, d), object)
    for k in range(d):
        best = k + int(np.argmax(np.abs(a[k:, k])))
        for array in (a, steps, order):
            array[[k, best]] = array[[best, k]]
        a[k, k] = a[k, k] or 1
        steps[k + 1 :, k] = (a[k + 1 :, k] << PLACES) // a[k, k]
        a[k + 1 :, k:] -= (steps[k + 1 :, k, None] * a[k, k:]) >> PLACES
    vector = np.array([int(v) << (PLACES - 32) for v in np.random.default_rng(start).integers(1 << 30, 1 << 32, d)], object)
    for _ in range(4):
        vector = vector[order]
        for k in range(d):
            vector[k + 1 :] -= (steps[k + 1 :, k] * vector[k]) >> PLACES
        for k in range(d - 1, -1, -1):
            vector[k] = (vector[k] << PLACES) // a[k, k]
            vector[:k] -= (a[:k, k] * vector[k]) >> PLACES
        vector = (vector << PLACES) // (np.abs(vector).max() or one)
    return vector.tolist()


def components(spark: SparkSession, matrix: list[list[int]], roots: list[int], places: int) -> np.ndarray:
    """Orthogonal unit components, one column for each of the ``roots``; equal roots share their null space."""
    shared = spark.sparkContext.broadcast(matrix)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[str(v) for v in component(shared.value, int(root), places, k)] for k, root in zip(batch["k"].tolist(), batch["root"])]
            yield pd.DataFrame({"k": batch["k"], "vector": found})

    tasks = spark.createDataFrame([(k, str(r)) for k, r in enumerate(roots)], "k int, root string").repartition(max(1, len(roots)), "k")
    found = {r.k: np.array([int(v) for v in r.vector], object) for r in tasks.mapInPandas(solve, "k int, vector array<string>").collect()}
    units: list[np.ndarray] = []
    for k in range(len(roots)):
        vector = found[k]
        for unit in units:
            vector = vector - ((unit * ((unit * vector).sum() >> PLACES)) >> PLACES)
        units.append((vector << PLACES) // math.isqrt(int((vector * vector).sum())))
    return np.array([[float(Fraction(int(v), 1 << PLACES)) for v in unit] for unit in units]).T


def whiten(rows: DataFrame, vector: str = "embedding", count: int = 16) -> DataFrame:
    """``rows`` with usable vectors and a struct ``white``: ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries become whole numbers, 64 steps to one. The covariance is taken over the different vectors, ``n`` of them.
    ``deviation`` is the exact sum of (n x - sum)^2. ``whitened`` has up to ``count`` values of variance one, by falling
    variance of their components, ``explained`` each component's share of all variance; components without variance are left out.
    ``identity_error`` is the largest difference between the whitened covariance and the identity. Ids play no part, and
    repeated rows stay. Without two different vectors the arrays are empty; an empty table stays empty.
    """
    spark = rows.sparkSession
    usable = whole_vectors(rows.drop("white"), vector)
    n, sums, matrix = scatter(usable.select("_whole").distinct())
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    roots, places = [], max(0, 100 - trace.bit_length())
    if trace:
        roots = largest_roots(characteristic_polynomial(spark, matrix), count, places)
    d = len(matrix)
    units = components(spark, matrix, roots, places) if roots else np.zeros((d, 0))
    values = [Fraction(r, 1 << places) for r in roots]
    variances = np.array([float(v / n**2) for v in values])
    covariance = np.array([[float(Fraction(v, n**2)) for v in row] for row in matrix]).reshape(d, d)
    turn = units / np.sqrt(variances)
    error = float(np.abs(turn.T @ covariance @ turn - np.eye(len(roots))).max()) if roots else 0.0
    means = np.array([float(Fraction(s, n)) for s in sums])
    shared = spark.sparkContext.broadcast((turn, means, np.array(sums, object)))

    @F.pandas_udf("square decimal(38,0), along decimal(38,0), whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        turn, means, sums = shared.value
        if not len(x):
            return pd.DataFrame({"square": [], "along": [], "whitened": []})
        z = np.stack(x.to_numpy()) - OFFSET
        return pd.DataFrame({"square": (z * z).sum(1), "along": z @ sums, "whitened": list((z - means) @ turn)})

    number = lambda v: F.lit(str(v)).cast("decimal(38,0)")
    deviation = number(n * n) * F.col("_p.square") - number(2 * n) * F.col("_p.along") + number(sum(s * s for s in sums))
    explained = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    white = F.struct(
        F.lit(n).cast("bigint").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"), F.col("_p.whitened").alias("whitened"),
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
    return usable.withColumn("_p", project("_whole")).withColumn("white", white).drop("_p", "_whole")
