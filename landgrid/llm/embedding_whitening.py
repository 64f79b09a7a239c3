"""Whitened embeddings from an exact covariance: integer scatter, its characteristic polynomial, roots and null spaces.

Entries become integers, ``floor(1024 * c)``, so that every sum over the vectors is exact
whatever their order and number. With ``n`` vectors, scatter matrix ``Q`` and sums ``S``, the
matrix ``M = n * Q - S * S'`` is n squared times the covariance, in integers. (A constant added
to all entries would change neither ``M`` nor anything below.)

* The characteristic polynomial of ``M`` is found modulo many primes, each by reduction to
  Hessenberg form, and put together by the Chinese remainder theorem.
* All its roots are real, so the sign changes of the shifted coefficients count the roots above
  any number exactly. Bisection isolates the greatest roots and narrows them to 64 binary places.
* Inverse iteration in long decimals finds the null space of ``M`` minus each root.

Only matrices of the vectors' dimension reach the driver; the vectors are read twice and never shuffled.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid import session
from landgrid.sources.tables import read_table

SCALE = 1024
COMPONENTS = 8

#: Integers are split into limbs of this many bits; products of CHUNK_ROWS limbs add up exactly in doubles.
LIMB_BITS = 20
CHUNK_ROWS = 4096
FLUSH_CHUNKS = 256

#: Roots of the characteristic polynomial are found to this many binary places.
ROOT_BITS = 64


def _integer_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer entries of all usable vectors of a batch, one pair for each length."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten()
    entries = values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    usable = (lengths > 0) & (np.bincount(owner, ~np.isfinite(entries), len(lengths)) == 0)
    for length in np.unique(lengths[usable]):
        rows = usable & (lengths == length)
        whole = np.floor(entries[rows[owner]].reshape(-1, length) * SCALE)
        yield np.flatnonzero(rows), np.clip(whole, -(2.0**63), 2.0**63 - 1024).astype(np.int64)


def _limbs(values: np.ndarray) -> list[np.ndarray]:
    """Doubles of at most LIMB_BITS bits that add up to ``values`` when the i-th is shifted by i limbs."""
    parts = []
    while True:
        high = values >> LIMB_BITS
        if np.isin(high, (0, -1)).all():
            return parts + [values.astype(float)]
        parts.append((values & ((1 << LIMB_BITS) - 1)).astype(float))
        values = high


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of entries, with a leading 1 in each vector, by vector length and power of the limb."""
    def flush():
        for (length, power), matrix in sums.items():
            upper = np.triu_indices(len(matrix))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(upper[0]), length, np.int32)), pa.array(upper[0].astype(np.int32)), pa.array(upper[1].astype(np.int32)),
                 pa.array(np.full(len(upper[0]), power, np.int32)), pa.array(matrix[upper])], ["length", "i", "j", "power", "value"])

    sums, chunks = {}, 0
    for batch in batches:
        for _, vectors in _integer_vectors(batch.column(0)):
            for at in range(0, len(vectors), CHUNK_ROWS):
                part = vectors[at: at + CHUNK_ROWS]
                limbs = _limbs(np.column_stack((np.ones(len(part), np.int64), part)))
                for a, left in enumerate(limbs):
                    for b, right in enumerate(limbs):
                        key = vectors.shape[1], a + b
                        sums[key] = sums.get(key, 0) + (left.T @ right).astype(np.int64)
                chunks += 1
                if chunks == FLUSH_CHUNKS:
                    yield from flush()
                    sums, chunks = {}, 0
    yield from flush()


def scatter_matrix(vectors: DataFrame) -> list[list[int]] | None:
    """Exact sums of products of a column of vectors, entry 0 being a constant 1; of the most frequent length, None without vectors."""
    found = (
        vectors.mapInArrow(_scatter, "length int, i int, j int, power int, value long")
        .groupBy("length", "i", "j", "power").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    )
    if not found:
        return None
    counts = {r.length: int(r.value) for r in found if r.i == r.j == r.power == 0}
    length = max(counts, key=lambda k: (counts[k], k))
    matrix = [[0] * (length + 1) for _ in range(length + 1)]
    for r in found:
        if r.length == length:
            matrix[r.i][r.j] += int(r.value) << (LIMB_BITS * r.power)
            matrix[r.j][r.i] = matrix[r.i][r.j]
    return matrix


def primes_below_two_to_31(count: int) -> list[int]:
    """The greatest primes whose products fit into 63 bits."""
    def is_prime(n: int) -> bool:  # these three bases decide every n below 4,759,123,141
        d, s = n - 1, 0
        while d % 2 == 0:
            d, s = d // 2, s + 1
        return all(pow(a, d, n) == 1 or any(pow(a, d << r, n) == n - 1 for r in range(s)) for a in (2, 7, 61))

    found, n = [], 2**31 - 1
    while len(found) < count:
        found += [n] if is_prime(n) else []
        n -= 2
    return found


def polynomial_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials, constant first, of one d x d matrix for each prime, by Hessenberg reduction."""
    h, p = matrix.copy(), primes[:, None]
    many, d = np.arange(len(primes)), matrix.shape[1]
    for k in range(d - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        h[many, k + 1], h[many, pivot] = h[many, pivot], h[many, k + 1]
        h[many, :, k + 1], h[many, :, pivot] = h[many, :, pivot], h[many, :, k + 1]
        inverse = np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(h[:, k + 1, k], primes)])
        factor = h[:, k + 2:, k] * inverse[:, None] % p
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1, None] % p[:, :, None]) % p[:, :, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p[:, :, None]).sum(axis=2)) % p
    leading = np.zeros((d + 1, len(primes), d + 1), np.int64)  # polynomials of the leading submatrices
    leading[0, :, 0] = 1
    for k in range(d):
        step = np.roll(leading[k], 1, axis=1) - h[:, k, k, None] * leading[k] % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            step -= (below * h[:, i, k] % primes)[:, None] * leading[i] % p
        leading[k + 1] = step % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients, constant first, of a symmetric matrix without negative eigenvalues.

    The coefficients are sums of products of eigenvalues, so none exceeds
    ``(1 + trace / d) ** d``; enough primes for twice that give them exactly.
    """
    d = len(matrix)
    bits = d * math.log2(1 + sum(matrix[i][i] for i in range(d)) / d) + 2
    primes = primes_below_two_to_31(int(bits / 30.9) + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = batch.column(0).to_numpy()
            reduced = np.array([[[value % q for value in row] for row in matrix] for q in mine.tolist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(polynomial_residues(reduced, mine)), pa.list_(pa.int64()))], ["prime", "residues"])

    table = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    total, result = 1, [0] * (d + 1)
    for prime, found in table.mapInArrow(residues, "prime long, residues array<long>").collect():
        inverse = pow(total, -1, prime)
        result = [r + total * ((int(f) - r) * inverse % prime) for r, f in zip(result, found)]
        total *= prime
    return [r - total if 2 * r > total else r for r in result]


def greatest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` greatest roots, repeated ones included, in units of ``2 ** -ROOT_BITS``.

    All roots must be real and none negative. A value is the root rounded up.
    """
    d = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * (d - k)) for k, c in enumerate(polynomial)]

    def above(a: int) -> int:
        shifted = list(scaled)
        for i in range(d):
            for k in range(d - 1, i - 1, -1):
                shifted[k] += a * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def value(a: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * a + c
        return total

    roots, top = [], (1 - polynomial[d - 1]) << ROOT_BITS  # the trace bounds every root
    for j in range(1, count + 1):
        # More than or exactly j - 1 roots lie above low and high.
        low, high, over_low, over_high = -1, top, d, 0
        while high - low > 1 and (over_low, over_high) != (j, j - 1):
            middle = (low + high) // 2
            over = above(middle)
            low, high, over_low, over_high = (middle, high, over, over_high) if over >= j else (low, middle, over_low, over)
        while high - low > 1:  # one simple root is left, and the sign tells on which side of it a number lies
            middle = (low + high) // 2
            low, high = (low, middle) if value(middle) * (-1) ** (j - 1) >= 0 else (middle, high)
        roots.append(high)
    return roots


def null_vectors(matrix: list[list[int]], root: int, count: int) -> list[np.ndarray]:
    """``count`` orthonormal vectors that ``matrix`` minus ``root`` (in root units) all but maps to zero."""
    d, size = len(matrix), max(abs(v) for row in matrix for v in row)
    with decimal.localcontext() as context:
        context.prec = 2 * len(str(size)) + 50
        context.Emin, context.Emax = decimal.MIN_EMIN, decimal.MAX_EMAX
        number = decimal.Decimal
        work = np.array([[number(v) for v in row] for row in matrix], object)
        work[np.arange(d), np.arange(d)] -= number(root) / number(1 << ROOT_BITS)
        least = number(10) ** (len(str(size)) - context.prec)  # stands for a pivot of zero
        order = np.arange(d)
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(work[k:, k])))
            work[[k, pivot]], order[[k, pivot]] = work[[pivot, k]], order[[pivot, k]]
            if abs(work[k, k]) < least:
                work[k, k] = least
            work[k + 1:, k] /= work[k, k]
            work[k + 1:, k + 1:] -= np.outer(work[k + 1:, k], work[k, k + 1:])
        found = []
        for start in range(count):
            vector = np.array([number((i * (start + 7) * 7919) % 10007 + 1) for i in range(d)], object)
            for _ in range(3):
                vector = vector[order]
                for k in range(d):
                    vector[k] -= work[k, :k] @ vector[:k] if k else 0
                for k in range(d - 1, -1, -1):
                    vector[k] = (vector[k] - (work[k, k + 1:] @ vector[k + 1:] if k < d - 1 else 0)) / work[k, k]
                for _ in range(2):
                    vector = vector / (vector @ vector).sqrt()
                    for other in found:
                        vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return [v.astype(float) for v in found]


@dataclass
class Whitening:
    """What turns integer vectors into whitened ones: their count and sums, components in columns, and each one's scale and share."""

    n: int
    sums: list[int]
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from a column of vectors; None if it has no usable vector."""
    scatter = scatter_matrix(vectors)
    if scatter is None:
        return None
    n, sums = scatter[0][0], scatter[0][1:]
    matrix = [[n * q - a * b for q, b in zip(row[1:], sums)] for row, a in zip(scatter[1:], sums)]
    trace, count = sum(row[i] for i, row in enumerate(matrix)), min(count, len(sums))
    roots = greatest_roots(characteristic_polynomial(vectors.sparkSession, matrix), count) if trace else [0] * count
    components = []
    for root in sorted(set(roots), reverse=True):
        components += null_vectors(matrix, root, roots.count(root))
    components = np.column_stack(components)
    eigenvalues = np.array([root / ((n * n) << ROOT_BITS) for root in roots])
    explained = np.array([root / (trace << ROOT_BITS) if trace else 0.0 for root in roots])
    deviations = np.sqrt(eigenvalues)
    filled = deviations > 0
    applied = components[:, filled] / deviations[filled]
    covariance = np.array([[value / (n * n) for value in row] for row in matrix])
    error = float(np.abs(applied.T @ covariance @ applied - np.eye(filled.sum())).max()) if filled.any() else None
    return Whitening(n, sums, components, deviations, explained, error)


def _squared_distances(vectors: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum of ``(n * x - S) ** 2`` of each vector, exactly; null beyond the range of a long."""
    most = n * max(abs(int(vectors.min())), abs(int(vectors.max()))) + max(map(abs, sums))
    if most**2 * len(sums) < 2**63:
        return pa.array(((vectors * n - np.array(sums, np.int64)) ** 2).sum(axis=1))
    exact = ((vectors.astype(object) * n - np.array(sums, object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every row of ``embeddings`` (``vec_id``, ``embedding``), one row for each component.

    The result has ``vec_id``, ``component`` (from 1, by falling variance), ``n``, ``deviation`` (sum of
    ``(n * x - S) ** 2`` over the entries), ``whitened`` (the centred vector along the component, in
    standard deviations), ``explained`` (the component's share of all variance) and ``identity_error`` (the
    largest entry of the covariance of the whitened coordinates minus the identity; it follows from the
    exact covariance, the map being linear).

    Rows are left out if their vector is null, empty, holds a null, NaN or infinite entry, or is not as
    long as most. Repeated rows count and come back repeatedly. Along a component without variance
    ``whitened`` is null; entries beyond the range of a long take its ends. No usable vectors give no rows.
    """
    spark = embeddings.sparkSession
    session.ship_package(spark)
    rows = embeddings.select("vec_id", "embedding")
    model = fit_whitening(rows.select("embedding"), count)
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, mean = len(model.deviations), np.array([s / model.n for s in model.sums])
        scale = np.where(model.deviations > 0, model.deviations, np.nan)
        for batch in batches:
            for places, vectors in _integer_vectors(batch.column(1)):
                if vectors.shape[1] != len(mean):
                    continue
                whitened = ((vectors - mean) @ model.components / scale).ravel()
                again, size = np.repeat(np.arange(len(places)), k), len(places)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(places, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * k, model.n)), _squared_distances(vectors, model.n, model.sums).take(pa.array(again)),
                    pa.array(whitened, mask=np.isnan(whitened)), pa.array(np.tile(model.explained, size)),
                    pa.array([model.identity_error] * (size * k), pa.float64())],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, schema)


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all stored embeddings."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
