"""Principal components of embeddings from exact arithmetic, and whitened coordinates.

Vectors become whole numbers, so their scatter matrix is exact. Its
characteristic polynomial is found modulo many primes, by reduction to
Hessenberg form, one prime a task, and put together by the Chinese remainder
theorem. All roots are real, so the sign changes of the shifted polynomial count
the roots beyond a point exactly; halving intervals pins each root down. Inverse
iteration with many digits gives the component that belongs to it.

What the driver handles depends on the number of dimensions alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table, stored

#: Entries are rounded down to multiples of 1 / SCALE.
SCALE = 256
#: Binary places to which eigenvalues are found, and decimal digits that the iteration works with.
_PLACES, _DIGITS = 96, 80
#: Sums are kept in parts of this many bits, so that adding up billions of them stays exact in 64 bits.
_LIMB = 30
_PRIMES_BELOW = 2**31


class Components(NamedTuple):
    """Directions (one a row) with their eigenvalues, and what they were fitted on."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(table: DataFrame, vector_col: str) -> DataFrame:
    """``table`` with ``x``: the entries times 256, rounded down, as bytes of 64-bit numbers; unusable vectors go.

    A vector is unusable if it is null or empty, holds null or non-finite
    entries or ones of 2^53 or more, or hasn't the commonest length.
    """
    entries = F.col(f"`{vector_col}`").cast("array<double>")
    found = table.select(F.struct(*(F.col(f"`{c}`") for c in table.columns if c != vector_col)).alias("carried"), entries.alias("v")).where("size(v) > 0")
    length = found.agg(F.mode(F.size("v"), deterministic=True)).first()[0] or 0

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch["v"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1)
            good = np.isfinite(v).all(1) & (np.abs(v) < 2.0**53).all(1)
            x = np.floor(v[good] * SCALE).astype(np.int64)
            yield pa.record_batch([batch["carried"].filter(pa.array(good)), pa.array([row.tobytes() for row in x], pa.binary())], names=["carried", "x"])

    return found.where(F.size("v") == length).mapInArrow(convert, f"carried {found.schema['carried'].dataType.simpleString()}, x binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def scatter(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number, sums and sums of products of the distinct ``x``, exactly."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), 4096):
                x = _matrix(batch["x"].slice(start, 4096))
                x = np.column_stack((np.ones(len(x), np.int64), x))
                # Parts of 20 bits: doubles add up 4,096 products of two exactly.
                parts = [((x >> np.int64(20 * k)) & 0xFFFFF if k < 3 else x >> np.int64(60)).astype(np.float64) for k in range(4)]
                used = [k for k in range(4) if parts[k].any()]
                total = np.zeros((x.shape[1],) * 2, object) if total is None else total
                for i in used:
                    for j in used:
                        total = total + ((parts[i].T @ parts[j]).astype(np.int64).astype(object) << (20 * (i + j)))
        if total is not None:
            flat = total.ravel()
            limbs = [pa.array([(int(v) >> (_LIMB * k)) & (2**_LIMB - 1) if k < 5 else int(v) >> (_LIMB * k) for v in flat], pa.int64()) for k in range(6)]
            yield pa.record_batch([pa.array(range(len(flat)), pa.int64()), *limbs], names=["place", *(f"part{k}" for k in range(6))])

    parts = [f"part{k}" for k in range(6)]
    products = vectors.select("x").distinct().mapInArrow(multiply, "place bigint, " + ", ".join(f"{p} bigint" for p in parts))
    rows = products.groupBy("place").agg(*(F.sum(p).alias(p) for p in parts)).collect()
    if not rows:
        return 0, [], []
    width = math.isqrt(len(rows))
    flat = [0] * len(rows)
    for row in rows:
        flat[row.place] = sum(row[p] << (_LIMB * k) for k, p in enumerate(parts))
    full = [flat[i * width : (i + 1) * width] for i in range(width)]
    return full[0][0], full[0][1:], [row[1:] for row in full[1:]]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p`` < 2^31, lowest power first."""
    h, d = matrix % p, len(matrix)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        i = m + below[0]
        h[[i, m]] = h[[m, i]]
        h[:, [i, m]] = h[:, [m, i]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % p) % p
        # A product stays under 2^62, so each is reduced before they are added.
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(1)) % p
    polynomials = np.zeros((d + 1, d + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(1, d + 1):
        own = np.roll(polynomials[k - 1], 1)
        own = (own - polynomials[k - 1] * h[k - 1, k - 1] % p) % p
        chain = 1
        for i in range(k - 1, 0, -1):
            chain = chain * int(h[i, i - 1]) % p
            own = (own - polynomials[i - 1] * (int(h[i - 1, k - 1]) * chain % p)) % p
        polynomials[k] = own
    return polynomials[d]


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3 * 10^9."""
    d, s = n - 1, 0
    while d % 2 == 0:
        d, s = d // 2, s + 1
    for base in (2, 3, 5, 7):
        x = pow(base, d, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(s - 1)):
            return False
    return True


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), lowest power first, for a matrix without negative eigenvalues."""
    d = len(matrix)
    # No coefficient is larger than the product of (1 + eigenvalue), and that is largest if all are equal.
    most = (sum(matrix[i][i] for i in range(d)) // d + 2) ** d
    primes, product, n = [], 1, _PRIMES_BELOW - 1
    while product <= 2 * most:
        if _is_prime(n):
            primes.append(n)
            product *= n
        n -= 2

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["p"].to_pylist():
                residues = np.array([[v % p for v in row] for row in matrix], np.int64)
                yield pa.record_batch([pa.array([p]), pa.array([polynomial_modulo(residues, p).tolist()])], names=["p", "coefficients"])

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks).mapInArrow(reduce, "p bigint, coefficients array<bigint>").collect()
    out = [0] * (d + 1)
    for row in rows:
        rest = product // row.p
        weight = rest * pow(rest, -1, row.p)
        out = [(a + b * weight) % product for a, b in zip(out, row.coefficients)]
    return [a - product if a > product // 2 else a for a in out]


def _roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots are larger than ``point``, repeated ones counted as often; all roots must be real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], number: int, places: int = _PLACES) -> list[int]:
    """The largest positive roots times 2^``places``, rounded up, repeated ones as often as they occur."""
    d = len(polynomial) - 1
    fine = [c << (places * (d - i)) for i, c in enumerate(polynomial)]
    number = min(number, _roots_beyond(fine, 0))
    # The roots add up to the second coefficient's opposite, and none is negative.
    top, out = -fine[d - 1], []
    for k in range(number):
        low, high = 0, top
        while high - low > 1:
            middle = (low + high) // 2
            if _roots_beyond(fine, middle) > k:
                low = middle
            else:
                high = middle
        out.append(high)
        top = high
    return out


def _direction(matrix: np.ndarray, root: Decimal, earlier: list[np.ndarray], seed: int) -> np.ndarray:
    """The unit vector that ``matrix`` stretches by ``root``, at right angles to the ``earlier`` ones."""
    d = len(matrix)
    a = matrix - np.diag([root] * d)
    tiny = max(abs(root), Decimal(1)).scaleb(-_DIGITS + 10)
    order, rhs = np.arange(d), np.array([Decimal(int(v)) for v in np.random.default_rng(seed).integers(1, 1000, d)], object)
    for k in range(d):
        i = k + int(np.argmax(np.abs(a[k:, k])))
        a[[i, k]], order[[i, k]] = a[[k, i]], order[[k, i]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k] = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k + 1 :] = a[k + 1 :, k + 1 :] - np.outer(a[k + 1 :, k], a[k, k + 1 :])
    for _ in range(4):
        v = rhs[order]
        for k in range(1, d):
            v[k] -= a[k, :k] @ v[:k]
        for k in range(d - 1, -1, -1):
            v[k] = (v[k] - a[k, k + 1 :] @ v[k + 1 :]) / a[k, k] if k < d - 1 else v[k] / a[k, k]
        v = v / max(abs(v))
        for other in earlier:
            v = v - other * (other @ v)
        rhs = v / (v @ v).sqrt()
    return rhs


def fit_components(vectors: DataFrame, most: int = 4) -> Components:
    """The ``most`` components of largest variance of the distinct ``x``; those without variance don't count."""
    n, sums, products = scatter(vectors)
    d = len(sums)
    # n * n times the covariance, in whole numbers.
    matrix = [[n * products[i][j] - sums[i] * sums[j] for j in range(d)] for i in range(d)]
    if not any(matrix[i][i] for i in range(d)):
        return Components(n, sums, np.zeros((0, d)), np.zeros(0), np.zeros(0), 0.0)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), most)
    with localcontext() as context:
        context.prec = _DIGITS
        exact = np.array([[Decimal(v) for v in row] for row in matrix], object)
        values = [Decimal(r) / 2**_PLACES for r in roots]
        directions: list[np.ndarray] = []
        for k, value in enumerate(values):
            directions.append(_direction(exact, value, directions, k))
        rounded = np.array(directions, np.float64)
        again = np.array([[Decimal(float(v)) for v in row] for row in rounded], object)
        scales = [v.sqrt() for v in values]
        whitened = (again @ exact @ again.T) / np.outer(scales, scales)
        error = max(abs(whitened[i, j] - (i == j)) for i in range(len(values)) for j in range(len(values)))
        trace = sum(matrix[i][i] for i in range(d))
        return Components(n, sums, rounded, np.array([float(v / n / n) for v in values]), np.array([float(v / trace) for v in values]), float(error))


def whiten(table: DataFrame, components: int = 4, vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every usable vector: one row for each row of ``table`` and component.

    Columns are those of ``table`` but the vector, then ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors the components were fitted on),
    ``deviation`` (squared distance from the mean times n * n, exact),
    ``whitened`` (variance 1 over the distinct vectors), ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    whitened covariance is from the identity). Copies of a vector are fitted on
    once; each row still gets its results. See :func:`whole_vectors` for unusable
    vectors, which have no rows. Components without variance have none either,
    so a table of equal vectors gives no rows. An input column with a result's
    name gives way to the result.
    """
    vectors = stored(whole_vectors(table, vector_col), "whole-vectors")
    model = fit_components(vectors, components)
    n, sums, number = model.n, model.sums, len(model.variances)
    small = n.bit_length() < 62

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / n for s in sums]) if n else np.zeros(0)
        for batch in batches:
            x = _matrix(batch["x"])
            # Whole numbers of any size; the sum is taken in 64 bits where nothing can overflow.
            most = max(int(np.abs(x).max(initial=0)) * n + max(map(abs, sums)), 1)
            kind = np.int64 if small and most * most * x.shape[1] < 2**63 else object
            apart = x.astype(kind) * n - np.array(sums, kind)
            deviation = [Decimal(int(v)) for v in (apart * apart).sum(1)]
            values = (x - mean) @ model.directions.T / np.sqrt(model.variances)
            rows = np.repeat(np.arange(len(batch)), number)
            columns = [
                batch["carried"].take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(batch))),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(rows)),
                pa.array(values.ravel()),
                pa.array(np.tile(model.explained, len(batch))),
            ]
            yield pa.record_batch(columns, names=["carried", "component", "deviation", "whitened", "explained"])

    kind = vectors.schema["carried"].dataType.simpleString()
    found = vectors.mapInArrow(project, f"carried {kind}, component int, deviation decimal(38,0), whitened double, explained double") if number else None
    if found is None:
        found = vectors.limit(0).selectExpr("carried", "1 as component", "cast(0 as decimal(38,0)) as deviation", "0D as whitened", "0D as explained")
    results = {"component": "component", "n": F.lit(n).cast("bigint"), "deviation": "deviation", "whitened": "whitened", "explained": "explained", "identity_error": F.lit(model.identity_error)}
    kept = [F.col("carried").getField(c).alias(c) for c in table.columns if c != vector_col and c not in results]
    return found.select(*kept, *((F.col(v) if isinstance(v, str) else v).alias(c) for c, v in results.items()))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of the embeddings; deviations past 64 bits are null."""
    found = whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
