"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors X, a row each, stay distributed. Starting from any direction v, the products Xv and
Xᵀu are taken in turn; each new direction is made orthogonal to all earlier ones, so that X becomes a
small bidiagonal matrix B with X V = U B. The singular value decomposition of B gives the
components and deviations of X. Covariances are never formed, which would square the spread of the
deviations and lose half the digits of the small ones.

One pass over the rows gives both products of a step, as Xᵀ(Xv) can be scaled afterwards. The columns of U,
as long as the table, are never stored: each is X p for a short vector p, which is kept instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.texts import table
from floorline.session import run_folder

#: Components given for each vector.
COMPONENTS = 16
#: Rows stored together as one matrix.
BLOCK_ROWS = 1024
#: What ``whiten`` adds to each vector.
RESULTS = {"n": "long", "deviation": "decimal(38,0)", "whitened": "array<double>", "explained": "array<double>", "identity_error": "double"}
#: Deviations below this share of the greatest are rounding errors.
NEGLIGIBLE = 1e-12


def usable(vector: Column) -> Column:
    """True for a vector that is there and holds numbers only."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def matrix(vectors: pa.Array) -> np.ndarray:
    """A matrix of whole numbers, a row for each vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(parts: DataFrame, function, length: int) -> np.ndarray:
    """The sum of ``function`` over all stored blocks: each task adds up its own, the driver one array a task."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            for block, rows in zip(batch["block"], batch["rows"].to_pylist(), strict=True):
                total += function(np.frombuffer(block.as_buffer(), np.float64).reshape(rows, -1))
        yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    return np.sum([np.frombuffer(r["total"]) for r in parts.mapInArrow(partial, "total binary").collect()], axis=0)


def fresh_direction(earlier: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A unit vector orthogonal to the columns of ``earlier``."""
    return orthogonal(rng.standard_normal(len(earlier)), earlier)[0]


def orthogonal(vector: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, float]:
    """``vector`` less its parts along the orthonormal columns of ``earlier``, as a unit vector and its length."""
    for _ in range(2):  # the second time removes what rounding left
        vector = vector - earlier @ (earlier.T @ vector)
    length = float(np.linalg.norm(vector))
    return vector / (length or 1.0), length


def bidiagonalise(blocks: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """``(B, V)`` with X V = U B, B upper bidiagonal, U and V orthonormal, for the stored rows X.

    It takes a step, one pass over the rows, for each dimension: fewer steps could miss one of
    several equal deviations. Where a direction leads nowhere new, the next is a fresh one.
    """
    rng = np.random.default_rng(1)
    v_all, p_all, back_all = (np.zeros((dimensions, 0)) for _ in range(3))  # V; P with U = X P; Xᵀ U
    bidiagonal = np.zeros((dimensions, dimensions))
    v, beta, largest = fresh_direction(v_all, rng), 0.0, 0.0
    for step in range(dimensions):
        v_all = np.column_stack([v_all, v])
        q = v - beta * p_all[:, -1] if step else v

        def products(x: np.ndarray, q: np.ndarray = q, p_all: np.ndarray = p_all) -> np.ndarray:
            u = x @ q
            return np.concatenate([[u @ u], (x @ p_all).T @ u, x.T @ u])

        squares, *rest = summed(blocks, products, 1 + step + dimensions)
        along, back = np.array(rest[:step]), np.array(rest[step:])
        alpha = float(np.sqrt(max(squares - along @ along, 0.0)))
        largest = max(largest, alpha, beta)
        if alpha > NEGLIGIBLE * largest:
            p, back = (q - p_all @ along) / alpha, (back - back_all @ along) / alpha
        else:  # X v lies in the span of the earlier columns of U
            alpha, p, back = 0.0, np.zeros(dimensions), np.zeros(dimensions)
        bidiagonal[step, step] = alpha
        p_all, back_all = np.column_stack([p_all, p]), np.column_stack([back_all, back])
        if step + 1 < dimensions:
            v, beta = orthogonal(back - alpha * v, v_all)
            if beta <= NEGLIGIBLE * largest:
                v, beta = fresh_direction(v_all, rng), 0.0
            bidiagonal[step, step + 1] = beta
    return bidiagonal, v_all


def store_blocks(distinct: DataFrame, sums: np.ndarray, n: int, path: str) -> DataFrame:
    """The centred vectors as matrices of ``BLOCK_ROWS`` rows, written at ``path`` and read again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (matrix(batch["x"]) * n - sums) / n  # exact until the division
            parts = [x[i : i + BLOCK_ROWS] for i in range(0, len(x), BLOCK_ROWS)]
            yield pa.record_batch([pa.array([p.tobytes() for p in parts], pa.binary()), pa.array([len(p) for p in parts], pa.int64())], ["block", "rows"])

    distinct.mapInArrow(pack, "block binary, rows long").write.parquet(path)
    return distinct.sparkSession.read.schema("block binary, rows long").parquet(path)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` with ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` in place of ``x``.

    ``x`` holds an array of whole numbers (scaled and rounded embeddings). The fit counts each distinct
    vector once; there are ``n`` of them. ``whitened`` is the centred vector's projection on up to
    ``components`` unit components by falling variance, each over its standard deviation; ``explained``
    the components' shares of the variance. Components without variance are left out, so vectors that
    are all equal have none. ``deviation`` is the sum over dimensions of (n x - sum of x)², exact.
    ``identity_error`` tells how far the covariance of ``whitened`` is from the identity.

    Rows whose ``x`` is NULL, empty, holds NULL or has another length than most are left out. An
    empty table gives no rows. Other columns are kept, but for those with the names of the results.
    """
    spark = vectors.sparkSession
    kept = [c for c in vectors.columns if c != "x" and c.lower() not in RESULTS]
    complete = vectors.where(F.coalesce(F.forall("x", lambda c: c.isNotNull()), F.lit(False)) & (F.size("x") > 0))
    lengths = complete.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not lengths:
        return complete.select(*kept, *(F.lit(None).cast(kind).alias(name) for name, kind in RESULTS.items()))
    dimensions = lengths["length"]
    rows = complete.where(F.size("x") == dimensions).select(*kept, "x")
    folder = run_folder(spark, "whitening")
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema("x array<long>").parquet(f"{folder}/distinct")

    def sum_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(dimensions, np.int64)
        for batch in batches:
            n, sums = n + len(batch), sums + matrix(batch["x"]).sum(axis=0)
        yield pa.record_batch([pa.array([n]), pa.array([sums.tolist()])], ["n", "sums"])

    totals = distinct.mapInArrow(sum_columns, "n long, sums array<long>").collect()
    n, sums = sum(t["n"] for t in totals), np.sum([t["sums"] for t in totals], axis=0)
    blocks = store_blocks(distinct, sums, n, f"{folder}/blocks")

    bidiagonal, v_all = bidiagonalise(blocks, dimensions)
    _, deviations, right = np.linalg.svd(bidiagonal)
    count = int(np.sum(deviations[:components] > max(deviations[0] * NEGLIGIBLE, 0.0)))
    scaled = v_all @ right[:count].T * (np.sqrt(n) / deviations[:count])
    explained = (deviations[:count] ** 2 / max(np.sum(deviations**2), 1e-300)).tolist()
    moments = summed(blocks, lambda x: np.concatenate([(x @ scaled).sum(axis=0), ((x @ scaled).T @ (x @ scaled)).ravel()]), count + count**2) / n
    covariance = moments[count:].reshape(count, count) - np.outer(moments[:count], moments[:count])
    error = float(np.abs(covariance - np.eye(count)).max(initial=0.0))

    def project(x: pa.Array) -> pa.Array:
        centred = matrix(x) * n - sums
        whitened = centred / n @ scaled
        wide = dimensions * float(np.abs(centred).max(initial=0)) ** 2 >= 2**63
        squares = (centred.astype(object) if wide else centred) ** 2
        lists = pa.ListArray.from_arrays(np.arange(0, whitened.size + 1, count, np.int32) if count else np.zeros(len(x) + 1, np.int32), whitened.ravel())
        return pa.StructArray.from_arrays([pa.array(squares.sum(axis=1).tolist(), pa.decimal128(38, 0)), lists], ["deviation", "whitened"])

    projected = rows.select(*kept, F.arrow_udf(project, "deviation decimal(38,0), whitened array<double>")("x").alias("_w"))
    return projected.select(
        *kept, F.lit(n).cast("long").alias("n"), "_w.deviation", "_w.whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """All usable ``embeddings`` in 64ths, whitened: a row for each vector and component."""
    vectors = table(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("e")).where(usable(F.col("e")))
    whitened = whiten(vectors.select("vec_id", F.transform("e", lambda c: F.floor(64 * c) + 1_000_000).alias("x")))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return whitened.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
        F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error",
    )
