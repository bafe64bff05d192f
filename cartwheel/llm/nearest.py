"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Every vector is scaled to length 1, rotated by a random orthogonal matrix and
reduced to the signs of its components. With the code's own inner product with
its vector as a correction, the signs give an unbiased estimate of the cosine
with any query and a bound on its error. Only vectors whose bound reaches the
k-th best exact cosine found so far are compared exactly.

Vectors are encoded where they are read, in chunks, and sent once to one of many
slots. The queries, far fewer, pass by every slot in blocks, so neither side has
to fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.vectors import as_matrix, is_finite, usual_length
from cartwheel.operators.lineage import checkpointed

CHUNK_ROWS = 4096
#: So many chunks share a slot on average.
SLOT_CHUNKS = 4
BLOCK_ROWS = 1024
#: Width of the error bound in standard deviations of the estimate.
BOUND = 3.5


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each code's inner product with its vector."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, fits: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of every query with every code, and the bound on the error per code."""
    size = queries.shape[1]
    signs = (2.0 * np.unpackbits(codes, axis=1, count=size) - 1).astype(np.float32)
    turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True) @ turn / np.sqrt(size)).astype(np.float32)
    return turned @ signs.T / fits.astype(np.float32), BOUND * np.sqrt(np.maximum(1 - fits**2, 0) / fits**2 / max(size - 1, 1)) + 1e-5


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_chunk(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, fits: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k nearest vectors of a chunk: query id, vector id, cosine. Vectors with the query's id are left out."""
    lengths, found = np.sqrt((vectors * vectors).sum(axis=1)), []
    for start in range(0, len(queries), 64):
        guess, error = estimate(queries[start : start + 64], codes, fits, turn)
        for query_id, query, near in zip(query_ids[start : start + 64].tolist(), queries[start : start + 64], guess, strict=True):
            length = np.sqrt((query * query).sum())
            exact = lambda rows: (vectors[rows] * query).sum(axis=1) / (lengths[rows] * length)
            near = np.where(ids == query_id, -np.inf, near)
            rows = np.argpartition(-near, k)[: k + 1] if len(near) > k + 1 else np.arange(len(near))
            first = np.sort(exact(rows[np.isfinite(near[rows])]))
            limit = first[-k] if len(first) >= k else -np.inf
            rows = np.flatnonzero((near + error >= limit) & np.isfinite(near))
            scores = exact(rows)
            best = _best(scores, ids[rows], k)
            found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """The k vectors with the largest cosine for each query; both tables hold vec_id and embedding.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. A query isn't compared with vectors of its own vec_id, and one whose
    vec_id repeats is asked once. Rows without vec_id take no part, nor do
    vectors that are null, zero, hold null or non-finite components, or differ
    in length from most.
    """
    valid = is_finite() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
    clean = lambda table: table.where(valid).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    result = "query_id long, vec_id long, score double"
    size = usual_length(clean(vectors))
    if not size:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    turn = rotation(size, seed)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                ids, data = part.column("vec_id").to_numpy(), part.column("embedding").flatten().to_numpy().reshape(-1, size)
                codes, fits = encode(data, turn)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "vectors": [data.tobytes()], "codes": [codes.tobytes()], "fits": [fits.tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, chunks = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, kind, width, row=row, batch=batch: np.frombuffer(batch.column(name)[row].as_buffer(), kind).reshape(width)
                if batch.column("slot")[row].as_py() != slot:
                    slot, chunks = batch.column("slot")[row].as_py(), []
                if not batch.column("asks")[row].as_py():
                    chunks.append((get("ids", np.int64, -1).copy(), get("vectors", np.float64, (-1, size)).copy(), get("codes", np.uint8, (-1, -(-size // 8))).copy(), get("fits", np.float64, -1).copy()))
                    continue
                for chunk in chunks:
                    found = search_chunk(get("ids", np.int64, -1), get("vectors", np.float64, (-1, size)), *chunk, turn, k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_pydict({"ids": [part.column("vec_id").to_numpy().tobytes()], "vectors": [as_matrix(part.column("embedding"), size).tobytes()]})

    same_size = F.size("embedding") == size
    chunks = checkpointed(clean(vectors).where(same_size).mapInArrow(pack, "ids binary, vectors binary, codes binary, fits binary"))
    slots = -(-chunks.count() // SLOT_CHUNKS)
    asked = clean(queries).where(same_size).dropDuplicates(["vec_id"]).mapInArrow(block, "ids binary, vectors binary")
    kept = chunks.withColumns({"slot": F.pmod(F.xxhash64("ids"), F.lit(slots)), "asks": F.lit(False)})
    asking = asked.withColumns({"slot": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))), "asks": F.lit(True)})
    work = kept.unionByName(asking, allowMissingColumns=True).repartition("slot").sortWithinPartitions("slot", "asks")
    found = work.mapInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
