"""Token ids in compressed plane files, written in document order.

Ids are 32-bit. Neighbouring ids differ mostly in their low bytes, so a block
of ids is transposed into four byte planes (all lowest bytes, then all second
bytes, ...) and each plane is compressed by itself: the high planes shrink to
almost nothing.

File layout, integers little-endian and signed 64-bit unless said otherwise::

    "IDPLANE1"
    for each block of 65,536 ids (the last may be shorter): 4 zstandard frames
    zstandard frame: chunk index, one row per block: offset, ids, 4 plane sizes
    zstandard frame: documents, one row each: doc_id, 1 if doc_id is set, ids
    trailer: offset of the chunk index, its size, size of the document frame, "IDPLANE1"

A reader needs only the trailer and the index to fetch any block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.shared_files import committed_file, open_store
from cartwheel.llm.tokenizer import load_tokenizer
from cartwheel.llm.words import text_slices
from cartwheel.operators.lineage import checkpointed

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
_READ_IDS = 1 << 21
_TRAILER = 24 + len(MAGIC)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of 32-bit ids, each compressed."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of compressed planes."""
    unpack = zstandard.ZstdDecompressor().decompress
    bytes_ = np.stack([np.frombuffer(unpack(plane, max_output_size=count), np.uint8) for plane in planes], axis=1)
    return np.ascontiguousarray(bytes_).view("<u4").ravel()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Encode whole texts, end each with `end_id`, and write them in ascending doc_id order.

    Returns the manifest: shard (files in document order), file, documents, ids.
    Null text is an empty document of one id. Documents without an id come
    first; equal ids stay together, ordered by a hash of the text. Only files
    in the manifest belong to the data set.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        slices = text_slices(batches, "text")
        first = next(slices, None)
        if first is None:
            return
        tokenizer = load_tokenizer(tokenizer_path)
        name = f"ids-{shard:06d}.planes"
        chunks, documents, waiting, at = [], [], np.empty(0, np.uint32), len(MAGIC)
        with committed_file(folder, name) as put:
            put(MAGIC)

            def flush(ids: np.ndarray) -> int:
                planes = to_planes(ids)
                sizes = [len(plane) for plane in planes]
                put(b"".join(planes))
                chunks.append([at, len(ids), *sizes])
                return at + sum(sizes)

            while first is not None:
                offsets, ids = tokenizer.encode(first.column("text"))
                waiting = np.concatenate([waiting, np.insert(ids, offsets[1:], end_id)])
                doc_ids = first.column("doc_id")
                known = doc_ids.is_valid().to_numpy(zero_copy_only=False)
                documents.append(np.stack([doc_ids.fill_null(0).to_numpy(), known, np.diff(offsets) + 1], axis=1).astype("<i8"))
                whole = len(waiting) - len(waiting) % BLOCK_IDS
                for start in range(0, whole, BLOCK_IDS):
                    at = flush(waiting[start : start + BLOCK_IDS])
                waiting, first = waiting[whole:], next(slices, None)
            if len(waiting):
                at = flush(waiting)
            table = np.concatenate(documents)
            pack = zstandard.ZstdCompressor(level=3).compress
            index, listed = pack(np.array(chunks, "<i8").tobytes()), pack(table.tobytes())
            put(index + listed + np.array([at, len(index), len(listed)], "<i8").tobytes() + MAGIC)
        yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [f"{folder}/{name}"], "documents": [len(table)], "ids": [int(table[:, 2].sum())]})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    return checkpointed(ordered.mapInArrow(write, "shard long, file string, documents long, ids long"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids of all documents before it), n_tokens, ids.

    `ids` holds little-endian unsigned 32-bit integers.
    """
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("start", F.coalesce(before, F.lit(0))).select("file", "start")
    spread = files.repartition(max(1, manifest.count()), "file")
    return spread.mapInArrow(_read_files, "doc_id long, start long, n_tokens long, ids binary")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
            yield from _read_file(file, start)


def _read_file(file: str, start: int) -> Iterator[pa.RecordBatch]:
    store, path = open_store(file)
    with store.open_input_file(path) as source:
        read = lambda offset, size: source.read_at(size, offset)
        tail = read(source.size() - _TRAILER, _TRAILER)
        if tail[24:] != MAGIC or read(0, len(MAGIC)) != MAGIC:
            raise ValueError(f"{file} is not a complete token file")
        at, index_size, listed_size = np.frombuffer(tail[:24], "<i8").tolist()
        unpack = zstandard.ZstdDecompressor().decompress
        chunks = np.frombuffer(unpack(read(at, index_size)), "<i8").reshape(-1, 6)
        documents = np.frombuffer(unpack(read(at + index_size, listed_size)), "<i8").reshape(-1, 3)
        ends, done, held, chunk = np.cumsum(documents[:, 2]), 0, np.empty(0, np.uint32), 0
        while done < len(documents):
            before = int(ends[done - 1]) if done else 0
            stop = max(done + 1, int(np.searchsorted(ends, before + _READ_IDS, side="right")))
            parts, have = [held], len(held)
            while have < ends[stop - 1] - before:
                offset, count, *sizes = chunks[chunk].tolist()
                cuts = np.cumsum([0, *sizes]).tolist()
                data = read(offset, cuts[-1])
                parts.append(from_planes([data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], count))
                have, chunk = have + count, chunk + 1
            ids, some = np.concatenate(parts), documents[done:stop]
            own = int(ends[stop - 1] - before)
            offsets = np.concatenate([[0], np.cumsum(some[:, 2])])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(some[:, 0], mask=some[:, 1] == 0),
                    pa.array(start + before + offsets[:-1]),
                    pa.array(some[:, 2]),
                    id_buffers(ids[:own], offsets),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )
            held, done = ids[own:], stop


def id_buffers(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary value per stretch of ids between two offsets: the ids as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
