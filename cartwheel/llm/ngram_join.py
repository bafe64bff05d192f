"""Joining documents whose sets of word n-grams are similar.

Two documents link when the Jaccard similarity of their sets reaches a
threshold. The result is exact up to collisions of 64-bit hashes:

1. Documents with equal sets become one class.
2. Each class lists a part of its set: the first `n - ceil(t * n) + 1`
   members in an order that puts frequent n-grams last. Similar sets share a
   member of these parts, so only classes that meet there are compared.
   Frequent n-grams (license lines, passages found everywhere) rarely get into
   the lists. The order affects speed alone, never the result.
3. Classes that meet are compared in tiles by size band, since similar sets
   have similar sizes. Hashed bitmaps bound the overlap from above: a bit that
   only one of two bitmaps has set is a member that the other set lacks.
4. Classes that the bounds connect are compared exactly, again in tiles, by
   intersecting sorted arrays.

Tiles hold a bounded number of classes, so a group of near copies of any size
is spread over many tasks. A tile reports a spanning forest of its links, not
all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.words import array_slices, mix, split_words, text_slices, window_hashes
from cartwheel.operators.lineage import checkpointed

#: A bitmap has at least so many bits, and at least as many as its set has members.
LEAST_BITS = 1024
#: What a tile may hold on average, in words of 8 bytes; a row counts as ROW_WORDS besides its set.
TILE_WORDS, ROW_WORDS = 1 << 23, 2048
COMPONENT_PARTS = 256
#: At most this many n-grams are put last in the order; their hashes go to every task.
FREQUENT_NGRAMS = 1 << 17
#: Up to so many numbers of texts and tiles (8 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_NUMBERS = 1 << 22


def ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of every text.

    A text of fewer than `width` words has its whole word sequence as only
    member; one without words has an empty set.
    """
    sets = []
    for part in array_slices(texts):
        words = split_words(part)
        hashes = words.hashes()[words.codes] if len(words.codes) else np.empty(0, np.uint64)
        runs = window_hashes(hashes, width)
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
            short = end - start < width
            sets.append(window_hashes(hashes[start:end], end - start) if short and end > start else np.unique(runs[start : max(start, end - width + 1)]))
    return sets


def _frequent_ngrams(docs: DataFrame, width: int) -> np.ndarray:
    """The most frequent n-grams, as far as they are frequent in some stretch of the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), width)
            members, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(5, len(sets) // 1000)
            yield pa.RecordBatch.from_pydict({"ngram": members[often].view(np.int64), "n": counts[often]})

    found = docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "ngram").limit(FREQUENT_NGRAMS).select("ngram").toPandas()["ngram"]
    return np.sort(top.to_numpy(np.int64).view(np.uint64))


def _signature(members: np.ndarray) -> bytes:
    """A bitmap of the hashed members. Its length is a power of two, so that folding it gives the bitmap of half the length."""
    size = max(LEAST_BITS, 1 << (len(members) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(mix(members) % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


class _Signatures:
    """The bitmaps of a tile's rows, by length. Sets of similar size have bitmaps of the same length or of half of it."""

    def __init__(self, signatures: list[bytes]) -> None:
        self.sizes = np.array([len(x) for x in signatures], np.int64)
        self.place, self.bits = np.zeros((2, len(signatures)), np.int64), {}
        for size in np.unique(self.sizes).tolist():
            own, longer = np.flatnonzero(self.sizes == size), np.flatnonzero(self.sizes == 2 * size)
            self.place[0, own], self.place[1, longer] = np.arange(len(own)), len(own) + np.arange(len(longer))
            gather = lambda rows: np.frombuffer(b"".join(signatures[k] for k in rows.tolist()), np.uint64)
            folded = gather(longer).reshape(-1, 2, size // 8)
            self.bits[size] = np.concatenate([gather(own).reshape(-1, size // 8), folded[:, 0] | folded[:, 1]])

    def only_one_has(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For pairs of rows, how many bits only the first has, and how many only the second has; 0 if one bitmap is over twice as long."""
        counts = np.zeros((2, len(a)), np.int64)
        shared = np.minimum(self.sizes[a], self.sizes[b])
        shared[np.maximum(self.sizes[a], self.sizes[b]) > 2 * shared] = 0
        for size in np.unique(shared).tolist():
            if not size:
                continue
            some, bits = np.flatnonzero(shared == size), self.bits[size]
            step = max(1, (1 << 22) // size)
            for part in (some[k : k + step] for k in range(0, len(some), step)):
                x, y = (bits[self.place[(self.sizes[rows[part]] > size).astype(int), rows[part]]] for rows in (a, b))
                counts[0, part] = np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64)
                counts[1, part] = np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64)
        return counts[0], counts[1]


def _set_key(members: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)


def _least_overlap(sizes: np.ndarray, threshold: tuple[int, int]) -> np.ndarray:
    """Members that two sets with this sum of sizes share at least if they link."""
    top, bottom = threshold
    return -(-top * sizes // (top + bottom))


def _complete_runs(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Join batches sorted by `key` into tables that hold every row of the keys they hold."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            table = pa.Table.from_batches(held)
            keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _forest(groups: np.ndarray, links: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each row a row that it is connected with, the same for all connected rows.

    `groups` is sorted; only rows of one group are compared. `links` tells for
    pairs of rows whether they link. Pairs already connected are not asked for.
    """
    root = np.arange(len(groups))

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    rows, step = root[:-1].copy(), 1
    while len(rows):
        rows = rows[rows + step < len(groups)]
        rows = rows[groups[rows] == groups[rows + step]]
        ask = rows[root[rows] != root[rows + step]]
        linked = ask[links(ask, ask + step)] if len(ask) else ask
        for row in linked.tolist():
            a, b = top(row), top(row + step)
            root[max(a, b)] = min(a, b)
        while len(linked) and (root[root] != root).any():
            root = root[root]
        step += 1
    return root


def _edges(keys: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_pydict({"a": keys[root[tied]], "b": keys[tied]})


def _bound_links(threshold: tuple[int, int]) -> Callable:
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_runs(batches, "tile"):
            sizes = table.column("size").to_numpy()
            bits = _Signatures(table.column("signature").to_pylist())
            yield _edges(table.column("key").to_numpy(), _forest(table.column("tile").to_numpy(), lambda a, b: _may_link(bits, sizes, a, b, threshold)))

    return tile


def _may_link(bits: _Signatures, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: tuple[int, int]) -> np.ndarray:
    """Whether the bitmaps leave room for enough common members."""
    need = _least_overlap(sizes[a] + sizes[b], threshold)
    may = np.minimum(sizes[a], sizes[b]) >= need
    only_a, only_b = bits.only_one_has(a[may], b[may])
    may[may] = np.minimum(sizes[a[may]] - only_a, sizes[b[may]] - only_b) >= need[may]
    return may


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many members two sorted sets share."""
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def _exact_links(threshold: tuple[int, int]) -> Callable:
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_runs(batches, "tile", rows=1024):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("members")]
            sizes = np.array([len(x) for x in sets])
            bits = _Signatures([_signature(x) for x in sets])

            def links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                found = _may_link(bits, sizes, a, b, threshold)
                for k in np.flatnonzero(found).tolist():
                    found[k] = _common(sets[a[k]], sets[b[k]]) >= _least_overlap(sizes[a[k]] + sizes[b[k]], threshold)
                return found

            yield _edges(table.column("key").to_numpy(), _forest(table.column("tile").to_numpy(), links))

    return tile


def _tiled(rows: DataFrame, group: str, threshold: tuple[int, int], words: Column) -> DataFrame:
    """Deal the rows of each group (key, size) to tiles so that all pairs of similar size meet in a tile.

    `words` is what a row takes in a tile. A group of up to TILE_WORDS is one
    tile. Larger ones are split by size band and then evenly; tiles of the same
    and of neighbouring bands meet.
    """
    band = F.floor(F.log("size") / math.log(threshold[1] / threshold[0])).cast("int") if threshold[0] < threshold[1] else F.col("size").cast("int")
    rows = rows.withColumn("band", band)
    per_band = rows.groupBy(group, "band").agg(F.sum(words + ROW_WORDS).alias("n"))
    bands = per_band.groupBy(group).agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("n") / TILE_WORDS).cast("int")))).alias("tiles"),
    )

    def meets(other: Column, pair: Callable[[Column], Column]) -> Column:
        count = F.coalesce(F.element_at("tiles", other), F.lit(0))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), pair)).otherwise(F.array().cast("array<bigint>"))

    own = F.pmod(F.xxhash64("key"), F.element_at("tiles", F.col("band"))).cast("int")
    tile = lambda low, i, j: F.xxhash64(F.col(group), low, i, j)
    within = meets(F.col("band"), lambda j: F.xxhash64(F.col(group), F.col("band"), F.lit("="), F.least(j, F.col("own")), F.greatest(j, F.col("own"))))
    # a band of one tile meets itself wherever it meets a neighbour
    covered = (F.element_at("tiles", F.col("band")) == 1) & F.coalesce(F.element_at("tiles", F.col("band") + 1), F.element_at("tiles", F.col("band") - 1)).isNotNull()
    many = F.concat(
        F.when(covered, F.array().cast("array<bigint>")).otherwise(within),
        meets(F.col("band") + 1, lambda j: tile(F.col("band"), F.col("own"), j)),
        meets(F.col("band") - 1, lambda j: tile(F.col("band") - 1, j, F.col("own"))),
    )
    dealt = rows.join(bands, group).withColumn("own", own)
    return dealt.withColumn("tile", F.explode(F.when(F.col("total") <= TILE_WORDS, F.array(F.xxhash64(group))).otherwise(many))).select("tile", "key", "size")


def join_similar(docs: DataFrame, width: int = 5, threshold: tuple[int, int] = (4, 5)) -> DataFrame:
    """Link documents whose sets of `width`-word n-grams have a Jaccard similarity of at least `threshold` (a fraction).

    Returns a row per document: doc_id, n_shingles (size of its set), and
    component_id (smallest doc_id that links reach, its own included).
    Documents without words, null text included, link with nothing. Documents
    without an id take part in links; their component_id is null if no
    document with an id is reached.
    """
    frequent = _frequent_ngrams(docs, width)
    top, bottom = threshold

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), width)
            listed = []
            for members in sets:
                some = len(members) - -(-top * len(members) // bottom) + 1
                late = frequent[np.minimum(np.searchsorted(frequent, members), len(frequent) - 1)] == members if len(frequent) else np.zeros(len(members), bool)
                listed.append(np.concatenate([members[~late], members[late]])[:some].view(np.int64))
            offsets = np.cumsum([0, *map(len, listed)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("source"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([_set_key(x) for x in sets], pa.int64()),
                    pa.array([_signature(x) for x in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(listed))),
                ],
                names=["doc_id", "source", "size", "key", "signature", "listed"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text", "doc_id").alias("source"))
    described = checkpointed(texts.mapInArrow(describe, "doc_id long, source long, size long, key long, signature binary, listed array<long>"))
    filled = described.where("size > 0")
    classes = filled.groupBy("key").agg(F.first("size").alias("size"), F.min("source").alias("source"), F.first("signature").alias("signature"), F.first("listed").alias("listed"))

    # n-grams met by the same classes give the same tile, so it is compared once
    met = Window.partitionBy("ngram")
    meetings = (
        classes.select("key", "size", F.explode("listed").alias("ngram"))
        .withColumns({"n": F.count("*").over(met), "who": F.bit_xor(F.xxhash64("key")).over(met), "least": F.min("size").over(met), "most": F.max("size").over(met)})
        .where((F.col("n") > 2) | (F.col("n") == 2) & (bottom * F.col("least") >= top * F.col("most")))  # two sets of too different size can't link
        .select(F.xxhash64("n", "who").alias("meeting"), "key", "size")
        .distinct()
    )
    tiles = _tiled(checkpointed(meetings), "meeting", threshold, F.lit(0)).join(classes.select("key", "signature"), "key")
    by_tile = lambda rows: rows.repartition("tile").sortWithinPartitions("tile", "size", "key")
    near = connected_components(by_tile(tiles).mapInArrow(_bound_links(threshold), "a long, b long"))

    compared = checkpointed(near.withColumnRenamed("node", "key").join(classes.select("key", "size", "source"), "key"))
    tiles = _tiled(compared.select("root", "key", "size"), "root", threshold, F.col("size")).groupBy("key").agg(F.collect_list("tile").alias("tiles"))
    # rows that are equal in text and id have the same source
    repeated = filled.groupBy("source").count().where("count > 1").select("source", F.lit(True).alias("repeated"))
    placed = checkpointed(compared.select("key", "source").join(tiles, "key").join(repeated, "source", "left").select("source", "key", "tiles", "repeated"))
    exact = by_tile(_members(texts, placed, width))
    linked = connected_components(exact.mapInArrow(_exact_links(threshold), "a long, b long"))

    # a component may hold very many classes, so its smallest doc_id is found and handed back by parts
    smallest = filled.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    tied = smallest.join(linked.withColumnRenamed("node", "key"), "key").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(COMPONENT_PARTS)))
    parts = tied.groupBy("root", "part").agg(F.min("doc_id").alias("doc_id"))
    lowest = parts.join(parts.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("root", "part", "component_id")
    reached = tied.join(lowest, ["root", "part"]).select("key", "component_id")
    component = smallest.join(reached, "key", "left").select("key", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = described.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return filled.join(component, "key").select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(alone)


def _members(texts: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """The whole sets of the placed classes, built from one text each, in every tile that they belong to: tile, key, size, members."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), width)
            members = pa.array([x.tobytes() for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("tiles"), pa.array([len(x) for x in sets], pa.int64()), members], names=["key", "tiles", "size", "members"])

    numbers, repeated = placed.agg(F.sum(F.size("tiles") + 2), F.max("repeated")).first()
    if (numbers or 0) <= BROADCAST_NUMBERS:
        placed = F.broadcast(placed)
    one_each = texts.join(placed.where("repeated is null"), "source").select("text", "key", "tiles")
    if repeated:
        one_each = one_each.unionByName(texts.join(placed.where("repeated"), "source").dropDuplicates(["source"]).select("text", "key", "tiles"))
    built = one_each.mapInArrow(build, "key long, tiles array<long>, size long, members binary")
    return built.select(F.explode("tiles").alias("tile"), "key", "size", "members")
