"""Groups of nearly equal vectors, found with an inverted multi-index.

A codebook for each half of a vector divides all vectors over a grid of cells:
two short codebooks give as many cells as one long one of their product. A
vector is kept in its nearest cell, and looks for partners in the nearest cells
of the grid, in the order of their distance, for as long as a partner may be
expected there. How far that is, is measured on made-up partners that are only
just similar enough, so the stated share of the hardest cases is found, and
nearly all others. Partners found are checked with whole vectors.

Equal vectors are one class that is compared once. A crowded cell is split into
tiles; each tile is one unit of work that reports a count per vector and a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components, smallest_reached
from cartwheel.llm.training import fit_in_task
from cartwheel.llm.vectors import as_matrix, is_finite, usual_length
from cartwheel.operators.lineage import checkpointed

#: Vectors that the codebooks are fitted to.
SAMPLE = 20_000
#: What a tile may hold: vectors that are kept in memory, and those that pass by.
TILE_KEPT, TILE_VISITORS = 4096, 1 << 16
_BLOCK = 512
#: Time to compare two vectors, as a share of the time to send one to another cell.
_COMPARE = 0.01


def _squares(data: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (data**2).sum(axis=1)[:, None] - 2 * data @ centres.T + (centres**2).sum(axis=1)


def _codebook(data: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of `size` clusters (Lloyd's algorithm)."""
    centres = data[rng.choice(len(data), size, replace=False)]
    for _ in range(10):
        nearest = _squares(data, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.column_stack([np.bincount(nearest, weights=x, minlength=size) for x in data.T]) if data.shape[1] else np.empty((size, 0))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


@dataclass
class MultiIndex:
    """Codebooks for both halves of unit vectors, and how much farther than the nearest cell a vector looks."""

    first: np.ndarray
    second: np.ndarray
    margin: float = 0.0

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves from their codebooks."""
        half = self.first.shape[1]
        return _squares(unit[:, :half], self.first), _squares(unit[:, half:], self.second)

    def visits(self, unit: np.ndarray) -> np.ndarray:
        """Which cells each vector visits, and its own cell first: arrays of (row, cell), in the order of visits.

        Both lists of distances are sorted. The next cell is always the
        nearest one of those that follow a visited one in either list.
        """
        size = len(self.first)
        one, two = self.distances(unit)
        order_one, order_two = one.argsort(axis=1), two.argsort(axis=1)
        one, two = np.take_along_axis(one, order_one, 1), np.take_along_axis(two, order_two, 1)
        two = np.column_stack([two, np.full(len(unit), np.inf)])
        limit = one[:, 0] + two[:, 0] + self.margin
        rows, following, found = np.arange(len(unit)), np.zeros((len(unit), size), np.int64), []
        while len(rows):
            cost = one[rows] + np.take_along_axis(two[rows], following[rows], 1)
            place = cost.argmin(axis=1)
            near = cost[np.arange(len(rows)), place] <= limit[rows]
            rows, place = rows[near], place[near]
            found.append(np.stack([rows, order_one[rows, place] * size + order_two[rows, following[rows, place]]]))
            following[rows, place] += 1
        return np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)


def unit_vectors(data: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, in double precision. Scaled by the largest component first, so that no square overflows."""
    data = data.astype(np.float64)
    data = data / np.abs(data).max(axis=1, keepdims=True)
    return data / np.sqrt((data**2).sum(axis=1, keepdims=True))


def fit_index(unit: np.ndarray, least_cosine: float, recall: float, vectors: int, pairs: int, seed: int = 0) -> MultiIndex:
    """Fit the codebooks to a sample of unit vectors.

    `recall` is the share of partners with exactly `least_cosine` that one of
    both finds. The codebooks double until comparing less no longer pays for
    sending vectors to more cells, for so many `vectors` and `pairs` of them.
    """
    rng = np.random.default_rng(seed)
    apart = rng.standard_normal(unit.shape)
    apart -= (apart * unit).sum(axis=1, keepdims=True) * unit
    partners = least_cosine * unit + np.sqrt(max(0.0, 1 - least_cosine**2)) * apart / np.maximum(np.sqrt((apart**2).sum(axis=1, keepdims=True)), 1e-12)
    half, rows, size, best = unit.shape[1] // 2, np.arange(len(unit)), 1, (np.inf, None)
    while size <= max(1, len(unit) // 32):
        index = MultiIndex(_codebook(unit[:, :half], size, rng), _codebook(unit[:, half:], size, rng))
        sides = [index.distances(x) for x in (unit, partners)]
        cells = [(one.argmin(axis=1), two.argmin(axis=1)) for one, two in sides]
        farther = [one[rows, a] + two[rows, b] - one.min(axis=1) - two.min(axis=1) for (one, two), (a, b) in zip(sides, cells[::-1], strict=True)]
        index.margin = float(np.quantile(np.minimum(*farther), recall)) + 1e-9
        visits = index.visits(unit[:1000]).shape[1] / min(1000, len(unit))
        cost = vectors * visits + _COMPARE * pairs * visits / size**2
        if cost >= best[0]:
            break
        best, size = (cost, index), size * 2
    return best[1]


class _Tile:
    """The vectors kept in a tile, and what is known of their links."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.keys, self.copies, self.cells = (rows.column(name).to_numpy() for name in ("key", "copies", "cell"))
        self.unit = unit_vectors(as_matrix(rows.column("embedding").combine_chunks(), length))
        self.visits = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in rows.column("visits")])
        self.links, self.group = np.zeros(len(self.keys), np.int64), np.arange(len(self.keys))

    def compare(self, rows: pa.Table, length: int, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compare visitors with all vectors kept: their keys, how many vectors they link with, and a key of their group here."""
        keys, copies, cells = (rows.column(name).to_numpy() for name in ("key", "copies", "cell"))
        linked = unit_vectors(as_matrix(rows.column("embedding").combine_chunks(), length)) @ self.unit.T >= least_cosine
        linked &= keys[:, None] != self.keys
        some = np.flatnonzero(linked.any(axis=1))
        linked, keys, copies, cells = linked[some], keys[some], copies[some], cells[some]
        # a vector kept here counts its own links where it visits; those it doesn't visit are counted now
        unmet = self.visits[:, cells >> 3].T >> (7 - (cells & 7)).astype(np.uint8)[:, None] & 1 == 0
        self.links += copies @ (linked & unmet)
        return keys, linked @ self.copies, self.keys[self._join(linked)]

    def _join(self, linked: np.ndarray) -> np.ndarray:
        """Unite the groups of vectors that share a visitor; the group of every visitor."""
        while len(linked):
            lowest = np.where(linked, self.group, len(self.group)).min(axis=1)
            reached = np.where(linked, lowest[:, None], len(self.group)).min(axis=0)
            lower = np.flatnonzero(reached < self.group)
            if not len(lower):
                return lowest
            united = np.arange(len(self.group))
            np.minimum.at(united, self.group[lower], reached[lower])
            while (united[united] != united).any():
                united = united[united]
            self.group = united[self.group]
        return np.empty(0, np.int64)


def _found(keys: np.ndarray, links: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": keys, "links": links.astype(np.int64), "other": others})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.Table]]:
    """Batches cut where the tile changes or its visitors begin."""
    for batch in batches:
        if not batch.num_rows:
            continue
        tile, visitor = batch.column("tile").to_numpy(), batch.column("visitor").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((tile[1:] != tile[:-1]) | (visitor[1:] != visitor[:-1])) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            yield int(tile[start]), bool(visitor[start]), pa.Table.from_batches([batch.slice(start, end - start)])


def _compared(tiles: DataFrame, length: int, least_cosine: float) -> DataFrame:
    """Links found in all tiles: key, links (with how many vectors), other (a vector of the same group)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kept, tile = None, [], None
        for number, visitor, rows in _runs(batches):
            if number != current:
                if tile:
                    yield _found(tile.keys, tile.links, tile.keys[tile.group])
                current, kept, tile = number, [], None
            if not visitor:
                kept.append(rows)
                continue
            if tile is None and kept:
                tile = _Tile(pa.concat_tables(kept), length)
            for start in range(0, rows.num_rows if tile else 0, _BLOCK):
                yield _found(*tile.compare(rows.slice(start, _BLOCK), length, least_cosine))
        if tile:
            yield _found(tile.keys, tile.links, tile.keys[tile.group])

    rows = tiles.repartition("tile").sortWithinPartitions("tile", "visitor")
    return rows.mapInArrow(compare, "key long, links long, other long").where("links > 0 or key != other")


def _tiles(placed: DataFrame) -> DataFrame:
    """Every class in the tiles of its own cell, to be kept there, and in those of the cells that it visits."""
    kept = placed.groupBy("label", "cell").agg(F.count("*").alias("kept"))
    asking = placed.select("label", F.explode("asked").alias("cell")).groupBy("label", "cell").agg(F.count("*").alias("visitors"))
    parts = lambda count, most: F.ceil(F.col(count) / most).cast("int")
    crowded = kept.join(asking, ["label", "cell"]).select("label", F.col("cell").alias("at"), parts("kept", TILE_KEPT).alias("rows"), parts("visitors", TILE_VISITORS).alias("columns")).where("rows > 1 or columns > 1")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(crowded, ["label", "at"], "left").withColumns({"rows": F.coalesce("rows", F.lit(1)), "columns": F.coalesce("columns", F.lit(1))})
        rows = rows.withColumn(f"{own}_part", F.pmod(F.xxhash64("key"), F.col(own)).cast("int")).withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select(F.xxhash64("label", "at", "rows_part", "columns_part").alias("tile"), "visitor", "key", "copies", "cell", "visits", "embedding")

    residents = placed.withColumns({"at": F.col("cell"), "visitor": F.lit(False)})
    visitors = placed.withColumns({"at": F.explode("asked"), "visitor": F.lit(True), "visits": F.lit(None).cast("binary")})
    return dealt(residents, "rows", "columns").unionByName(dealt(visitors, "columns", "rows"))


def group_near_vectors(vectors: DataFrame, least_cosine: float = 0.93, recall: float = 0.99) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `least_cosine`.

    `vectors` holds vec_id, embedding and label. Returns a row for each of its
    rows: vec_id, n_links (other vectors linked with it), component_id
    (smallest vec_id that links reach, its own included) and kept (whether that
    is its own). Links found are right; of those at the very limit, a share of
    1 - `recall` may be missed. Nothing links with rows without a label nor
    with vectors that are null, zero, hold null or non-finite components, or
    differ in length from most. Rows without vec_id take part in links.
    """
    usable = is_finite() & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    length = usual_length(rows.where("usable"))
    rows = rows.withColumn("usable", F.col("usable") & (F.coalesce(F.size("embedding"), F.lit(-1)) == length)).withColumn("key", F.xxhash64("label", "embedding"))
    result = ["vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")]
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")).select(*result)
    if not length:
        return alone
    members = rows.where("usable").select("key", "vec_id", "label", "embedding")
    classes = checkpointed(members.groupBy("key").agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"), F.first("label").alias("label"), F.first("embedding").alias("embedding")))

    size = classes.groupBy("label").count().agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first()
    sample = classes.select("embedding").orderBy(F.xxhash64("key")).limit(SAMPLE)
    index = fit_in_task(sample, lambda batch: fit_index(unit_vectors(as_matrix(batch.column(0), length)), least_cosine, recall, size[0], size[1]))
    cells = len(index.first) ** 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                at, cell = index.visits(unit_vectors(as_matrix(part.column("embedding"), length)))
                visited = np.zeros((part.num_rows, cells), bool)
                visited[at, cell] = True
                own, order = cell[: part.num_rows], np.argsort(at, kind="stable")  # the first visit of each row is to its own cell
                asked = pa.ListArray.from_arrays(pa.array(np.searchsorted(at[order], np.arange(part.num_rows + 1)).astype(np.int32)), pa.array(cell[order].astype(np.int32)))
                bits = pa.array([x.tobytes() for x in np.packbits(visited, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.astype(np.int32)), asked, bits], names=[*part.schema.names, "cell", "asked", "visits"])

    kinds = ", ".join(f"{name} {classes.schema[name].dataType.simpleString()}" for name in ("key", "copies", "label", "embedding"))
    placed = checkpointed(classes.select("key", "copies", "label", "embedding").mapInArrow(place, f"{kinds}, cell int, asked array<int>, visits binary"))
    found = checkpointed(_compared(_tiles(placed), length, least_cosine))

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select(F.col("key").alias("a"), F.col("other").alias("b")))
    reached = smallest_reached(linked, classes.select(F.col("key").alias("node"), F.col("lowest").alias("value"))).select(F.col("node").alias("key"), "least")
    figures = classes.select("key", "copies", "lowest").join(links, "key", "left").join(reached, "key", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("least", "lowest").alias("component_id")
    )
    return members.select("key", "vec_id").join(figures, "key").select(*result).unionByName(alone)
