"""Near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import connected_components, split_hot_buckets, stored
from tessera.session import written

# Rows read at a time, largest share of a hot bucket, and rows compared with a whole cell at a time.
BATCH_ROWS = 20_000
PART_ROWS = 4096
ROWS_AT_ONCE = 256


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True, initial=0)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of rows whose length is a power of two."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(rows), -1)
        half *= 2
    return rows


def cross_polytope_codes(units: np.ndarray, tables: int, hashes: int, seed: int) -> np.ndarray:
    """Buckets of unit vectors, as an array of (vector, table, probe).

    A hash rotates the vector at random, by three rounds of sign flips and
    Hadamard transforms, and takes the nearest corner of the cross-polytope: the
    largest coordinate and its sign. A table's bucket joins ``hashes`` of them.
    The first probe is that bucket; the others replace one hash each by its
    second nearest corner. Buckets beyond what an int can number share numbers.
    """
    size = 1 << max(1, (units.shape[1] - 1).bit_length())
    padded = np.zeros((len(units), size))
    padded[:, : units.shape[1]] = units
    random = np.random.default_rng(seed)
    codes = np.zeros((len(units), tables, hashes + 1), np.int32)
    for table in range(tables):
        for k in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            order = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            corner = 2 * order + (np.take_along_axis(turned, order, 1) < 0)
            for probe in range(hashes + 1):
                codes[:, table, probe] = codes[:, table, probe] * 2 * size + corner[:, int(probe == k + 1)]
    return codes


def whole_cells(batches: Iterator[pa.RecordBatch], column: str, least_rows: int) -> Iterator[pa.Table]:
    """Sorted batches joined to tables of about ``least_rows`` rows that never cut a cell apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= least_rows:
            table = pa.Table.from_batches(held)
            cells = table.column(column).to_numpy()
            whole = int(np.searchsorted(cells, cells[-1], "left"))
            if whole:
                yield table.slice(0, whole)
                held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """The places of the vectors of each length."""
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def links_in_cell(units: np.ndarray, copies: np.ndarray, codes: np.ndarray, table: int, code: int,
                  apart: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier bucket counts, and the first vector each is connected to here.

    Vectors with the same value in ``apart`` are not compared. A pair that shares
    several buckets is counted in the first one: an earlier table, or a lower
    code in this table.
    """
    links, root = np.zeros(len(units), np.int64), np.arange(len(units))
    own = codes[:, table]
    for at in range(0, len(units), ROWS_AT_ONCE):
        a, b = np.nonzero(units[at: at + ROWS_AT_ONCE] @ units.T >= least_cosine)
        a += at
        a, b = a[differ := apart[a] != apart[b]], b[differ]
        if not len(a):
            continue
        while len(left := np.flatnonzero(root[a] != root[b])):
            x, y = root[a[left]], root[b[left]]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
        fresh = np.ones(len(a), bool)
        for k, other in product(range(codes.shape[2]), repeat=2):
            for earlier in range(table):
                fresh &= codes[a, earlier, k] != codes[b, earlier, other]
            fresh &= (own[a, k] != own[b, other]) | (own[a, k] >= code)
        np.add.at(links, a[fresh], copies[b[fresh]])
    return links, root


def embedding_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         least_cosine: float = 0.95, tables: int = 6, hashes: int = 2, seed: int = 5) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group the linked ones.

    Returns ``id``, ``n_links`` (other rows linked directly, equal vectors
    included) and ``component_id``, the smallest id reachable. Pairs are looked
    for in the buckets of cross-polytope hashes and verified in double precision.
    Vectors of different lengths are not compared, and those that are null, zero
    or hold a null or non-finite component link with nothing. Equal vectors are one row
    from the start, and a bucket's links are counted and joined where they are
    found, so no group is ever written out as pairs. Rows without an id are left
    out.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding")).dropna(subset=["id"])
    good = rows.where(usable(F.col("embedding")))
    distinct = stored(good.groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, codes = batch.column("embedding"), np.zeros((len(batch), tables * (hashes + 1)), np.int32)
            for same in by_length(vectors.value_lengths().to_numpy()):
                units = unit_vectors(_vectors(pa.chunked_array([vectors.take(pa.array(same))])))
                codes[same] = cross_polytope_codes(units, tables, hashes, seed).reshape(len(same), -1)
            flat = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * codes.shape[1], codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], [*batch.schema.names, "codes"])

    kind = dict(distinct.dtypes)["embedding"]
    hashed = distinct.mapInArrow(hash_rows, f"embedding {kind}, id long, copies long, codes array<int>")
    spread = hashed.select("*", F.posexplode("codes").alias("probe", "code"))
    spread = spread.withColumn("table", F.floor(F.col("probe") / (hashes + 1)).cast("int"))
    spread = spread.withColumn("bucket", F.shiftleft(F.col("table").cast("long"), 32) + F.col("code")).drop("probe")
    cells = split_hot_buckets(spread, "bucket", F.col("id"), PART_ROWS)
    cells = cells.withColumn("cell", F.xxhash64("bucket", "low", "high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in whole_cells(batches, "cell", BATCH_ROWS):
            ids, copies, part, table, code, low, high, cell = (some.column(c).to_numpy() for c in (
                "id", "copies", "part", "table", "code", "low", "high", "cell"))
            vectors = some.column("embedding").combine_chunks()
            lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
            starts = np.append(0, np.cumsum(lengths, dtype=np.int64))
            codes = _vectors(some.column("codes")).reshape(len(ids), tables, hashes + 1)
            ends = np.append(np.flatnonzero((cell[1:] != cell[:-1]) | (lengths[1:] != lengths[:-1])) + 1, len(cell))
            links, joined = np.zeros(len(ids), np.int64), ids.copy()
            for first, end in zip(np.append(0, ends[:-1]), ends):
                if end - first > 1:
                    own = slice(first, end)
                    apart = np.arange(end - first) if low[first] == high[first] else part[own]
                    units = unit_vectors(values[starts[first]: starts[end]].reshape(end - first, -1))
                    links[own], root = links_in_cell(
                        units, copies[own], codes[own], table[first], code[first], apart, least_cosine)
                    joined[own] = ids[own][root]
            found = (links > 0) | (joined != ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(joined[found]), pa.array(links[found])], ["id", "joined", "links"])

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", F.size("embedding"))
    found = stored(sorted_cells.mapInArrow(compare, "id long, joined long, links long"))
    parts = connected_components(found.select("id", "joined")).withColumnRenamed("node", "id")
    totals = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(parts, "id", "left")
    totals = written(totals.select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-groups")
    return rows.join(totals, "embedding", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
