"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import connected_components, split_hot_buckets, stored
from tessera.session import written

BITS = 64
SEED = 42
# Shingles hashed and counted at a time, so a text of any length fits in memory.
SHINGLES_AT_ONCE = 1 << 16
# Rows compared in one vectorised pass, and the largest share of a hot bucket.
BATCH_ROWS = 1 << 18
PART_ROWS = 1 << 13
ALL_LANES = np.uint64(2**64 - 1)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: bit i is set if it is in over half of the shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle is one shingle; one without words is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[some], ends[some])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row per document: its id and its fingerprint as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose bit-sliced counter is above ``radius``, compared from the highest bit down."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], ALL_LANES)
    for bit in reversed(range(len(counters))):
        if radius >> bit & 1:
            equal &= counters[bit]
        else:
            above |= equal & counters[bit]
            equal &= ~counters[bit]
    return above


def _near_lanes(planes: np.ndarray, shift: int, words: int, radius: int) -> np.ndarray:
    """Lanes i below 64 x ``words`` whose fingerprint is within ``radius`` bits of lane i + ``shift``.

    Plane b holds bit b of 64 fingerprints per machine word. The differing bits
    of all lanes are added at once by bitwise counters with saved carries; a
    word is abandoned as soon as its 64 lanes all exceed the radius.
    """
    skip, turn = divmod(shift, 64)
    alive = np.arange(words)
    counters = [np.zeros(words, np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(words, np.uint64)
    for bit in range(BITS):
        row = planes[bit]
        other = row[alive + skip]
        if turn:
            other = other >> np.uint64(turn) | row[alive + skip + 1] << np.uint64(64 - turn)
        carry = row[alive] ^ other
        for counter in counters:
            overflow = counter & carry
            counter ^= carry
            carry = overflow
        over |= carry
        if bit % 8 == 7:
            keep = np.flatnonzero((over | _exceeds(counters, radius)) != ALL_LANES)
            if len(keep) < len(alive):
                alive, over, counters = alive[keep], over[keep], [c[keep] for c in counters]
            if not len(alive):
                return alive
    near = ~(over | _exceeds(counters, radius))
    word, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return alive[word] * 64 + lane


def spanning_links(ids: np.ndarray, prints: np.ndarray, cells: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as all pairs within ``radius`` bits in one cell would.

    At most one link per id is returned: from the id to the smallest one found
    to be connected with it here.
    """
    _, cell, size = np.unique(cells, return_inverse=True, return_counts=True)
    order = np.lexsort((cell, -size[cell]))
    size, cell, prints = size[cell][order], cell[order], prints[order]
    nodes, node = np.unique(ids[order], return_inverse=True)
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    place = np.arange(len(cell)) - np.repeat(first, np.diff(np.append(first, len(cell))))
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, (len(cell) // 64 + 2) * 64 * 2), np.uint8)
    padded[:, : len(cell)] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    root = np.arange(len(nodes))
    ascending = -size
    for shift in range(1, int(size.max(initial=1))):
        lanes = int(np.searchsorted(ascending, -shift, "left"))  # rows of cells with more than `shift` rows
        near = _near_lanes(planes, shift, -(-lanes // 64), radius)
        near = near[near < lanes]
        near = near[place[near] + shift < size[near]]
        left, right = node[near], node[near + shift]
        while len(left := left[(apart := root[left] != root[right])]):
            right = right[apart]
            a, b = root[left], root[right]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    joined = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[joined], nodes[root[joined]]


def near_links(prints: DataFrame, radius: int = 4, blocks: int | None = None, key_blocks: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has ``id`` and ``fingerprint``, each fingerprint once. The bits
    are cut into ``radius`` + ``key_blocks`` blocks; two fingerprints within the
    radius agree on at least ``key_blocks`` of them, so they share a bucket for
    one choice of blocks. Raise ``key_blocks`` for corpora of billions.
    """
    blocks = blocks or radius + key_blocks
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), key_blocks):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m))) for n, m in enumerate(masks)])
    rows = prints.select("id", "fingerprint", F.explode(keys).alias("bucket"))
    cells = split_hot_buckets(rows, "bucket", F.col("fingerprint"), PART_ROWS)
    cells = cells.select("id", "fingerprint", F.xxhash64("bucket", "low", "high").alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held: list[np.ndarray]) -> pa.RecordBatch:
            a, b = spanning_links(held[0], held[1].view(np.uint64), held[2], radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            if len(held[0]) >= BATCH_ROWS:
                whole = int(np.searchsorted(held[2], held[2][-1], "left"))  # the last cell may go on
                if whole:
                    yield links([h[:whole] for h in held])
                    held = [h[whole:] for h in held]
        if len(held[0]):
            yield links(held)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``id``, ``fingerprint`` (long) and ``component_id``, the smallest id
    reachable. Null and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows come out as often as they came in. A row without an id
    links nothing; it gets the component of the same fingerprint, else null.
    Equal fingerprints are one row from the start, so groups of copies of any
    size cost one comparison.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    parts = connected_components(near_links(distinct.where("id IS NOT NULL").select("id", "fingerprint"), radius))
    named = distinct.join(parts.withColumnRenamed("node", "id"), "id", "left")
    named = stored(named.select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Keep the document with the smallest id of each group, and all without an id.

    Rows that repeat an id count as one document: one of them stays.
    """
    groups = stored(simhash_components(docs, id_col, text_col, shingle_words, radius).select("id", "component_id"))
    other = written(groups.where("id <> component_id").select(F.col("id").alias(id_col)).distinct(), "near-duplicates")
    again = groups.where("id = component_id").groupBy("id").count().where("count > 1")
    again = written(again.select(F.col("id").alias(id_col)), "repeated-ids")
    kept = docs.join(other, id_col, "left_anti")
    repeated = kept.join(again, id_col, "left_semi").dropDuplicates([id_col])
    return kept.join(again, id_col, "left_anti").unionByName(repeated).select(docs.columns)
