"""Passages of whole words that repeat earlier text, found with suffix trees in parts.

A suffix is the text from one word on; only those that can repeat enter a tree.
Their prefix runs up to the end of an anchor, the phrase with the smallest hash
near their start, so equal passages have equal prefixes of 6 to ``least_words``
words. Prefixes that occur once are left out, the others are dealt to groups that fit
in memory. In each group's tree the nodes at a depth of ``least_words`` hold
the places of one passage, and all but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import WHITE_SPACE, Words, byte_set, joined_bytes, split_words, text_slices
from tessera.session import written

# Words of an anchor: few enough for all passages to have one, enough to be rare.
ANCHOR_WORDS = 6
# Anchors whose suffixes make up one tree.
GROUP_ROWS = 30_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SEPARATORS = byte_set(WHITE_SPACE)


def _words_of(texts: pa.Array) -> Words:
    return split_words(*joined_bytes(texts), SEPARATORS)


def anchors(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every passage of ``least_words`` words, once for all passages in a row that share it.

    Returns the anchors' hashes, the first word of each one's first passage and the number of its passages.
    """
    codes, known = words.coded()
    size = min(ANCHOR_WORDS, least_words)
    none = np.zeros(0, np.int64)
    if len(codes) < least_words:
        return none, none, none
    values = np.array([xxhash.xxh3_64_intdigest(word) for word in known.to_pylist()], np.uint64)[codes]
    hashes = np.zeros(len(codes) - size + 1, np.uint64)
    for word in range(size):
        hashes = hashes * FACTOR + values[word: word + len(hashes)]
    hashes = (hashes ^ hashes >> np.uint64(32)) * FACTOR
    # The leftmost smallest hash in reach of each passage, from ranges of growing width.
    lowest, width, reach = np.arange(len(hashes)), 1, least_words - size + 1
    while width < reach:
        step = min(width, reach - width)
        left, right = lowest[:-step], lowest[step:]
        lowest = np.where(hashes[left] <= hashes[right], left, right)
        width += step
    stops = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(codes)) + least_words <= stops)
    if not len(starts):
        return none, none, none
    lowest = lowest[starts]
    new = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    return hashes[lowest[new]].view(np.int64), starts[new], np.diff(np.append(new, len(starts)))


def subtree_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, given as rows of word numbers, and number the deepest nodes of their tree.

    Neighbours with a common prefix as long as the rows hang below one node.
    Returns the order (stable, so earlier rows come first) and each one's node.
    """
    keys = np.ascontiguousarray(suffixes, ">i4").view(f"S{4 * suffixes.shape[1]}").ravel()
    order = np.argsort(keys, kind="stable")
    ordered = suffixes[order]
    same = ordered[1:] == ordered[:-1]
    common = np.where(same.all(1), suffixes.shape[1], same.argmin(1))
    return order, np.concatenate(([0], np.cumsum(common < suffixes.shape[1])))


def _repeats(group: pa.Table, least_words: int) -> pa.Table:
    """Passages of one group that start earlier in it, and the first of each where other groups share its prefix."""
    group = group.combine_chunks().sort_by([("doc", "ascending"), ("start", "ascending")])
    words = _words_of(group["words"].chunk(0))
    codes, _ = words.coded()
    many = np.diff(words.first) - least_words + 1
    row = np.repeat(np.arange(len(many)), many)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    place = words.first[row] + shift
    doc, start = group["doc"].to_numpy()[row], group["start"].to_numpy()[row] + shift
    order, node = subtree_nodes(sliding_window_view(codes, least_words)[place])
    first = order[np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))][node]
    again = np.zeros(len(row), bool)
    again[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    version = group["version"].to_numpy()
    # Repeats side by side are one span.
    at = np.flatnonzero(again)
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row[at], prepend=-1) != 0))
    last = at[np.append(new[1:], len(at)) - 1] if len(at) else at
    at = at[new]
    shared = np.flatnonzero(~again & group["shared"].to_numpy()[row])
    data = words.data.tobytes()
    passages = [data[words.at[p]: words.at[p + least_words]] for p in place[shared]]
    both = np.concatenate((at, shared))
    return pa.table({
        "doc": doc[both], "version": version[row[both]], "start": start[both],
        "stop": np.concatenate((start[last], start[shared])) + least_words,
        "passage": pa.array([None] * len(at) + passages, pa.binary())})


def repeated_spans(docs: DataFrame, text_col: str, least_words: int) -> DataFrame:
    """Spans of words, by ``_doc`` and ``_version``, covered by passages that start earlier in the corpus.

    ``_doc`` gives the order of documents, ``_version`` tells apart texts of the same one.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            words = _words_of(batch.column(text_col))
            found, start, many = anchors(words, least_words)
            row = np.searchsorted(words.first, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), batch.column("_doc").take(pa.array(row)), pa.array(start - words.first[row]), pa.array(many)],
                ["anchor", "_doc", "start", "passages"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            words = _words_of(batch.column(text_col))
            data, places = words.data.tobytes(), batch.column("places")
            found = places.flatten()
            row = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
            start = found.field("start").to_numpy()
            begin = start + words.first[row]
            # Places may come from another text of the same document.
            stop = np.minimum(begin + found.field("passages").to_numpy() + least_words - 1, words.first[row + 1])
            inside = np.flatnonzero(stop - begin >= least_words)
            parts = [data[a:b] for a, b in zip(words.at[begin[inside]].tolist(), words.at[stop[inside]].tolist())]
            rows, inside = pa.array(row[inside]), pa.array(inside)
            yield pa.RecordBatch.from_arrays(
                [found.field("part").take(inside), found.field("shared").take(inside), batch.column("_doc").take(rows),
                 batch.column("_version").take(rows), found.field("start").take(inside), pa.array(parts, pa.binary())],
                ["part", "shared", "doc", "version", "start", "words"])

    found = docs.select("_doc", text_col).mapInArrow(find_anchors, "anchor long, _doc long, start long, passages long")
    again = written(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")
    groups = 1 + (again.agg(F.sum("n")).first()[0] or 0) // GROUP_ROWS
    # An anchor with more rows than a group holds is dealt over several.
    slot = F.pmod(F.xxhash64("_doc"), F.ceil(F.col("n") / GROUP_ROWS))
    placed = found.join(again, "anchor").select(
        "_doc", F.struct("start", "passages", F.pmod(F.xxhash64("anchor", slot), F.lit(groups)).alias("part"),
                         (F.col("n") > GROUP_ROWS).alias("shared")).alias("place"))
    placed = placed.groupBy("_doc").agg(F.collect_list("place").alias("places"))
    # All columns stay until after the join, so that the caller's own join reads the same shuffled texts.
    suffixes = docs.join(placed, "_doc").mapInArrow(
        cut_out, "part long, shared boolean, doc long, version long, start long, words binary")
    spans = suffixes.groupBy("part").applyInArrow(
        lambda group: _repeats(group, least_words), "doc long, version long, start long, stop long, passage binary")
    # Groups that share a prefix each name their first place of a passage; only the first of all stays.
    first = F.min(F.struct("doc", "start")).over(Window.partitionBy("passage", F.when(F.isnull("passage"), F.col("doc"))))
    return (
        spans.withColumn("first", first).where(F.isnull("passage") | (F.struct("doc", "start") > F.col("first")))
        .select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "start", "stop")
    )


def drop_repeated_passages(docs: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from each text the words that lie in a passage of ``least_words`` words found earlier.

    Earlier means in a document with a smaller id, or further up in the same one;
    what repeats is judged on the texts as given. Returns the columns of ``docs``
    with the remaining words joined by one space, and ``n_words`` and
    ``n_removed`` (which replace columns of these names). Null texts count as
    empty. Rows that repeat an id are versions of one document: passages at the
    same place in them are not earlier than each other. Rows without an id come
    after all others.
    """
    fields = [f for f in docs.schema if f.name not in (text_col, "n_words", "n_removed")]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(*[f"`{f.name}`" for f in fields], text.alias(text_col))
    version = F.xxhash64(text_col)
    # Rows without an id get one above all others, spread over a wide range.
    spare = F.shiftrightunsigned(version, 2).bitwiseOR(F.lit(1 << 62))
    docs = docs.withColumns({"_doc": F.coalesce(F.col(id_col).cast("long"), spare), "_version": version})
    spans = repeated_spans(docs, text_col, least_words).groupBy("_doc").agg(
        F.collect_list(F.struct("_version", "start", "stop")).alias("_spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            words = _words_of(batch.column(text_col))
            spans = batch.column("_spans")
            row = np.repeat(np.arange(len(batch)), pc.fill_null(spans.value_lengths(), 0).to_numpy())
            found = spans.flatten()
            own = found.field("_version").to_numpy() == batch.column("_version").to_numpy()[row]
            change = np.zeros(len(words.at), np.int64)
            np.add.at(change, (words.first[row] + found.field("start").to_numpy())[own], 1)
            np.add.at(change, (words.first[row] + found.field("stop").to_numpy())[own], -1)
            kept = np.cumsum(change)[:-1] == 0
            left = np.concatenate(([0], np.cumsum(kept)))[words.first]
            counts = np.diff(words.first)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields), pa.array(words.kept_texts(kept), pa.binary()).cast(pa.string()),
                 pa.array(counts), pa.array(counts - np.diff(left))], [*(f.name for f in fields), text_col, "n_words", "n_removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.join(spans, "_doc", "left").mapInArrow(cut, f"{schema}, `{text_col}` string, n_words long, n_removed long")
