"""Runs of words that repeat themselves with a fixed period, such as looping model output."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import WHITE_SPACE, byte_set, joined_bytes, named, split_words, text_slices

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
SEPARATORS = byte_set(WHITE_SPACE)


def texts_with_repeats(codes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts in which some ``size`` words in a row occur twice; hashes may add a few others."""
    if len(codes) < size:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes = text[: len(codes) - size + 1].astype(np.uint64)
    for word in range(size):
        hashes = (hashes ^ codes[word: word + len(hashes)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    inside = text[size - 1:] == text[: len(hashes)]
    order = np.argsort(hashes)
    again = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    both = np.concatenate((order[again], order[again + 1]))
    return np.unique(text[both[inside[both]]])


def suffix_order(codes: np.ndarray) -> tuple[list[int], list[int]]:
    """The suffixes of one text in sorted order, and the length of each one's common prefix with the one before it."""
    n = len(codes)
    ranks, width = named(codes), 1
    while width < n and ranks.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-width] = ranks[width:] + 1
        ranks = named(ranks * (n + 1) + after)
        width *= 2
    order = np.argsort(ranks).tolist()
    rank, words, common, shared = ranks.tolist(), codes.tolist(), [0] * n, 0
    for at in range(n):
        if rank[at]:
            other = order[rank[at] - 1]
            end = n - max(at, other)
            while shared < end and words[at + shared] == words[other + shared]:
                shared += 1
            common[rank[at]] = shared
            shared = max(0, shared - 1)
        else:
            shared = 0
    return order, common


def runs_of(codes: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) in one text, by start, then period.

    Neighbours in suffix order are united by decreasing common prefix, each
    class keeping its positions in order. The start of a run and the place one
    period later become neighbours in a class exactly when the common prefix
    is the run's length less its period; every other new pair of neighbours
    lies too far apart or has a word before it that continues the period.
    """
    order, common = suffix_order(codes)
    least = shortest_repeat(least_words, least_repeats)
    words, found = codes.tolist(), []
    parent, places = list(range(len(order))), [[p] for p in order]

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def meet(left: int, right: int, shared: int) -> None:
        period = right - left
        if (least_repeats - 1) * period <= shared and shared + period >= least_words and (
                left == 0 or words[left - 1] != words[right - 1]):
            found.append((left, shared + period, period))

    edges = np.array(common)
    for edge in np.argsort(-edges, kind="stable")[: int((edges >= least).sum())].tolist():
        shared, few, many = common[edge], root(edge - 1), root(edge)
        if len(places[few]) > len(places[many]):
            few, many = many, few
        own, other = places[few], places[many]
        for i, place in enumerate(own):
            at = bisect_left(other, place)
            if at and (i == 0 or own[i - 1] < other[at - 1]):
                meet(other[at - 1], place, shared)
            if at < len(other) and (i + 1 == len(own) or own[i + 1] > other[at]):
                meet(place, other[at], shared)
        for place in own:
            insort(other, place)
        places[few], parent[few] = [], many
    return sorted(found, key=lambda run: (run[0], run[2]))


def shortest_repeat(least_words: int, least_repeats: int) -> int:
    """The fewest words that a run shares with itself one period later."""
    return min(max(least_words - period, (least_repeats - 1) * period) for period in range(1, least_words + 1))


def collapse_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4, text_col: str = "text") -> DataFrame:
    """Find stretches of words that repeat with a fixed period, and keep one period of each.

    A run is at least ``least_words`` words and ``least_repeats`` (3 or more)
    periods long and can't be extended either way. Returns the columns of
    ``docs``, ``runs`` (an array of start, length and smallest period in words,
    by start, then period) and ``collapsed``: the words, joined by one space,
    without those that some run covers after its first period. These two replace
    columns of the same names. Null and empty texts have no runs and an empty
    ``collapsed``; repeated rows stay.
    """
    fields = [f for f in docs.schema if f.name not in ("runs", "collapsed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            words = split_words(*joined_bytes(batch.column(text_col)), SEPARATORS)
            codes, _ = words.coded()
            kept, runs = np.ones(len(codes), bool), [[]] * len(batch)
            for text in texts_with_repeats(codes, words.first, shortest_repeat(least_words, least_repeats)).tolist():
                begin, end = words.first[text: text + 2].tolist()
                runs[text] = runs_of(codes[begin:end], least_words, least_repeats)
                for start, length, period in runs[text]:
                    kept[begin + start + period: begin + start + length] = False
            collapsed = pa.array(words.kept_texts(kept), pa.binary()).cast(pa.string())
            starts = np.cumsum([0, *map(len, runs)])
            columns = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3).T
            runs = pa.ListArray.from_arrays(
                pa.array(starts, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUN_TYPE.value_type)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields), runs, collapsed], [*(f.name for f in fields), "runs", "collapsed"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)
    return docs.select(*[F.col(f"`{f.name}`") for f in fields]).mapInArrow(
        run, f"{schema}runs array<struct<start: long, length: long, period: long>>, collapsed string")
