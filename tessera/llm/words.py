"""Words of many texts at once, as arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; a longer text comes alone.
TEXT_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"


def byte_set(chars: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``chars``."""
    return np.isin(np.arange(256), list(chars))


@dataclass
class Words:
    """Words in text order: ``data`` holds each with one space after it.

    ``at`` is the first byte of each word in ``data``, ``first`` the number of
    the first word of each text, ``ends`` the place after each word in the texts
    as read; the first two have one more entry for the end.
    """

    data: np.ndarray
    at: np.ndarray
    first: np.ndarray
    ends: np.ndarray

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word as a number, and the word (with its space) that each number stands for."""
        buffers = [None, pa.py_buffer(self.at.astype(np.int32)), pa.py_buffer(self.data)]
        found = pa.Array.from_buffers(pa.binary(), len(self.at) - 1, buffers).dictionary_encode()
        return found.indices.to_numpy(), found.dictionary

    def kept_texts(self, kept: np.ndarray) -> list[bytes]:
        """Each text's words for which ``kept`` is true, joined by one space."""
        sizes = np.diff(self.at)
        data = self.data[np.repeat(kept, sizes)].tobytes()
        ends = np.concatenate(([0], np.cumsum(np.where(kept, sizes, 0))))[self.first].tolist()
        return [data[a:max(a, b - 1)] for a, b in zip(ends, ends[1:])]


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, each with a space after it, and where each starts; null counts as empty."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.binary()), b""), b"", b" ")
    starts = np.frombuffer(ended.buffers()[1], np.int32)[ended.offset: ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[starts[0]: starts[-1]]
    return data, starts - starts[0]


def split_words(data: np.ndarray, starts: np.ndarray, separators: np.ndarray) -> Words:
    """The words between ``separators`` in bytes from ``joined_bytes``."""
    apart = separators[data]
    inside = ~apart
    ended = apart.copy()
    ended[1:] &= inside[:-1]
    ended[:1] = False
    ends = np.flatnonzero(ended)
    kept = inside | ended
    words = data[kept]
    stops = np.flatnonzero(ended[kept])
    words[stops] = 32
    return Words(words, np.concatenate(([0], stops + 1)), np.searchsorted(ends, starts), ends)


def named(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate((np.zeros(min(1, len(keys)), bool), ordered[1:] != ordered[:-1])))
    return ranks


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of one row."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            before = int(total[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop
