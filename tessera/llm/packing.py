"""Best-fit packing of tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tessera.llm.groups import number_rows
from tessera.llm.words import WHITE_SPACE, Words, byte_set, joined_bytes, split_words, text_slices
from tessera.session import written

# Text tokenised at a time, and pieces whose ids a worker remembers: about 40 MB.
SLICE_BYTES = 2 << 20
REMEMBERED_PIECES = 200_000
SEPARATORS = byte_set(WHITE_SPACE)
LETTER_RUN = re.compile("(?:[a-z]|\xc2[\xaa\xb5\xba]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+".encode("latin-1"))
# Letters of the Latin-1 range in UTF-8: one byte, or a second byte after 0xC2 or 0xC3.
LETTER = byte_set(bytes([*range(65, 91), *range(97, 123)]))
AFTER_C2 = byte_set("ªµº".encode()[1::2])
AFTER_C3 = byte_set(bytes(set(range(0x80, 0xC0)) - {0x97, 0xB7}))
UPPER = byte_set(bytes(range(65, 91)))
UPPER_AFTER_C3 = byte_set(bytes(set(range(0x80, 0x9F)) - {0x97}))
# Apostrophes join letters, and other scripts have their own rules: words with these bytes stay whole.
WHOLE = byte_set(b"'" + bytes(range(0xC4, 0x100)))


def word_pieces(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Words cut where letters begin or end, in lower case, and the number of the first piece of each text.

    The vocabulary's own rules cut words there too, so pieces can be encoded one by one.
    """
    data = words.data
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(len(words.first), np.int64)
    before = np.concatenate(([0], data[:-1])).astype(np.uint8)
    pair = (before == 0xC3) & AFTER_C3[data] | (before == 0xC2) & AFTER_C2[data]
    letter = LETTER[data] | pair
    letter[:-1] |= pair[1:]
    cut = np.repeat(~np.logical_or.reduceat(WHOLE[data], words.at[:-1]), np.diff(words.at))
    upper = cut & (UPPER[data] | (before == 0xC3) & UPPER_AFTER_C3[data])
    data = data + np.where(upper, 32, 0).astype(np.uint8)
    begins = cut & (data != 32)
    begins[1:] &= letter[1:] != letter[:-1]
    begins[words.at[:-1]] = True
    inside = data != 32
    starts = np.append(np.flatnonzero(begins[inside]), inside.sum())
    buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data[inside])]
    first = np.searchsorted(np.flatnonzero(begins), words.at[words.first])
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers), first


class WordTokenizer:
    """Token ids of whole texts from a word-level BPE, encoding each distinct piece of a slice of text once.

    The tokenizer lower-cases, drops white space and encodes runs of letters on
    their own. Those need none of its clean-up and go to a copy without it.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added]
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Two generations: when the new one is half of what is remembered, the old one goes.
        self.new: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each distinct piece as little-endian unsigned 32-bit integers."""
        found = [self.new.get(piece) or self.old.get(piece) for piece in pieces]
        fresh = [n for n, ids in enumerate(found) if ids is None]
        runs = [n for n in fresh if LETTER_RUN.fullmatch(pieces[n])]
        others = sorted(set(fresh).difference(runs))
        for tokenizer, some in ((self.plain, runs), (self.tokenizer, others)):
            encoded = tokenizer.encode_batch_fast([pieces[n].decode() for n in some], add_special_tokens=False)
            for n, result in zip(some, encoded):
                found[n] = array("I", result.ids).tobytes()
        self.new.update(zip(pieces, found))
        if len(self.new) >= REMEMBERED_PIECES // 2:
            self.old, self.new = self.new, {}
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as bytes like those of ``encode_pieces``; null counts as empty."""
        whole = {}  # texts with special tokens, which may span words
        for token in self.special:
            for row in np.flatnonzero(pc.fill_null(pc.match_substring(texts, token), False)).tolist():
                ids = self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids
                whole[row] = array("I", ids).tobytes()
        pieces, first = word_pieces(split_words(*joined_bytes(texts), SEPARATORS))
        pieces = pieces.dictionary_encode()
        codes, found = pieces.indices.to_numpy(), self.encode_pieces(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, own = np.cumsum(sizes) - sizes, sizes[codes]
        ends = np.concatenate(([0], np.cumsum(own)))
        values = np.frombuffer(b"".join(found), "<u4")
        data = values[np.repeat(begins[codes] - ends[:-1], own) + np.arange(ends[-1])].tobytes()
        ends = (ends[first] * 4).tolist()
        return [whole.get(row, data[a:b]) for row, (a, b) in enumerate(zip(ends, ends[1:]))]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, add ``end_id`` and cut what exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). A null
    text counts as empty: one piece holding only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer_path)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            rows = []
            for doc, ids in zip(batch.column("id").to_pylist(), words.encode(batch.column("text"))):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start: 4 * (start + capacity)]
                    rows.append((doc, piece, start, len(own) // 4, own))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES.values())]
            yield pa.RecordBatch.from_arrays(columns, list(PIECE_TYPES))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


PIECE_TYPES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack items, given how many there are of each length, into few bins.

    Items over a third of the capacity fit at most twice in a bin: the largest
    is matched with the largest that still fits beside it. Shorter items then
    go, longest first, into the tightest gap that takes them. All bins with the
    same content are handled at once, so the work depends on the number of
    different lengths, not on the number of items.

    Returns runs (length, first, last, bin, per_bin, offset): items number first
    to last - 1 of that length lie in consecutive bins from ``bin``, ``per_bin``
    in each, the first at ``offset``.
    """
    left = {size: n for size, n in counts.items() if n > 0}
    taken = dict.fromkeys(left, 0)
    runs, bins = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> (first bin, number of bins)
    widths: list[int] = []  # gaps in use, ascending

    def place(size: int, first_bin: int, n_bins: int, per_bin: int, gap: int) -> None:
        n = n_bins * per_bin
        runs.append((size, taken[size], taken[size] + n, first_bin, per_bin, capacity - gap))
        taken[size] += n
        left[size] -= n
        open_gap(gap - size * per_bin, first_bin, n_bins)

    def open_gap(gap: int, first_bin: int, n_bins: int) -> None:
        if gap and n_bins:
            if gap not in gaps:
                insort(widths, gap)
            gaps.setdefault(gap, []).append((first_bin, n_bins))

    def close_gap(gap: int) -> tuple[int, int]:
        found = gaps[gap].pop()
        if not gaps[gap]:
            del gaps[gap]
            widths.remove(gap)
        return found

    large = sorted(size for size in left if size * 3 > capacity)
    while large:
        size = large[-1]
        fits = large[bisect_left(large, capacity - size + 1) - 1] if large[0] <= capacity - size else None
        if fits is None or fits == size and left[size] == 1:
            if fits == size and len(large) > 1:
                fits = large[-2]
            else:
                fits = None
        n = left[size] if fits is None else left[size] // 2 if fits == size else min(left[size], left[fits])
        if fits == size:
            place(size, bins, n, 2, capacity)
        else:
            place(size, bins, n, 1, capacity)
            if fits is not None:
                close_gap(capacity - size)
                place(fits, bins, n, 1, capacity - size)
        bins += n
        large = [x for x in large if left[x]]
    for size in sorted((size for size in left if left[size]), reverse=True):
        while left[size]:
            at = bisect_left(widths, size)
            if at == len(widths):
                per_bin = min(capacity // size, left[size])
                n = left[size] // per_bin
                place(size, bins, n, per_bin, capacity)
                bins += n
                continue
            gap = widths[at]
            first, n_bins = close_gap(gap)
            per_bin = min(gap // size, left[size])
            n = min(n_bins, left[size] // per_bin)
            open_gap(gap, first + n, n_bins - n)
            place(size, first, n, per_bin, gap)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Every piece is placed once, sequences have no gaps before or between pieces,
    and other columns stay. Only the count of each length reaches the driver,
    which is at most ``capacity`` numbers. ``pieces`` is read three times and
    needs ``doc_id``, ``piece`` and ``length``; pass stored rows.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(plan_bins(counts, capacity)), np.int64).reshape(-1, 6)
    keys = runs[:, 0] << 48 | runs[:, 1]  # a length and a number within it, in order

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
            run = runs[np.searchsorted(keys, size << 48 | rank, "right") - 1]
            inside = rank - run[:, 1]
            placed = [pa.array(run[:, 3] + inside // run[:, 4]), pa.array(run[:, 5] + inside % run[:, 4] * size)]
            kept = [name for name in batch.schema.names if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), *placed], [*kept, "sequence_id", "offset"])

    pieces = pieces.drop("sequence_id", "offset")
    ranked = number_rows(pieces, ["length"], ["doc_id", "piece"], "_rank", spread=32)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise documents and pack their pieces, ids included, into sequences of ``capacity`` tokens."""
    return pack_pieces(written(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces"), capacity)
