"""Phrases whose words occur together more often than their parts suggest.

Phrases are counted in blocks of text, and the blocks' counts are merged in
groups of phrases with the same beginning. What occurs often enough is kept as
a stream of counts. Each phrase then meets the counts of its beginnings in
prefix order and those of its endings in suffix order, by sort-merge joins
that read both sides in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import Words, byte_set, joined_bytes, named, split_words, text_slices
from tessera.session import written

MOST_WORDS = 4
# Text whose phrases are counted at a time, and text behind one group of merged counts.
BLOCK_BYTES = 4 << 20
GROUP_BYTES = 8 << 20
# Punctuation and line breaks end a piece; no phrase goes beyond it.
BREAKS = byte_set(b".,;:!?\n\v\f\r")
SEPARATORS = BREAKS | byte_set(b" \t")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _distinct(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, in order of the keys, and how often the key occurs."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1])))
    return places[order[new]], np.diff(np.append(new, len(keys)))


def block_phrases(words: Words, piece: np.ndarray, lang: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases of a block of text: first word, number of words, occurrences and a hash of their first words.

    Single words and pairs are counted as such. Longer phrases are those of
    ``MOST_WORDS`` words, or of three at the end of a piece, so the count of
    three words is the sum over all entries that begin with them.
    """
    codes, known = words.coded()
    n, size = len(codes), len(known) + 1
    if not n:
        return (np.zeros(0, np.int64),) * 4
    values = np.array([xxhash.xxh3_64_intdigest(word) for word in known.to_pylist()], np.uint64)
    at = np.arange(n)
    new = np.flatnonzero(np.diff(piece, append=piece[-1] + 1)) + 1  # where the next piece begins
    rest = np.repeat(new, np.diff(new, prepend=0)) - at  # words from here to the end of the piece
    codes = codes.astype(np.int64)
    one = _distinct(lang * size + codes, at)
    twos = np.flatnonzero(rest >= 2)
    pair = np.zeros(n, np.int64)
    pair[twos] = named((lang[twos] * size + codes[twos]) * size + codes[twos + 1])
    two = _distinct(pair[twos], twos)
    longer = np.flatnonzero(rest >= 3)
    pairs = len(two[0])
    follow = np.where(rest[longer] > 3, pair[longer + 2], pairs + codes[longer + 2])
    more = _distinct(pair[longer] * (pairs + size) + follow, longer)
    place = np.concatenate((one[0], two[0], more[0]))
    many = np.repeat([1, 2, 0], [len(one[0]), len(two[0]), len(more[0])])
    many = np.where(many, many, np.minimum(rest[place], MOST_WORDS))
    hashes = np.zeros(len(place), np.uint64)
    for word in range(3):
        some = many > word
        hashes[some] = (hashes[some] ^ values[codes[place[some] + word]]) * FACTOR
    return place, many, np.concatenate((one[1], two[1], more[1])), (hashes >> np.uint64(8)).astype(np.int64)


def frequent_phrases(phrases: list[bytes], counts: np.ndarray, least: int) -> tuple[list[bytes], np.ndarray, np.ndarray, int]:
    """Merge the counts of phrases with the same beginnings.

    ``phrases`` holds blocks with one phrase a line. Returns the phrases that
    occur at least ``least`` times, their number of words and occurrences, and
    the occurrences of all single words.
    """
    data, starts = joined_bytes(pa.array(phrases, pa.binary()))
    words = split_words(data, starts, byte_set(b" \n"))
    codes, known = words.coded()
    last = np.flatnonzero(data[words.ends] == 10)
    first = np.concatenate(([0], last[:-1] + 1))
    many, size = last - first + 1, len(known) + 1
    # In prefix order the entries of a phrase and of its beginnings are runs, each with a number.
    name, found = np.zeros(len(first), np.int64), []
    for width in range(1, MOST_WORDS + 1):
        within = many >= width
        code = np.zeros(len(first), np.int64)
        code[within] = codes[first[within] + width - 1] + 1
        name = named(name * size + code)
        own = np.flatnonzero(within if width >= 3 else many == width)
        sums = np.bincount(name[own], counts[own]).astype(np.int64) if len(own) else np.zeros(0, np.int64)
        often = own[sums[name[own]] >= least]
        places, _ = _distinct(name[often], often)
        found += [(words.at[first[p]], words.at[first[p] + width] - 1, width, sums[name[p]]) for p in places.tolist()]
    text = words.data.tobytes()
    return ([text[a:b] for a, b, _, _ in found], np.array([f[2] for f in found], np.int64),
            np.array([f[3] for f in found], np.int64), int(counts[many == 1].sum()))


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases of up to four words that occur at least ``least`` times in a language: ``lang``, ``phrase``, ``words``, ``n``.

    A row without a phrase holds a part of the language's number of words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("text"))
    groups = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            data, starts = joined_bytes(batch.column("text"))
            data = LOWER[data]
            words = split_words(data, starts, SEPARATORS)
            langs = batch.column("lang").dictionary_encode()
            text = np.repeat(np.arange(len(batch)), np.diff(words.first))
            piece = np.cumsum(BREAKS[data])[words.ends - 1] + text
            place, many, counts, hashes = block_phrases(words, piece, langs.indices.to_numpy().astype(np.int64)[text])
            lang = langs.indices.to_numpy()[text[place]]
            key = lang * groups + hashes % groups
            order = np.argsort(key, kind="stable")
            place, many, counts, key = place[order], many[order], counts[order].astype("<i4"), key[order]
            whole = words.data.tobytes()
            begins, ends = words.at[place], words.at[place + many] - 1
            cuts = np.flatnonzero(np.diff(key, prepend=-1, append=-1)).tolist() if len(key) else []
            rows = [(langs.dictionary[int(key[a] // groups)].as_py(), int(key[a] % groups),
                     packer.compress(b"\n".join([whole[x:y] for x, y in zip(begins[a:b].tolist(), ends[a:b].tolist())]) + b"\n"),
                     packer.compress(counts[a:b].tobytes())) for a, b in zip(cuts, cuts[1:])]
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.string(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "part", "phrases", "counts"])

    def merge(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        counts = np.concatenate([np.frombuffer(unpack(c.as_py()), "<i4") for c in group["counts"]])
        phrases, many, n, total = frequent_phrases([unpack(p.as_py()) for p in group["phrases"]], counts, least)
        return pa.table({
            "lang": pa.array([key[0].as_py()] * (len(phrases) + 1), pa.string()), "phrase": pa.array([*phrases, None], pa.binary()).cast(pa.string()),
            "words": pa.array([*many, 0], pa.int32()), "n": pa.array([*n, total], pa.int64())})

    blocks = texts.mapInArrow(count, "lang string, part long, phrases binary, counts binary")
    return blocks.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, words int, n long")


def collocations(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Score phrases of two to four words by how much they hold together.

    A phrase with ``a`` occurrences, cut into two parts with ``l`` and ``r``
    occurrences, scores 2,000,000 x a / (l + r), rounded down; its weakest cut
    counts, of equal ones the first. Phrases that mostly (to 80% or more)
    occur inside one longer phrase are left out. Everything is counted per
    language; null is the language ``und``, null texts have no words, and
    repeated rows count as often as they come. Returns ``lang``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (the language's words) and ``score``.
    """
    counts = written(phrase_counts(docs, least, text_col, lang_col), "phrase-counts")
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = counts.where("phrase IS NOT NULL")
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    stream = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part")).hint("merge")
    by_prefix = cuts.withColumn("part", F.expr("substring_index(phrase, ' ', k)")).join(stream, ["lang", "part"])
    by_suffix = cuts.withColumn("part", F.expr("substring_index(phrase, ' ', k - words)")).join(stream, ["lang", "part"])
    # A phrase inside a longer one is also inside one that has a single word more, and at least as many occurrences.
    mostly = F.expr("100 * a >= 80 * of_part")
    inside = by_prefix.where(F.expr("k = words - 1") & mostly).select("lang", F.col("part").alias("phrase")).union(
        by_suffix.where((F.col("k") == 1) & mostly).select("lang", "part"))
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (l + r)")
    scored = (
        by_prefix.select("lang", "phrase", "k", "a", F.col("of_part").alias("l"))
        .join(by_suffix.select("lang", "phrase", "k", F.col("of_part").alias("r")), ["lang", "phrase", "k"])
        .groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    )
    return (
        scored.join(inside, ["lang", "phrase"], "left_anti").join(totals, "lang")
        .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")
    )


def best_collocations(docs: DataFrame, most: int, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` collocations of each language with the highest score, then most occurrences, then in byte order."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return collocations(docs, least, text_col, lang_col).withColumn("rank", rank).where(F.col("rank") <= most)
