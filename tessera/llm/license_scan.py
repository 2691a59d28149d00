"""Licence notices in texts, by conditional compression and exact wording."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_texts import ENDINGS, TEMPLATES

# Every template holds these from its start to its end; a candidate block is the text around them.
SIGNS = r"(?i)licen[sc]e|copyright|warrant|permission|redistribut|liab|damage"
AROUND = 300
LEVEL = 3
# A template is a winner if it saves at least this share of what it saves on its own wording.
# NOISE bytes come and go with the coding tables of a block, more than the shortest notices save.
LEAST_SAVING = 0.5
NOISE = 16
# Words that may differ, as a share of the template's; short notices must match word for word.
MAY_DIFFER = 0.1
WORD = re.compile(r"\w+")
SEED_WORDS = 3
# Characters of a word that are compressed; no word of a licence is longer.
WORD_CHARS = 40


@dataclass
class Template:
    license: str
    words: list[str]
    compressor: zstandard.ZstdCompressor
    own_saving: int
    ending: list[str]  # words that the licence goes on with; a notice without them misses them


def _joined(words: list[str]) -> bytes:
    return " ".join(w[:WORD_CHARS] for w in words).encode("utf-8", "replace")


@lru_cache(maxsize=1)
def _templates() -> tuple[zstandard.ZstdCompressor, list[Template]]:
    plain = zstandard.ZstdCompressor(level=LEVEL)
    found = []
    for name, text, ending in [*((name, text, "") for name, text in TEMPLATES), *ENDINGS]:
        words = WORD.findall(text.lower())
        data = _joined(words)
        content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(dict_data=content)
        own = len(plain.compress(data)) - len(compressor.compress(data))
        found.append(Template(name, words, compressor, own, WORD.findall(ending.lower())))
    return plain, found


def candidate_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around words that licences use, joined where they touch."""
    start = end = 0
    for sign in re.finditer(SIGNS, text):
        if sign.start() - AROUND > end and end:
            yield start, end
            end = 0
        start = start if end else max(0, sign.start() - AROUND)
        end = min(len(text), sign.end() + AROUND)
    if end:
        yield start, end


def wording(template: list[str], words: list[str]) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """Places where the words follow a template: first word, end, words missing and words added there."""
    seeds: dict[tuple[str, ...], int] = {}
    for i in range(len(template) - SEED_WORDS + 1):
        seeds.setdefault(tuple(template[i: i + SEED_WORDS]), i)
    allowed, done = int(len(template) * MAY_DIFFER), 0
    for i in range(len(words) - SEED_WORDS + 1):
        place = seeds.get(tuple(words[i: i + SEED_WORDS]))
        if i < done or place is None or place > allowed:
            continue
        first = max(done, i - place)
        window = words[first: first + len(template) + allowed]
        if not allowed:
            if window == template:
                yield first, first + len(template), [], []
                done = first + len(template)
            continue
        steps = [s for s in SequenceMatcher(None, template, window, autojunk=False).get_opcodes()]
        while steps and steps[-1][0] == "insert":
            steps.pop()
        missing = [w for kind, a, b, _, _ in steps if kind != "equal" for w in template[a:b]]
        added = [w for kind, _, _, a, b in steps if kind != "equal" for w in window[a:b]]
        if max(len(missing), len(added)) <= allowed:
            done = first + steps[-1][4]
            yield first, done, missing, added


def licenses_in(text: str) -> list[tuple[str, int, int, int, list[str], list[str]]]:
    """Notices of a text: licence, start, end, bytes saved, words missing and words added.

    The words of each block are compressed alone and with every template as a raw
    dictionary, in windows that overlap by the longest notice, so each notice lies
    in one and a block of any length is measured like a short one. Templates that
    save enough in a window are tried; the exact wording decides. Where notices
    overlap, the one with the most words in common counts.
    """
    plain, templates = _templates()
    overlap = max(len(t.words) + int(len(t.words) * MAY_DIFFER) for t in templates)
    found = []
    for start, end in candidate_blocks(text):
        spans = [m.span() for m in WORD.finditer(text, start, end)]
        words = [text[a:b].lower() for a, b in spans]
        windows = range(0, max(1, len(words) - overlap), overlap)
        parts = [_joined(words[at: at + 2 * overlap]) for at in windows]
        alone = [len(plain.compress(part)) for part in parts]
        notices = []
        for template in templates:
            savings = [size - len(template.compressor.compress(part)) for size, part in zip(alone, parts)]
            if max(savings) < LEAST_SAVING * template.own_saving - NOISE:
                continue
            for first, last, missing, added in wording(template.words, words):
                saving = max(s for at, s in zip(windows, savings) if at <= first and last <= at + 2 * overlap)
                common = len(template.words) - 2 * len(missing) - len(added)
                notices.append((common, saving, template.license, first, last, missing + template.ending, added))
        kept: list[tuple[int, int]] = []
        for _, saving, name, first, last, missing, added in sorted(notices, key=lambda n: n[:2], reverse=True):
            if all(last <= other[0] or other[1] <= first for other in kept):
                kept.append((first, last))
                found.append((name, spans[first][0], spans[last - 1][1], saving, missing, added))
    return sorted(found, key=lambda notice: notice[1])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice of a document, with its place in code points.

    ``saving`` is how many bytes the licence's wording takes off the compressed
    words around it; ``missing`` and ``added`` are the words in which the notice differs.
    Null and empty texts, and texts without a notice, have no rows; repeated rows
    repeat theirs.
    """
    names = ["license", "start", "end", "saving", "missing", "added"]
    words = pa.list_(pa.string())
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), words, words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc.as_py(), *notice) for doc, text in zip(*batch.columns) for notice in licenses_in(text.as_py())]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [batch.schema.types[0], *types])], ["id", *names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.where(F.col("text").rlike(SIGNS)).mapInArrow(
        run, f"id {kind}, license string, start long, end long, saving long, missing array<string>, added array<string>")
