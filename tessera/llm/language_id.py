"""Language identification by mixtures of character n-gram models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
NGRAM_BINS = 1 << 16
# Characters handled at a time, so that a text of any length fits in memory.
CHARS_AT_ONCE = 1 << 20
EM_STEPS = 12
# Added to every count, so that an unseen n-gram is unlikely, not impossible.
SMOOTHING = 0.05
BLANK = 32
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass
class LanguageModels:
    """Languages in order, and in each of them (rows) the log probability of every n-gram bin."""

    languages: list[str]
    log_probability: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def word_codes(text: str | None) -> Iterator[np.ndarray]:
    """The words of a text in lower case as code points, each between single blanks.

    Long texts come in parts of about ``CHARS_AT_ONCE`` characters, cut at a
    blank where there is one; parts without a letter are left out.
    """
    text, at = text or "", 0
    while at < len(text):
        end = at + CHARS_AT_ONCE
        if end < len(text):
            end = max(text.rfind(" ", at + 1, end), 0) or end
        codes = np.frombuffer(f" {text[at:end].lower()} ".encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[codes]
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # one blank after each word
        keep[0] = True
        words = np.where(letter, codes, np.uint32(BLANK))[keep]
        if letter.any():
            yield words
        at = end


def ngram_bins(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each run of three characters, and where the first run of each word is."""
    mixed = words[:-2] * MULTIPLIERS[0] + words[1:-1] * MULTIPLIERS[1] + words[2:] * MULTIPLIERS[2]
    mixed ^= mixed >> np.uint32(15)
    return (mixed * MULTIPLIERS[1]) >> np.uint32(16), np.flatnonzero(words[:-2] == BLANK)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Count the n-grams of all texts with a language, and turn them into models.

    Each task adds up its own counts, so what reaches the driver is one row of
    at most ``NGRAM_BINS`` numbers per language. Rows with a null text or
    language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(lang, np.zeros(NGRAM_BINS, np.int64))
                for words in word_codes(text.as_py()):
                    np.add.at(total, ngram_bins(words)[0], 1)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(total[used])],
                ["lang", "bin", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    totals = np.full((NGRAM_BINS, len(languages)), SMOOTHING)
    totals[table["bin"], np.searchsorted(languages, table["lang"])] += table["n"]
    return LanguageModels(languages, np.ascontiguousarray(np.log(totals / totals.sum(0)).T, np.float32))


def mixture(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of languages (rows) that best explain the words (columns), and the log likelihood."""
    n_languages, n_words = likelihood.shape
    shares = np.full(n_languages, 1 / n_languages)
    for _ in range(EM_STEPS):
        before, shares = shares, shares * (likelihood @ (1 / (shares @ likelihood))) / n_words
        if max(abs(shares - before)) < 1e-3:
            break
    return shares, float(np.log(shares @ likelihood).sum())


def languages_of(text: str | None, models: LanguageModels) -> dict[int, float]:
    """The set of languages, with their shares of the words, that explains a text best.

    Every word is taken to be in one language. Languages are added by falling
    share as long as the log likelihood rises by more than half the logarithm of
    the number of words for each. A text without letters has no language.
    """
    scores = []
    for words in word_codes(text):
        bins, starts = ngram_bins(words)
        scores.append(np.add.reduceat(models.log_probability.take(bins, 1), starts, axis=1))
    if not scores or not models.languages:
        return {}
    score = np.concatenate(scores, 1)
    likelihood = np.exp(np.maximum(score - score.max(0), -50)).astype(np.float64)
    shares, _ = mixture(likelihood)
    order = np.argsort(-shares, kind="stable")
    chosen, found, reached = order[:1], np.ones(1), float(np.log(likelihood[order[0]]).sum())
    for size in range(2, len(order) + 1):
        wider, total = mixture(likelihood[order[:size]])
        if total - reached <= 0.5 * np.log(score.shape[1]) + 1:
            break
        chosen, found, reached = order[:size], wider, total
    return {int(lang): float(share) for lang, share in zip(chosen, found)}


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Add ``languages`` (map of language to share), ``lang_pred`` and ``score``.

    ``lang_pred`` is the language with the largest share, the first by name if
    several tie, and ``score`` its share. A text that is null or has no letter
    is ``und`` with score 0, as is every text if no language was learned. Only
    the text is looked at; other columns and repeated rows stay.
    """
    docs = docs.drop("languages", "lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("map<string,double>")
    def shares(texts: pd.Series) -> pd.Series:
        known = shared.value
        found = [{known.languages[k]: v for k, v in languages_of(text, known).items()} for text in texts]
        return pd.Series(found, dtype=object)

    ranked = F.array_sort(F.transform(F.map_entries("languages"), lambda e: F.struct(
        (-e["value"]).alias("share"), e["key"].alias("lang"))))
    top = F.try_element_at(ranked, F.lit(1))
    # Not to be copied into the filters that read the prediction: it costs too much to run twice.
    shares = shares.asNondeterministic()
    found = docs.withColumn("languages", shares(F.col(text_col).cast("string"))).withColumn("_top", top)
    return found.withColumns({
        "lang_pred": F.coalesce(F.col("_top.lang"), F.lit(UNDETERMINED)),
        "score": F.when(F.col("_top").isNull(), 0.0).otherwise(F.least(-F.col("_top.share"), F.lit(1.0))),
    }).drop("_top")
