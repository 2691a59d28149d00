"""Repeated passages, collocations and periodic runs on small made-up documents, against brute-force versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import collocations, periodic_runs, repeated_passages

SCHEMA = "doc_id long, text string, lang string, runs string, n_words string, words string"


def some_words(seed, n, kinds=50):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, kinds, n)]


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up rows: shared passages, copies, a long text, nulls, an empty and a blank text, a repeated row, clashing names.
    shared, common = some_words(1, 40), some_words(2, 25)
    texts = [(i, " ".join(some_words(i, 30) + common + some_words(90 + i, 10))) for i in range(10, 30)]
    texts += [(1, " ".join(shared)), (2, "\n".join(["Été:", *shared[5:35], "x y"])), (3, " ".join(some_words(3, 1_500) + shared)),
              (4, " ".join(shared * 3)), (5, None), (6, ""), (7, " \t\n "), (8, "a a"), (9, "a b " * 30), (9, "a b " * 30),
              (None, " ".join(shared)), (30, "The cat. THE CAT, the Cat")]
    return spark.createDataFrame([(i, t, None if i == 8 else "en", "r", "n", "w") for i, t in texts], SCHEMA)


def without_repeats(rows, width):
    """Each text's words less those in passages that begin earlier."""
    split = {i: (text or "").encode().split() for i, text in rows}
    seen, left = set(), {}
    for i in sorted(split, key=lambda i: (i is None, i)):
        words, gone = split[i], set()
        for at in range(len(words) - width + 1):
            passage = tuple(words[at:at + width])
            if passage in seen:
                gone.update(range(at, at + width))
            seen.add(passage)
        left[i] = (len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode())
    return left


@pytest.mark.parametrize("group_rows", [30_000, 3])
def test_repeated_passages_are_removed_after_the_first(docs, monkeypatch, group_rows):
    # With 3 rows a group, common passages are dealt over several groups.
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", group_rows)
    found = repeated_passages.drop_repeated_passages(docs, least_words=20)
    assert sorted(found.columns) == sorted({*docs.columns, "n_removed"})
    expected = without_repeats([(r.doc_id, r.text) for r in docs.collect()], 20)
    rows = found.collect()
    assert len(rows) == docs.count()
    assert {(r.doc_id, r.n_words, r.n_removed, r.text) for r in rows} == {(i, *e) for i, e in expected.items()}
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).count() == 0


def brute_collocations(rows, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * found[p[i:j]]}
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                yield lang, " ".join(p), a, found[p[:k]], found[p[k:]], totals[lang], score


@pytest.mark.parametrize("size", [8 << 20, 300])
def test_collocations_match_brute_force(docs, monkeypatch, size):
    # With 300 bytes a block, counts of one phrase come from many blocks and groups.
    monkeypatch.setattr(collocations, "BLOCK_BYTES", size)
    monkeypatch.setattr(collocations, "GROUP_BYTES", size)
    expected = sorted(brute_collocations([(r.lang, r.text) for r in docs.collect()], 3))
    assert len(expected) > 50
    assert sorted(map(tuple, collocations.collocations(docs, least=3).collect())) == expected
    best = collocations.best_collocations(docs, most=5, least=3).where("lang = 'en'").orderBy("rank").collect()
    ranked = sorted((r for r in expected if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1].encode()))[:5]
    assert [r.phrase for r in best] == [r[1] for r in ranked]
    assert collocations.collocations(docs.limit(0)).count() == 0


def brute_runs(words, least_words, least_repeats):
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start:end + period]
            if length >= max(least_words, least_repeats * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_texts_match_brute_force():
    random = np.random.default_rng(5)
    for _ in range(3_000):
        words = random.integers(0, random.integers(1, 4), random.integers(1, 40))
        if random.integers(2):
            words = np.concatenate((words[:5], np.tile(words[5:5 + random.integers(1, 7)], 6)))
        for least_words, least_repeats in ((6, 4), (3, 3)):
            assert periodic_runs.runs_of(words, least_words, least_repeats) == brute_runs(words.tolist(), least_words, least_repeats)


def test_runs_are_collapsed_to_one_period(docs):
    odd = docs.union(docs.sparkSession.createDataFrame(
        [(40, "so it goes " * 50 + "on", None, None, None, None), (41, "no no no no no no yes", None, None, None, None)], SCHEMA))
    found = periodic_runs.collapse_runs(odd)
    assert sorted(found.columns) == sorted({*docs.columns, "collapsed"})
    rows = found.collect()
    assert len(rows) == odd.count()
    for row in rows:
        words = (row.text or "").encode().split()
        assert [tuple(r) for r in row.runs] == brute_runs(words, 6, 4)
        gone = {i for r in row.runs for i in range(r.start + r.period, r.start + r.length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    assert {r.doc_id: r.collapsed for r in rows if r.doc_id in (40, 41)} == {40: "so it goes on", 41: "no yes"}
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
