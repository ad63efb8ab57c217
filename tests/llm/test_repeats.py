"""Periodic runs against a search of all periods, on small alphabets made up here."""

from __future__ import annotations

import random

import numpy as np

from contrail.llm import repeats


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run of one text, found by trying every period at every place."""
    n, found = len(words), []
    for period in range(1, n // repeats.LEAST_PERIODS + 1):
        i = period
        while i < n:
            start = i - period
            while i < n and words[i] == words[i - period]:
                i += 1
            length = i - start
            smaller = any(all(words[k] == words[k - q] for k in range(start + q, i)) for q in range(1, period))
            if length >= max(repeats.LEAST_WORDS, repeats.LEAST_PERIODS * period) and not smaller:
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_texts(rng: random.Random, count: int) -> list[list[str]]:
    texts = []
    for _ in range(count):
        letters = "abc"[:rng.randrange(1, 4)]
        words = [rng.choice(letters) for _ in range(rng.randrange(0, 30))]
        texts.append(words + words[:rng.randrange(1, 12)] * rng.randrange(1, 8) + words[:3])
    return texts


def test_runs_equal_those_of_all_periods():
    rng = random.Random(3)
    for _ in range(300):
        texts = repeating_texts(rng, 4)
        bounds = np.cumsum([0, *map(len, texts)])
        got = repeats.find_runs(np.array([ord(w) for t in texts for w in t], np.int64), bounds)
        want = [(int(bounds[i]) + s, n, p) for i, t in enumerate(texts) for s, n, p in all_runs(t)]
        assert list(zip(*(x.tolist() for x in got), strict=True)) == want


def test_one_word_a_million_times():
    start, length, period = repeats.find_runs(np.zeros(10**6, np.int64), np.array([0, 10**6]))
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [10**6], [1])


def test_repetitions_are_collapsed(spark):
    texts = [" ".join(t) for t in repeating_texts(random.Random(4), 60)] + [
        None, "", " \t\n", "no no no no no no", "no no no no no no", "a b a b a b a b ", "x\x0ba b a b\n\na b a b c"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = repeats.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        runs = all_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    best = {r["doc_id"]: r for r in repeats.run_digest(docs).collect()}
    for row in rows:
        first = min(((-r["length"] / r["period"], r["start"], r["period"], r["length"]) for r in row["runs"]), default=(None,) * 4)
        assert tuple(best[row["doc_id"]])[1:5] == (len(row["runs"]), first[1], first[3], first[2])
    assert repeats.run_digest(docs.limit(0)).count() == 0
