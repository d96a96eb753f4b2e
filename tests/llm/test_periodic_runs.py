"""Periodic runs against a search of every start and period. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from clickpulse.llm import periodic_runs


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            size = end - start
            if size >= max(6, 4 * period) and not any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period)):
                found.append((start, size, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(rng: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(rng.randint(1, 5)):
        unit = rng.choices("abc" if rng.random() < 0.5 else "ab", k=rng.randint(1, 9))
        if rng.random() < 0.3:
            unit = unit * 2 + unit[:1]
        words += (unit * 9)[: rng.randint(1, 5 * len(unit))]
    return words


def test_runs_match_brute_force():
    rng = random.Random(3)
    texts = [repeating(rng) for _ in range(600)] + [[], ["a"], ["a"] * 500, ["a", "b"] * 70 + ["a"], ["x", "x", "y"] * 33]
    codes = periodic_runs.document_codes([[w.encode() for w in text] for text in texts])
    at, want = 0, []
    for text in texts:
        want += [(start + at, size, period) for start, size, period in brute_runs(text)]
        at += len(text)
    assert len(want) > 500
    assert [tuple(run) for run in periodic_runs.runs_in(codes).tolist()] == want


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(1)
    values = rng.permutation(300)
    tree = periodic_runs.WaveletTree(values)
    low = rng.integers(0, 299, 200)
    high = low + 1 + rng.integers(0, 300 - low)
    bound = rng.integers(0, 301, 200)
    k = rng.integers(0, high - low)
    assert tree.below(low, high, bound).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, bound)]
    assert tree.smallest(low, high, k).tolist() == [int(np.sort(values[a:b])[i]) for a, b, i in zip(low, high, k)]


def test_texts_lose_their_repetitions(spark):
    texts = [None, "", " \n", "a b c", "so on " * 5 + "end", "x " * 60_000, "one  two\tone two one two one TWO", "go go go go go go now now now now now now"]
    rows = [(2**60 + i, text, "x") for i, text in enumerate([*texts, texts[4]])] + [(None, "b " * 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id and r.doc_id - 2**60: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.with_runs(docs).collect()}
    end = ([(0, 10, 2)], "so on end")
    assert got == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a b c"), 4: end, 5: ([(0, 60_000, 1)], "x"),
        6: ([], "one two one two one two one TWO"), 7: ([(0, 6, 1), (6, 6, 1)], "go now"), 8: end, None: ([(0, 7, 1)], "b"),
    }
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
