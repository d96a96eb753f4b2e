"""Similar documents against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from clickpulse.llm import jaccard_join
from test_corpus import ODD_TEXTS, WORD, documents, lowered, sentences


def shingles(text: str | None) -> set[str]:
    words = WORD.findall(lowered(text))
    return {" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 85 * len(one | other):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (len(own), group[i]) for i, own in enumerate(sets)}


def changed(text: str, rng: random.Random, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("pairs_a_member", [4, 1])
def test_components_match_all_pairs(spark, monkeypatch, pairs_a_member):
    monkeypatch.setattr(jaccard_join, "PAIRS_A_MEMBER", pairs_a_member)
    rng = random.Random(7)
    common = [sentences(i, 40) for i in range(4)]
    base = sentences(50, 150)
    texts = [changed(base, rng, rng.randint(0, 7)) for _ in range(120)]
    texts += [f"{common[i % 4]} {common[i % 3]} {sentences(100 + i, 5 + i % 30)}" for i in range(60)]
    texts += [changed(texts[-i], rng, 1 + i % 4) for i in range(1, 40)] + [texts[3], texts[130], *ODD_TEXTS, *ODD_TEXTS, "a b c", "A b  c", "b a c"]
    rng.shuffle(texts)
    want = components(texts)
    assert len({group for _, group in want.values()}) > 80
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(spark, texts)).collect()}
    assert got == want


def test_an_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["one two three", None])
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0
    again = sorted(tuple(r) for r in jaccard_join.similar_documents(docs.union(docs)).collect())
    assert again == [(0, 1, 0), (0, 1, 0), (1, 0, 1), (1, 0, 1)]


def test_python_tasks_get_small_batches(spark):
    """Pairs carry two whole shingle sets each, so ten thousand of them at once would take a large share of an executor's memory."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 256 << 20)
    try:
        jaccard_join.similar_documents(documents(spark, ["one two three"]))
        assert int(spark.conf.get(setting)) <= 4 << 20
    finally:
        spark.conf.set(setting, before)
