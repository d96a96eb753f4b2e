"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are the same.
Runs are found by asking where blocks of words occur again close by, which a
suffix array and a wavelet tree over it answer for all blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.columns import byte_slices, documents_of

MIN_WORDS = 6
MIN_REPEATS = 4


class Blocks(NamedTuple):
    """Blocks of neighbouring words that occur more than once: where each starts, and
    the places `low` to `high` of the suffix array that hold its occurrences."""

    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[Blocks]]:
    """The suffix array of a sequence, ranks of its parts, and its repeated blocks.

    The ranks of level k are equal where the next 2**k codes are. Blocks of that
    length start at its multiples. Sorting doubles the length of the compared
    parts and goes on only with those that still occur more than once.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
    sizes = np.diff(np.r_[starts, n])
    rank, size = np.empty(n, np.int64), np.empty(n, np.int64)
    rank[order], size[order] = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    ranks, blocks = [rank.astype(np.int32)], []
    length = 1
    while True:
        slots = np.flatnonzero(size[order] > 1)
        if not len(slots):
            return order, ranks, blocks
        at = order[slots]
        after = np.where(at + length < n, rank[np.minimum(at + length, n - 1)], -1) + 1
        keys = rank[at] * (n + 1) + after
        by_key = np.argsort(keys, kind="stable")
        at, keys = at[by_key], keys[by_key]
        order[slots] = at
        first = np.flatnonzero(np.r_[True, np.diff(keys) != 0])
        counts = np.diff(np.r_[first, len(keys)])
        rank[at], size[at] = np.repeat(slots[first], counts), np.repeat(counts, counts)
        length *= 2
        ranks.append(rank.astype(np.int32))
        start = np.arange(0, n, length)
        start = start[size[start] > 1]
        blocks.append(Blocks(start, rank[start], rank[start] + size[start]))


class WaveletTree:
    """Answers, for many ranges of an array of numbers at once, how many numbers
    are below a bound and which is the k-th smallest."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(len(values).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            zeros_before = np.r_[0, np.cumsum(~ones)].astype(np.int32)
            self.levels.append((bit, zeros_before, int(zeros_before[-1])))
            values = np.r_[values[~ones], values[ones]]

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(low), np.int64)
        for bit, zeros_before, zeros in self.levels:
            zero_low, zero_high = zeros_before[low], zeros_before[high]
            up = (bound >> bit) & 1 == 1
            count += np.where(up, zero_high - zero_low, 0)
            low = np.where(up, zeros + low - zero_low, zero_low)
            high = np.where(up, zeros + high - zero_high, zero_high)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        value = np.zeros(len(low), np.int64)
        for bit, zeros_before, zeros in self.levels:
            zero_low, zero_high = zeros_before[low], zeros_before[high]
            up = k >= zero_high - zero_low
            k = np.where(up, k - (zero_high - zero_low), k)
            value += up.astype(np.int64) << bit
            low = np.where(up, zeros + low - zero_low, zero_low)
            high = np.where(up, zeros + high - zero_high, zero_high)
        return value


def candidate_periods(order: np.ndarray, blocks: list[Blocks]) -> tuple[np.ndarray, np.ndarray]:
    """Places that may lie in a run, with the run's period.

    A run of period q that repeats four times holds a whole block of more than q
    and at most 2q words, together with the block's next or last occurrence before
    it. Occurrences that overlap the block form a progression, whose step is the
    period of the block, and of the run. So the nearest occurrence on either side
    within the block's length gives every period.
    """
    tree, found = WaveletTree(order), []
    for level, (start, low, high) in enumerate(blocks, 1):
        if not len(start):
            continue
        own = tree.below(low, high, start)
        for step in (1, -1):
            there = (own + step >= 0) & (own + step < high - low)
            at = start[there]
            away = np.abs(tree.smallest(low[there], high[there], own[there] + step) - at)
            close = away < 1 << level
            found.append((at[close] if step == 1 else at[close] - away[close], away[close]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([at for at, _ in found]), np.concatenate([period for _, period in found])


def runs_in(codes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Start, length and smallest period of every run, as rows in this order of columns.

    A run has at least `min_words` codes and `min_repeats` (four or more) periods, and goes as far as
    the period holds on both sides.
    """
    order, ranks, blocks = suffix_array(codes)
    start, period = candidate_periods(order, blocks)
    n, end = len(codes), start + period
    for level in range(len(ranks) - 1, -1, -1):
        length = 1 << level
        same = end < n
        same[same] = ranks[level][end[same]] == ranks[level][end[same] - period[same]]
        end = np.where(same, np.minimum(end + length, n), end)
        before = start - length
        same = before >= 0
        same[same] = ranks[level][before[same]] == ranks[level][before[same] + period[same]]
        start = np.where(same, before, start)
    size = end - start
    runs = np.stack([start, size, period], axis=1)[(size >= min_words) & (size >= min_repeats * period)]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def document_codes(texts: list[list[bytes]]) -> np.ndarray:
    """A number for every word, equal only for the same word of the same text."""
    words = np.empty(sum(map(len, texts)), object)
    words[:] = [word for text in texts for word in text]
    codes, distinct = pd.factorize(words)
    return np.repeat(np.arange(len(texts)), [len(text) for text in texts]) * max(len(distinct), 1) + codes


def with_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text without its repetitions.

    Returns `doc_id`, `runs` (an array of `start`, `length` and `period` in words, by start, then period) and
    `collapsed`, the words joined by one space, of each run only the first
    period. A run has at least six words and four periods. Words differ if their letter case does.

    Texts without a run have an empty array, null and empty texts an empty
    `collapsed` too. Repeated rows are kept, rows without an id too; other columns take no part; an
    empty table gives no rows. A text is read whole by one task, which takes a
    few hundred bytes a word.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in byte_slices(batch, "text"):
                texts = [text.split() for text in rows["text"]]
                runs = runs_in(document_codes(texts))
                first = np.r_[0, np.cumsum([len(text) for text in texts])]
                edges = np.zeros(first[-1] + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edges)[:-1] == 0
                own = np.searchsorted(runs[:, 0], first)
                out = []
                for text, a, b, start, end in zip(texts, own, own[1:], first, first[1:]):
                    words = text if a == b else [word for word, stays in zip(text, kept[start:end].tolist()) if stays]
                    out.append([*(runs[a:b] - [start, 0, 0]).T.tolist(), b" ".join(words)])
                yield pd.DataFrame(out, columns=["starts", "lengths", "periods", "collapsed"]).assign(doc_id=rows["doc_id"].to_numpy())

    rows = documents_of(docs, id_col, text_col)
    columns = "starts array<long>, lengths array<long>, periods array<long>, collapsed binary, doc_id string"
    run = F.transform(F.arrays_zip("starts", "lengths", "periods"), lambda x: F.struct(x["starts"].alias("start"), x["lengths"].alias("length"), x["periods"].alias("period")))
    named = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(found, columns)
    return named.select(F.col("doc_id").cast(rows.schema["doc_id"].dataType), run.alias("runs"), F.col("collapsed").cast("string"))
