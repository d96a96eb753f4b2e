"""Passages that a document shares with an earlier one, word for word or nearly so."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.columns import byte_slices, documents_of, mixed, with_text, word_hashes
from clickpulse.llm.tables import stored

SEED_WORDS = 5
SEED_WINDOW = 12
MIN_WORDS = 50
MIN_IDENTITY = 0.8
MAX_GAP = 50
GAP_COST = 0.1
MIN_CHAIN_SPAN = 16
MARGIN = 40
# A bridge holds over fifty words, so its two seeds outweigh the gap between them.
BRIDGE_STEPS, BRIDGE_GAP_COST = 6, 0.04
WHITE_SPACE = r"[ \t-\r]+"
PASSAGE_COLUMNS = "doc_id long, start long, n_words long, source_id long, source_start long, identity double"


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` neighbouring words."""
    n = len(hashes) - size + 1
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x100000001B3) + hashes[i : i + n]
    return mixed(runs)


def seed_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of a text's seeds.

    Of every twelve neighbouring runs of five words, the one with the smallest
    hash is a seed, so two texts that share sixteen words in a row share a seed.
    The same seed counts once within twelve words.
    """
    runs = run_hashes(hashes, SEED_WORDS)
    windows = np.lib.stride_tricks.sliding_window_view(runs, min(SEED_WINDOW, len(runs)))
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    if len(np.unique(runs[places])) < len(places):  # repeating text holds the same seed again and again
        last: dict[int, int] = {}
        kept = []
        for place, value in zip(places.tolist(), runs[places].tolist()):
            if place - last.get(value, -SEED_WINDOW) >= SEED_WINDOW:
                last[value] = place
                kept.append(place)
        places = np.array(kept)
    return runs[places], places


def seeds(docs: DataFrame) -> DataFrame:
    """`seed`, `doc_id`, `place` and `first`, whether it is the seed's first place in its document."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in byte_slices(batch, "text"):
                texts = [text.lower().split() for text in rows["text"]]
                hashes, start, out = word_hashes([word for words in texts for word in words]), 0, []
                for doc_id, words in zip(rows["doc_id"], texts):
                    own, start = hashes[start : start + len(words)], start + len(words)
                    if len(own) < MIN_WORDS:
                        continue
                    values, places = seed_places(own)
                    first = np.zeros(len(values), bool)
                    first[np.unique(values, return_index=True)[1]] = True
                    out.append((np.full(len(values), doc_id), values.view(np.int64), places, first))
                if out:
                    columns = [np.concatenate(x) for x in zip(*out)]
                    yield pd.DataFrame(dict(zip(("doc_id", "seed", "place", "first"), columns)))

    return docs.mapInPandas(found, "doc_id long, seed long, place int, first boolean")


class BestBefore:
    """A Fenwick tree over places: the best value at any place before a given one."""

    def __init__(self, size: int) -> None:
        self.best = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, value: float, seed: int) -> None:
        place += 1
        while place < len(self.best):
            if self.best[place][0] < value:
                self.best[place] = (value, seed)
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        best = (float("-inf"), -1)
        while place > 0:
            best = max(best, self.best[place])
            place -= place & -place
        return best


def chains(places: list[int], source_places: list[int], gap_cost: float = GAP_COST) -> list[list[int]]:
    """Group matches into chains whose places rise in both texts.

    Each match is worth its five words; a step costs `gap_cost`
    for every word it skips in either text. Returns the matches of each chain, best chains first,
    cut wherever a step skips more than fifty words.
    """
    order = sorted(range(len(places)), key=lambda i: (places[i], -source_places[i]))
    ranks = sorted(set(source_places))
    tree, worth, previous = BestBefore(len(ranks)), [0.0] * len(places), [-1] * len(places)
    waiting: list[int] = []
    for i in order:
        while waiting and places[waiting[0]] < places[i]:
            j = waiting.pop(0)
            tree.put(bisect_left(ranks, source_places[j]), worth[j] + gap_cost * (places[j] + source_places[j]), j)
        reached, j = tree.before(bisect_left(ranks, source_places[i]))
        gain = reached - gap_cost * (places[i] + source_places[i])
        worth[i] = SEED_WORDS + max(gain, 0.0)
        previous[i] = j if gain > 0 else -1
        waiting.append(i)
    used, out = set(), []
    for i in sorted(order, key=lambda i: -worth[i]):
        chain: list[int] = []
        while i >= 0 and i not in used:
            used.add(i)
            if chain and max(places[chain[-1]] - places[i], source_places[chain[-1]] - source_places[i]) > MAX_GAP:
                out.append(chain[::-1])
                chain = []
            chain.append(i)
            i = previous[i]
        if chain:
            out.append(chain[::-1])
    return out


def known_stretches(places: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of fifty words or more in which every seed stands in other documents too.

    `places` are those of such seeds, in order. Neighbouring seeds of a text are
    at most twelve words apart, or twice that in repeating text, where a seed
    counts once within twelve words; a wider step passes a seed of its own.
    """
    parts = np.split(places, np.flatnonzero(np.diff(places) >= 2 * SEED_WINDOW) + 1)
    ends = [(max(int(p[0]) - SEED_WINDOW + 1, 0), int(p[-1]) + 2 * SEED_WINDOW + SEED_WORDS - 2) for p in parts]
    return [(start, end) for start, end in ends if end - start >= MIN_WORDS]


def bridges(places: np.ndarray, sources: np.ndarray, source_places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of near seeds with different first holders, as hashes with both places.

    `places` rise. A seed's first holder and its place there tell it from all
    others, so the same two seeds have the same hash in every document.
    """
    holders = mixed(sources.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + source_places.astype(np.uint64))
    out = []
    for step in range(1, min(BRIDGE_STEPS, len(places) - 1) + 1):
        at = np.flatnonzero((sources[step:] != sources[:-step]) & (places[step:] - places[:-step] <= MAX_GAP))
        pairs = mixed(holders[at] * np.uint64(0x100000001B3) + holders[at + step])
        out.append((pairs.view(np.int64), places[at], places[at + step]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), places[:0], places[:0])


def within(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which stretches from `starts` to `ends` lie in one of the spans."""
    if not spans:
        return np.zeros(len(starts), bool)
    firsts, lasts = np.array(sorted(spans)).T
    before = np.searchsorted(firsts, starts, "right") - 1
    return (before >= 0) & (np.maximum.accumulate(lasts)[before] >= ends)


CHAIN_COLUMNS = (
    "doc_id long, start int, end int, source_id long, source_start int, source_end int, "
    "places array<int>, source_places array<int>, bridges array<long>"
)
CHAIN_NAMES = [column.split()[0] for column in CHAIN_COLUMNS.split(", ")]


def chain_rows(doc_id: int, source_id: int, places: list[int], source_places: list[int], gap_cost: float = GAP_COST) -> Iterator[tuple]:
    """Chains of at least two matches over at least sixteen words, with margins to align."""
    for chain in chains(places, source_places, gap_cost):
        own, other = [places[i] for i in chain], [source_places[i] for i in chain]
        if own[-1] - own[0] >= MIN_CHAIN_SPAN - SEED_WORDS:
            ends = max(own[0] - MARGIN, 0), own[-1] + SEED_WORDS + MARGIN
            source_ends = max(other[0] - MARGIN, 0), other[-1] + SEED_WORDS + MARGIN
            yield doc_id, *ends, source_id, *source_ends, own, other, []


def chained(links: DataFrame) -> DataFrame:
    """Chains of a document's seeds in each first holder, and known stretches.

    A known stretch has its own document as source, and its bridges with the
    places of their first and second seeds. Bridges next to or within a chain
    are left out: its alignment reaches as far.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, *seeds in batch[["doc_id", "sources", "places", "source_places"]].itertuples(index=False):
                order = np.argsort(seeds[1], kind="stable")
                sources, places, source_places = (np.asarray(x)[order] for x in seeds)
                by_source, found = np.argsort(sources, kind="stable"), []
                for part in np.split(by_source, np.flatnonzero(np.diff(sources[by_source])) + 1):
                    source_id = int(sources[part[0]])
                    if source_id != doc_id and len(part) > 1:
                        found.extend(chain_rows(doc_id, source_id, places[part].tolist(), source_places[part].tolist()))
                rows.extend(found)
                pairs, firsts, seconds = bridges(places, sources, source_places)
                new = np.flatnonzero(~within(firsts, seconds, [(row[6][0] - SEED_WINDOW, row[6][-1] + SEED_WINDOW) for row in found]))
                new = new[np.argsort(firsts[new], kind="stable")]
                for start, end in known_stretches(places):
                    own = new[slice(*np.searchsorted(firsts[new], (start, end)))]
                    own = own[seconds[own] < end]
                    rows.append((doc_id, start, end, doc_id, start, end, firsts[own], seconds[own], pairs[own]))
            yield pd.DataFrame(rows, columns=CHAIN_NAMES)

    return links.mapInPandas(found, CHAIN_COLUMNS)


def bridged(known: DataFrame) -> DataFrame:
    """Chains of the seeds that known stretches share with the first document that holds both seeds of a bridge."""
    zipped = F.explode(F.arrays_zip("bridges", "places", "source_places")).alias("pair")
    pairs = known.select("doc_id", zipped).select(F.col("pair.bridges").alias("bridge"), "doc_id", F.array("pair.places", "pair.source_places").alias("places"))
    earliest = stored(
        pairs.groupBy("bridge")
        .agg(F.min("doc_id").alias("source_id"), F.min_by("places", "doc_id").alias("source_places"), F.max("doc_id").alias("last_id"))
        .where("last_id > source_id")
        .drop("last_id")
    )
    links = (
        pairs.join(earliest, "bridge")
        .where("doc_id > source_id")
        .groupBy("doc_id", "source_id")
        .agg(F.flatten(F.collect_list("places")).alias("places"), F.flatten(F.collect_list("source_places")).alias("source_places"))
    )

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, source_id, places, source_places in batch[["doc_id", "source_id", "places", "source_places"]].itertuples(index=False):
                matches = sorted(set(zip(places.tolist(), source_places.tolist())))
                rows.extend(chain_rows(doc_id, source_id, *(list(x) for x in zip(*matches)), BRIDGE_GAP_COST))
            yield pd.DataFrame(rows, columns=CHAIN_NAMES)

    return links.mapInPandas(found, CHAIN_COLUMNS)


def long_runs(excerpts: DataFrame) -> DataFrame:
    """`run`, a hash of every fifty words in a row, with its `doc_id` and `place`.

    Runs within an exact copy of an earlier passage, `copy_starts` and
    `copy_ends`, are left out: an earlier document holds them.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in byte_slices(batch, "words"):
                texts = [words.encode().split(b" ") for words in rows["words"]]
                hashes, at, out = word_hashes([word for words in texts for word in words]), 0, []
                for doc_id, start, words, *copies in zip(rows["doc_id"], rows["start"], texts, rows["copy_starts"], rows["copy_ends"]):
                    own, at = hashes[at : at + len(words)], at + len(words)
                    if len(own) < MIN_WORDS:
                        continue
                    new = np.ones(len(own) - MIN_WORDS + 1, bool)
                    for first, end in zip(*(() if x is None else x for x in copies)):
                        new[max(first - start, 0) : max(end - start - MIN_WORDS + 1, 0)] = False
                    if new.any():
                        runs = run_hashes(own, MIN_WORDS)[new]
                        out.append((runs.view(np.int64), np.full(len(runs), doc_id), start + np.flatnonzero(new)))
                if out:
                    yield pd.DataFrame(dict(zip(("run", "doc_id", "place"), (np.concatenate(x) for x in zip(*out)))))

    return excerpts.mapInPandas(found, "run long, doc_id long, place int")


def copied_passages(runs: DataFrame) -> DataFrame:
    """Stretches of which every fifty words in a row stand in one earlier document,
    the first that holds them."""
    earliest = stored(
        runs.groupBy("run")
        .agg(F.min("doc_id").alias("source_id"), F.min_by("place", "doc_id").alias("source_place"), F.max("doc_id").alias("last_id"))
        .where("last_id > source_id")
        .drop("last_id")
    )
    links = (
        runs.join(earliest, "run")
        .where("doc_id > source_id")
        .groupBy("doc_id", "source_id")
        .agg(F.collect_list("place").alias("places"), F.collect_list("source_place").alias("source_places"))
    )

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, source_id, at, source_at in batch[["doc_id", "source_id", "places", "source_places"]].itertuples(index=False):
                places, index = np.unique(at, return_index=True)
                for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > 1) + 1):
                    first, last = part[0], part[-1]
                    rows.append((doc_id, places[first], places[last] - places[first] + MIN_WORDS, source_id, source_at[index[first]], 1.0))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_words", "source_id", "source_start", "identity"])

    return links.mapInPandas(found, PASSAGE_COLUMNS)


def gap_matches(a: list[str], b: list[str]) -> Iterator[int]:
    """Places in `a` of the words that align with equal words of `b`."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    yield from range(head)
    yield from range(len(a) - tail, len(a))
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if len(a) > 1 and len(b) > 1:
        for at, _, size in SequenceMatcher(None, a, b, False).get_matching_blocks():
            yield from range(head + at, head + at + size)


def aligned(a: list[str], b: list[str], places: list[int], source_places: list[int]) -> np.ndarray:
    """Which words of `a` align with equal words of `b`, along a chain of matches."""
    same, at, other = np.zeros(len(a), bool), 0, 0
    for place, source_place in zip([*places, len(a)], [*source_places, len(b)]):
        if place >= at and source_place >= other:
            if place > at and source_place > other:
                same[[at + i for i in gap_matches(a[at:place], b[other:source_place])]] = True
            at, other = place, source_place
        end = min(place + SEED_WORDS, len(a))
        if end > at:
            same[at:end] = True
            other += end - at
            at = end
    return same


def passages_in(same: np.ndarray) -> list[tuple[int, int]]:
    """Runs of fifty words or more of which at least eight in ten align.

    An aligned word counts 1 and another -4, so a run with a sum above 0 has
    that share. A run ends where its sum was highest, once it falls to 0 or by
    the worth of ten words that do not align.
    """
    if same.all():
        return [(0, len(same))] if len(same) >= MIN_WORDS else []
    penalty = MIN_IDENTITY / (1 - MIN_IDENTITY)
    out, total, best, start, end = [], 0.0, 0.0, 0, 0
    for i, hit in enumerate(same.tolist()):
        total += 1 if hit else -penalty
        if total >= best and hit:
            best, end = total, i + 1
        elif total <= 0 or best - total >= 10 * penalty:
            out.append((start, end))
            total, best, start, end = 0.0, 0.0, i + 1, i + 1
    out.append((start, end))
    return [(start, end) for start, end in out if end - start >= MIN_WORDS]


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least fifty words that a document has from one with a smaller id.

    Returns one row per passage: `doc_id`, `start` and `n_words` (in words from
    0), `source_id`, `source_start` (about where the passage lies in the source)
    and `identity`, the share of its words that align. Letter case A-Z does not
    count. Null and short texts have no passages, nor have rows without an id.
    Only the id and the text are read.

    Seeds are joined to the first document that holds them, not to each other,
    so a passage in many documents costs one link for each. Matches with one
    source are chained, and the words around each chain are aligned. The seeds
    of a copied passage may each stand first in another document. So where all
    seeds are known, pairs of near seeds with different first holders are
    joined to the first document that holds both, and every fifty words in a
    row are looked up as a whole.
    """
    rows = documents_of(docs, id_col, text_col).where("doc_id IS NOT NULL")
    every = seeds(rows)
    # Written first, so that both sides of the join are shuffled for it and a very common seed can be split.
    earliest = stored(
        every.where("first")
        .groupBy("seed")
        .agg(F.min("doc_id").alias("source_id"), F.min_by("place", "doc_id").alias("source_place"), F.max("doc_id").alias("last_id"))
        .where("last_id > source_id")
        .drop("last_id")
    )
    links = (
        every.join(earliest, "seed")
        .groupBy("doc_id")
        .agg(*(F.collect_list(c).alias(f"{c.removesuffix('_id')}s") for c in ("source_id", "place", "source_place")))
        .where(F.size("places") > 1)
    )
    found = stored(chained(links))
    found = found.union(stored(bridged(found.where("doc_id = source_id"))))
    own, other = ["doc_id", "start", "end"], ["source_id", "source_start", "source_end"]
    known = (F.col("doc_id") == F.col("source_id")).alias("known")
    wanted = found.select(*own, known).union(found.select(*other, known)).groupBy(own).agg(F.max("known").alias("known"))
    words = F.filter(F.split(F.lower(F.col("text").cast("string")), WHITE_SPACE), lambda word: word != "")
    excerpt = F.array_join(F.slice(words, F.col("start") + 1, F.col("end") - F.col("start")), " ")
    excerpts = stored(rows.join(wanted, "doc_id").select(*own, "known", excerpt.alias("words")))
    words_of = excerpts.drop("known")
    pairs = found.where(~known).join(words_of, own).join(words_of.toDF(*other, "source_words"), other)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                a, b = row.words.split(" "), row.source_words.split(" ")
                same = aligned(a, b, [p - row.start for p in row.places], [p - row.source_start for p in row.source_places])
                nearest = row.source_places[0] - row.places[0]
                for start, end in passages_in(same):
                    at = row.start + start
                    other = at + nearest - row.source_start
                    exact = other >= 0 and a[start:end] == b[other : other + end - start]
                    out.append((row.doc_id, at, end - start, row.source_id, max(at + nearest, 0), float(same[start:end].mean()), exact))
            yield pd.DataFrame(out, columns=["doc_id", "start", "n_words", "source_id", "source_start", "identity", "exact"])

    similar = stored(pairs.mapInPandas(compared, f"{PASSAGE_COLUMNS}, exact boolean"))
    copies = (
        similar.where("exact")
        .select("doc_id", "start", (F.col("start") + F.col("n_words")).alias("end"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("copy_starts"), F.collect_list("end").alias("copy_ends"))
    )
    runs = long_runs(excerpts.where("known").join(copies, "doc_id", "left"))
    passages = similar.drop("exact").union(copied_passages(runs))
    # Both ways may find a passage; one that lies within another from the same source says nothing new.
    before = Window.partitionBy("doc_id", "source_id").orderBy("start", F.desc("n_words"), F.desc("identity")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n_words")
    return passages.withColumn("reached", F.max(end).over(before)).where(F.col("reached").isNull() | (end > F.col("reached"))).drop("reached")


_WORD = re.compile(rb"[^ \t-\r]+")


def without_spans(text: bytes, starts: list[int], sizes: list[int]) -> str:
    """A text without some runs of words; spaces between the other words stay."""
    drop = np.zeros(len(text.split()) + 1, bool)
    for start, size in zip(starts, sizes):
        drop[start : start + size] = True
    out, kept_from = [], 0
    for i, word in enumerate(_WORD.finditer(text)):
        if drop[i]:
            out.append(text[kept_from : word.start()] if kept_from <= word.start() else b"")
            kept_from = word.end()
    out.append(text[kept_from:])
    return re.sub(rb"[ \t-\r]*\n[ \t-\r]*|[ \t-\r]{2,}", lambda m: b"\n" if b"\n" in m[0] else b" ", b"".join(out)).strip().decode("utf-8", "replace")


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """Remove from every document the passages that an earlier one holds.

    The first document keeps its passage. Documents with nothing left go;
    those without a shared passage stay exactly as they are.
    """
    spans = (
        shared_passages(docs)
        .groupBy(F.col("doc_id").alias("span_id"))
        .agg(F.collect_list("start").alias("span_starts"), F.collect_list("n_words").alias("span_sizes"))
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, a, b) for t, a, b in zip(texts, starts, sizes)], dtype=object)

    rows = docs.select(F.col("doc_id").alias("own_id"), F.struct(*docs.columns).alias("document"))
    joined = rows.join(spans, F.col("own_id") == F.col("span_id"), "left")
    changed = joined.where("span_id IS NOT NULL").withColumn(
        "left_text", cut(F.col("document.text").cast("binary"), "span_starts", "span_sizes")
    )
    whole = joined.where("span_id IS NULL").select("document.*")
    return whole.union(with_text(changed.where("left_text != ''"), docs, F.col("left_text")))
