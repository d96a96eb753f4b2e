"""Near-duplicate documents by SimHash fingerprints and an anchor-point covering."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.columns import documents_of, key_groups
from clickpulse.llm.components import connected_components
from clickpulse.sources.tables import ensure_checkpoint_dir

HASH_SEED = 42

# The binary Golay code of length 23: 4,096 words, and every 23-bit number is
# within 3 bits of exactly one of them.
GOLAY_GENERATOR = 0b110001110101
HALF_BITS = 23
COVERING_RADIUS = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: bit i is 1 if more than half of the hashes of its
    word shingles, repeats included, have it set. No words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and its 64-bit fingerprint as a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.int64)})

    rows = documents_of(docs, id_col, text_col)
    return rows.mapInPandas(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


@cache
def anchor_words() -> np.ndarray:
    """The 4,096 words of the covering code."""
    words = np.zeros(1, np.uint32)
    for shift in range(HALF_BITS - GOLAY_GENERATOR.bit_length() + 1):
        words = np.concatenate([words, words ^ np.uint32(GOLAY_GENERATOR << shift)])
    return np.sort(words)


def anchors_near(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor that a fingerprint must be compared at.

    An anchor is a pair of code words, one for each of the two lowest 23-bit
    parts of a fingerprint. The anchor within the covering radius of both parts
    is the fingerprint's home. A fingerprint that differs from another in at
    most `max_bits` bits lies within that radius plus those bits of the
    other's home, so the two always meet there.

    Returns positions in `prints`, anchor numbers and whether it is the home.
    """
    code, mask = anchor_words(), np.uint64((1 << HALF_BITS) - 1)
    rows, anchors, homes = [], [], []
    for start in range(0, len(prints), 1024):
        part = prints[start : start + 1024].astype(np.int64).view(np.uint64)
        beyond = []
        for shift in (0, HALF_BITS):
            bits = ((part >> np.uint64(shift)) & mask).astype(np.uint32)
            away = np.bitwise_count(bits[:, None] ^ code[None, :]).astype(np.int16) - COVERING_RADIUS
            row, word = np.nonzero(away <= max_bits)
            extra = np.maximum(away[row, word], 0)
            first = np.searchsorted(row, np.arange(len(part) + 1))
            beyond.append((word, extra, first))
        (word_a, extra_a, first_a), (word_b, extra_b, first_b) = beyond
        for i in range(len(part)):
            a, b = slice(first_a[i], first_a[i + 1]), slice(first_b[i], first_b[i + 1])
            spent = extra_a[a][:, None] + extra_b[b][None, :]
            x, y = np.nonzero(spent <= max_bits)
            rows.append(np.full(len(x), start + i))
            anchors.append(word_a[a][x] * len(code) + word_b[b][y])
            homes.append(spent[x, y] == 0)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return np.concatenate(rows), np.concatenate(anchors), np.concatenate(homes)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within `max_bits` bits of each other,
    one fewer than there are members in each connected set."""
    left, links = prints, []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                frontier += list(found)
                left = left[~near]
    return links


class Joined:
    """Sets of fingerprints that a task has already linked."""

    def __init__(self, most: int = 1_000_000) -> None:
        self.parent: dict[int, int] = {}
        self.most = most

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x

    def add(self, a: int, b: int) -> bool:
        """Join two sets; false if they were one already. Forgetting sets only
        repeats links."""
        if len(self.parent) > self.most:
            self.parent.clear()
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints of `prints` which
    differ in at most `max_bits` bits.

    Dense groups are reduced to spanning links where they are found, so the
    links grow with the fingerprints, not with the pairs.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 8192):
                values = batch["fingerprint"].to_numpy()[start : start + 8192]
                row, anchor, home = anchors_near(values, max_bits)
                yield pd.DataFrame({"anchor": anchor.astype(np.int32), "fingerprint": values[row], "home": home})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        joined = Joined()
        for frame in key_groups(batches, "anchor"):
            anchor, values, home = (frame[c].to_numpy() for c in ("anchor", "fingerprint", "home"))
            first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            size = np.diff(np.r_[first, len(anchor)])
            used = (size > 1) & np.logical_or.reduceat(home, first)
            links = [
                link
                for start, n in zip(first[used], size[used])
                for link in spanning_links(values[start : start + n], max_bits)
                if joined.add(*link)
            ]
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    spread_rows = prints.select("fingerprint").mapInPandas(spread, "anchor int, fingerprint long, home boolean")
    sorted_rows = spread_rows.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_rows.mapInPandas(compared, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `max_bits` bits.

    Returns `doc_id`, `fingerprint` (16 hexadecimal digits) and
    `component_id`, the smallest document id of the group. A document alone is
    its own group. Null and empty texts have fingerprint zero and are linked
    like any other; an empty table gives no rows. Only the id and text columns
    are read, and repeated rows are kept.

    Equal fingerprints are first reduced to one, so a large group of copies
    costs no more than its rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = near_links(classes, max_bits).distinct()
    named = links.join(classes.toDF("a", "a_id"), "a").join(classes.toDF("b", "b_id"), "b").select("a_id", "b_id")
    groups = connected_components(named)
    labelled = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
