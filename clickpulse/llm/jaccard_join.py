"""Documents that share most of their word shingles, found by a join of grouped prefixes.

Shingles are put in one order for the whole corpus, rare ones first. Two similar
sets must then share a shingle among the first few of each, its prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.columns import byte_slices, documents_of, key_groups, mixed, word_hashes
from clickpulse.llm.components import connected_components
from clickpulse.llm.tables import small_batches, stored

SHINGLE_WORDS = 4
PERCENT = 85
# Counters of the table that tells rare shingles from common ones, and how many go in a row.
COUNTERS, COUNTERS_A_ROW = 1 << 22, 1 << 16
SKETCH_BITS = 512
# Bits of the table that tells which documents take part in a comparison, and how many go in a row.
ID_BITS, ID_BITS_A_ROW = 1 << 25, 1 << 15
# A list with more likely pairs than this for each of its members is dense.
PAIRS_A_MEMBER = 4


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order of value."""
    split = [text.lower().split() for text in texts]
    hashes, start = word_hashes([word for own in split for word in own]), 0
    for own in split:
        part, start = hashes[start : start + len(own)], start + len(own)
        size = min(words, len(part))
        runs = np.full(max(len(part) - size + 1, 0) if size else 0, size, np.uint64)
        for i in range(size):
            runs = runs * np.uint64(0x100000001B3) + part[i : i + len(runs)]
        yield np.unique(mixed(runs))


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How common shingles are, on a scale of half doublings, by their hash's place in a table of fixed size.

    Shingles that meet in a counter pass for more common than they are. That
    costs time where the corpus is far larger than the table, but no links.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for rows in byte_slices(batch, "text"):
                places, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(rows["text"], words)]) % COUNTERS, return_counts=True)
                counts[places.astype(np.int64)] += n.astype(np.uint32)
        for part in range(COUNTERS // COUNTERS_A_ROW):
            own = counts[part * COUNTERS_A_ROW : (part + 1) * COUNTERS_A_ROW]
            if own.any():
                yield pd.DataFrame({"part": [part], "counts": [own.tobytes()]})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        for part, total in totals.items():
            yield pd.DataFrame({"part": [part], "levels": [np.floor(2 * np.log2(total + 1.0)).astype(np.uint8).clip(0, 63).tobytes()]})

    levels = np.zeros(COUNTERS, np.uint8)
    parts = docs.mapInPandas(counted, "part int, counts binary").repartition("part").mapInPandas(added, "part int, levels binary")
    for row in parts.collect():  # as many bytes as there are counters
        levels[row["part"] * COUNTERS_A_ROW : (row["part"] + 1) * COUNTERS_A_ROW] = np.frombuffer(row["levels"], np.uint8)
    return levels


def prefix_size(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many shingles may be missing from a similar set, and one more."""
    return n - -(-percent * n // 100) + 1


def sketch(values: np.ndarray) -> bytes:
    """A bit for each value by its hash, set if an odd number of values have it.
    Two sketches differ in no more bits than their sets in values."""
    bits = np.bincount((mixed(values) % SKETCH_BITS).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, prefix_key long, prefix array<long>, sketch binary"


def set_features(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set size, two hashes of its whole set, and its prefix with a hash and a sketch."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, words))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in byte_slices(batch, "text"):
                out = []
                for doc_id, own in zip(rows["doc_id"], shingle_sets(rows["text"], words)):
                    level = levels.value[(own % COUNTERS).astype(np.int64)].astype(np.uint64)
                    ordered = (level << np.uint64(57)) | (own >> np.uint64(7))
                    size = prefix_size(len(own), percent) if len(own) else 0
                    prefix = np.sort(np.partition(ordered, size - 1)[:size]) if size else ordered
                    sums = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in (own, mixed(own), mixed(prefix))]
                    out.append((doc_id, len(own), *sums, prefix.view(np.int64), sketch(prefix)))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in FEATURES.split(", ")])

    return docs.mapInPandas(found, FEATURES)


def list_pairs(groups: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int, labels: np.ndarray | None) -> tuple[np.ndarray, bool]:
    """Pairs of groups from one list that may be similar, and whether these are all.

    The groups share a shingle of their prefixes. Their sizes must be close, and
    their prefixes have enough in common for the overlap that a similar pair
    needs, as far as their sketches tell. With `labels`, only pairs of groups
    with different labels count, and all are returned. Without, a dense list gives
    only each group's most similar ones.
    """
    order = np.argsort(sizes, kind="stable")
    groups, sizes, sketches = groups[order], sizes[order], sketches[order]
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    prefixes = prefix_size(sizes, percent)
    pairs, all_pairs, most = [], True, PAIRS_A_MEMBER * len(groups)
    kept = 0
    for i, end in enumerate(ends.tolist()):
        if end <= i + 1:
            continue
        others = slice(i + 1, end)
        apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        common = (prefixes[others] + prefixes[i] - apart) // 2
        needed = -(-percent * (sizes[others] + sizes[i]) // (100 + percent))
        near = common >= needed - (sizes[others] - prefixes[others])
        if labels is not None:
            near &= labels[order][others] != labels[order][i]
        found = np.flatnonzero(near)
        if labels is None and len(found) > PAIRS_A_MEMBER and kept + len(found) > most:
            all_pairs = False
            found = found[np.argsort(apart[found], kind="stable")[:PAIRS_A_MEMBER]]
        kept += len(found)
        pairs.append(np.stack([np.full(len(found), groups[i]), groups[i + 1 + found]], axis=1))
    return (np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)), all_pairs


def group_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs `a`, `b` of groups that may be similar, from rows `shingle`, `group_id`,
    `size`, `sketch` and perhaps `label`. A row without a pair names a dense list."""
    labelled = "label" in postings.columns

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in key_groups(batches, "shingle"):
            shingle, groups, sizes = (frame[c].to_numpy() for c in ("shingle", "group_id", "size"))
            sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint64).reshape(len(frame), -1)
            labels = frame["label"].to_numpy() if labelled else None
            first = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
            pairs, dense = [np.zeros((0, 2), np.int64)], []
            for start, end in zip(first, np.r_[first[1:], len(shingle)]):
                own = slice(start, end)
                found, whole = list_pairs(groups[own], sizes[own], sketches[own], percent, labels[own] if labelled else None)
                pairs.append(found)
                dense += [] if whole else [shingle[start]]
            both = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
            yield pd.DataFrame({"a": both[:, 0], "b": both[:, 1], "dense": pd.array([None] * len(both), "Int64")})
            if dense:
                yield pd.DataFrame({"a": 0, "b": 0, "dense": pd.array(dense, "Int64")})

    ordered = postings.repartition("shingle").sortWithinPartitions("shingle")
    return ordered.mapInPandas(compared, "a long, b long, dense long")


def id_place() -> Column:
    """The bit of a document in the table of those compared."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))


def id_table(ids: DataFrame) -> np.ndarray:
    """A bit for each place, set if a document of `ids` has it."""
    rows = ids.select(id_place().alias("place")).groupBy(F.expr(f"place div {ID_BITS_A_ROW}").alias("part"))
    table = np.zeros(ID_BITS // 8, np.uint8)
    for row in rows.agg(F.bitmap_construct_agg(F.col("place") % ID_BITS_A_ROW).alias("bits")).collect():  # four megabytes at most
        start = row["part"] * ID_BITS_A_ROW // 8
        table[start : start + ID_BITS_A_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def similar_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs `a`, `b` of documents whose whole shingle sets are similar.

    Texts stay where they are read. Only the sets of documents in a pair are sent
    on, and those of the few others that share a bit of the id table with one.
    """
    table = docs.sparkSession.sparkContext.broadcast(id_table(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["place"].to_numpy()
            paired = table.value[place >> 3] >> (place & 7).astype(np.uint8) & 1
            for rows in byte_slices(batch[paired == 1], "text"):
                sets = [own.tobytes() for own in shingle_sets(rows["text"], words)]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "shingles": pd.Series(sets, dtype=object)})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same = []
            for one, other in zip(batch["own"], batch["others"]):
                x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                same.append(100 * common >= percent * (len(both) - common))
            yield batch.loc[same, ["a", "b"]]

    sets = docs.withColumn("place", id_place()).mapInPandas(found, "doc_id long, shingles binary")
    both = pairs.join(sets.toDF("a", "own"), "a").join(sets.toDF("b", "others"), "b")
    return both.mapInPandas(compared, "a long, b long")


def similar_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents linked by steps between sets of word shingles of which at
    least `percent` of a hundred are common to both.

    Returns `doc_id`, `n_shingles` (the size of its set of distinct shingles) and `component_id`, the
    smallest id of the group. Letters A-Z count as lower case. A text with fewer
    words than a shingle is one shingle; null, empty and blank texts have none
    and are linked with nothing. Rows without an id are left out, repeated rows
    are kept, and rows of one id count as one document. Other columns take no
    part; an empty table gives no rows.

    Equal sets count once. Sets with the same prefix and size form a group; groups
    that share a shingle of their prefixes are compared by size and sketch, and
    the members of likely pairs by their whole sets. In dense groups of near
    copies only the most similar are compared at first. Once those are linked, what is left
    are pairs from different components.
    """
    small_batches(docs.sparkSession)
    rows = documents_of(docs, id_col, text_col).where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("long"))
    features = stored(set_features(rows, words, percent))
    shared = features.where("n_shingles > 0")
    classes = shared.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    one_each = shared.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    groups = one_each.groupBy("prefix_key", F.col("n_shingles").alias("size")).agg(
        F.min("doc_id").alias("group_id"), F.min_by(F.struct("prefix", "sketch"), "doc_id").alias("first"), F.count_distinct("doc_id").alias("members")
    )
    groups = stored(groups.select("group_id", "prefix_key", "size", "first.prefix", "first.sketch", "members"))
    members = one_each.select("doc_id", "prefix_key", F.col("n_shingles").alias("size")).join(
        groups.where("members > 1").select("group_id", "prefix_key", "size"), ["prefix_key", "size"]
    ).select("group_id", "doc_id").distinct()

    every = groups.select("group_id", F.explode("prefix").alias("shingle"))
    again = every.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1").drop("n")
    postings = stored(again.join(groups.select("group_id", "size", "sketch"), "group_id"))
    found = stored(group_pairs(postings, percent))
    likely = found.where("dense IS NULL").select("a", "b").distinct()
    first = likely.union(members.where("group_id != doc_id").toDF("a", "b"))
    links = stored(similar_pairs(stored(first), rows, words, percent))

    # What the first links leave open: other pairs of dense lists, and other members of groups.
    linked = connected_components(links)
    label = lambda of: F.coalesce("component", of).alias("label")
    dense = postings.join(found.where("dense IS NOT NULL").select(F.col("dense").alias("shingle")).distinct(), "shingle")
    dense = dense.join(linked, F.col("group_id") == F.col("node"), "left").select(*postings.columns, label("group_id"))
    open_pairs = stored(group_pairs(dense, percent).select("a", "b").distinct())
    named = members.join(linked, F.col("doc_id") == F.col("node"), "left").select("group_id", "doc_id", label("doc_id"))
    alone = lambda side: F.coalesce(f"{side}_id", side)
    of = lambda side: named.toDF(side, f"{side}_id", f"{side}_label")
    within = named.select("group_id").distinct().select(F.col("group_id").alias("a"), F.col("group_id").alias("b"))
    grouped = likely.union(open_pairs).union(within).join(of("a"), "a", "left").join(of("b"), "b", "left")
    grouped = grouped.where("a_id IS NOT NULL OR b_id IS NOT NULL").where("NOT (a_label <=> b_label)")
    rest = grouped.select(F.least(alone("a"), alone("b")).alias("a"), F.greatest(alone("a"), alone("b")).alias("b"))
    more = similar_pairs(stored(open_pairs.union(rest).where("a != b").distinct()), rows, words, percent)
    components = connected_components(linked.union(more))

    class_of = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component_id")
    )
    sets = features.select("doc_id", "n_shingles", *(F.when(F.col("n_shingles") > 0, F.col(c)).alias(c) for c in ("set_a", "set_b")))
    return sets.join(class_of, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
