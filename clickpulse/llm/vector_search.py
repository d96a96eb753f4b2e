"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 8192
QUERY_ROWS = 8192
LISTS = 2


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors as whole numbers floor(scale * x); vectors that are null,
    or hold a null or a value that is not finite, are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("vector"),
    )


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each row of `queries`, the `k` other rows of `vectors` with the highest
    inner products of floor(scale * x), ties to the smaller id.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`. Vectors that are
    null, or hold nulls or values that are not finite, take no part; shorter
    ones count as ending in zeros. Fewer candidates than `k` give all of them,
    no candidates give no rows. Only the id and vector columns are read.

    A score is the sum of partial scores over parts of the dimensions, each a
    list of its own. First every query meets the rows of one cell and gathers the
    best entries of each list with their whole scores. The k-th best of those is a
    safe cutoff: the answer holds nothing lower. An entry that reaches it must
    reach an even share of it in at least one list. Then the query goes to all
    cells, which collect only the entries above that share and resolve
    their scores. Queries and rows meet in cells of bounded size, so neither
    side is ever held whole, and a row is copied once per block of queries.
    """
    rows = whole_vectors(vectors, scale, id_col, vector_col)
    asked = whole_vectors(queries, scale, id_col, vector_col)
    counted = [df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (rows, asked)]
    cells, blocks = ceil(counted[0][0] / CELL_ROWS) or 1, ceil(counted[1][0] / QUERY_ROWS) or 1
    width = max(counted[0][1] or 0, counted[1][1] or 0, 1)
    parts = [part for part in np.array_split(np.arange(width), LISTS) if len(part)]

    def scores_of(found: pd.DataFrame, asked: pd.DataFrame):
        """Ids of the cell's rows, and per query its partial scores by list."""
        ids, there = found["id"].to_numpy(), matrix(found["vector"], width)
        for start in range(0, len(asked), 128):
            some = asked.iloc[start : start + 128]
            wanted = matrix(some["vector"], width)
            partial = np.stack([wanted[:, part] @ there[:, part].T for part in parts])
            for i, query in enumerate(some.itertuples(index=False)):
                yield query, ids, partial[:, i]

    def safe_cutoffs(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        cutoffs = []
        for query, ids, partial in scores_of(found, asked):
            others = np.flatnonzero(ids != query.id)
            best = np.unique(np.concatenate([others[best_first(one[others], ids[others], k)] for one in partial]))
            whole = np.sort(partial[:, best].sum(axis=0))
            # With fewer than k entries seen, every score counts.
            cutoffs.append(whole[-k] if len(whole) >= k else -np.inf)
        return asked[["id", "vector"]].assign(cutoff=np.array(cutoffs, float))

    def over_cutoff(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        lists = []
        for query, ids, partial in scores_of(found, asked):
            share = query.cutoff / len(parts)
            open_ = np.flatnonzero((partial >= share).any(axis=0) & (ids != query.id))
            total = partial[:, open_].sum(axis=0)
            best = best_first(total, ids[open_], k)
            best = best[total[best] >= query.cutoff]
            lists.append((np.full(len(best), query.id), ids[open_[best]], total[best]))
        columns = [np.concatenate([x[i] for x in lists]) if lists else np.zeros(0) for i in range(3)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns))).astype("int64")

    def placed(rows: DataFrame, name: str, count: int) -> DataFrame:
        return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))

    def copied(rows: DataFrame, name: str, count: int) -> DataFrame:
        return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))

    in_cells = placed(rows, "cell", cells)
    first = placed(asked, "cell", cells).groupBy("cell").cogroup(in_cells.groupBy("cell"))
    known = first.applyInPandas(safe_cutoffs, "id long, vector array<double>, cutoff double")
    everywhere = copied(placed(known, "block", blocks), "cell", cells).groupBy("block", "cell")
    met = everywhere.cogroup(copied(in_cells, "block", blocks).groupBy("block", "cell"))
    best = met.applyInPandas(over_cutoff, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
