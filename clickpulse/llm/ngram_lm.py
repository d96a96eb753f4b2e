"""Log-probabilities of documents under a word-pair model with deleted interpolation."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.columns import mixed, word_hashes
from clickpulse.llm.tables import stored

CHUNK_BYTES = 1 << 23
END = np.uint64(0xE0D0E0D0E0D0E0D0)
PAIR = np.uint64(1)
TUNED, KEPT, HELD_OUT = 0, 1, 2
EM_ROUNDS = 100
STEPS_PER_DOUBLING = 8
NEVER = -9999
SIZES = ["n_words", "n_tokens", "n_kept_words", "n_kept_tokens"]


def grams(texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words and of the word pairs of some texts in a row, and the
    number of tokens of each text.

    Every text ends with an end token, which is also what its first word
    follows. Word keys are even and pair keys odd.
    """
    split = [text.lower().split() for text in texts]
    sizes = np.array([len(words) + 1 for words in split], np.int64)
    tokens = np.full(sizes.sum(), END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(sizes) - 1] = False
    tokens[inside] = word_hashes([word for words in split for word in words])
    tokens &= ~PAIR
    before = np.concatenate([[END & ~PAIR], tokens[:-1]])[: len(tokens)]
    pairs = mixed(mixed(before) + tokens) | PAIR
    return tokens, pairs, sizes


def shelf_of(keys: np.ndarray, shelves: int) -> np.ndarray:
    """Keys are shared out to shelves by their high bits, so sorted keys stay together."""
    return ((keys >> np.uint64(32)) * np.uint64(shelves)) >> np.uint64(32)


def asked_counts(chunk: pd.DataFrame, shelves: int) -> pd.DataFrame:
    """The distinct keys of a chunk of texts with their counts, one row per shelf."""
    tokens, pairs, _ = grams(chunk["text"])
    keys, counts = np.unique(np.concatenate([tokens, pairs]), return_counts=True)
    edges = np.searchsorted(shelf_of(keys, shelves), np.arange(shelves + 1))
    rows = [
        (shelf, keys[a:b].tobytes(), counts[a:b].astype("<u4").tobytes())
        for shelf, (a, b) in enumerate(zip(edges, edges[1:]))
        if b > a
    ]
    out = pd.DataFrame(rows, columns=["shelf", "keys", "counts"])
    return out.assign(chunk=chunk["chunk"].iloc[0], kind=chunk["kind"].iloc[0])


def totalled(shelf: pd.DataFrame) -> pd.DataFrame:
    """Answer every chunk that asked with the totals of its keys, in its order.

    `total` is over all texts to learn from, `kept` over those not used for
    tuning. The numbers of distinct words and of tokens stand on the first row.
    """
    shelf = shelf.sort_values("chunk", ignore_index=True)
    keys = [np.frombuffer(x, np.uint64) for x in shelf["keys"]]
    counts = [np.frombuffer(x, "<u4").astype(np.float64) for x in shelf["counts"]]
    codes, distinct = pd.factorize(np.concatenate(keys))
    words, sums, sizes = distinct & PAIR == 0, [], []
    for kinds in ((TUNED, KEPT), (KEPT,)):
        used = np.concatenate([x * (kind in kinds) for x, kind in zip(counts, shelf["kind"])])
        sums.append(np.bincount(codes, used, len(distinct)).astype("<u8"))
        sizes += [int((sums[-1][words] > 0).sum()), int(sums[-1][words].sum())]
    rows, start = [], 0
    for number, chunk, kind, own in zip(shelf["shelf"], shelf["chunk"], shelf["kind"], keys):
        at = codes[start : start + len(own)]
        start += len(own)
        kept = sums[1][at].tobytes() if kind == TUNED else b""
        rows.append((chunk, number, sums[0][at].tobytes(), kept, *(sizes if len(rows) == 0 else [0] * 4)))
    return pd.DataFrame(rows, columns=["chunk", "shelf", "total", "kept", *SIZES])


def known_counts(chunk: pd.DataFrame, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, ...]:
    """For every token of a chunk: the counts of its word, of the word before and
    of the pair. Also the number of tokens of each text."""
    tokens, pairs, sizes = grams(chunk["text"])
    found = np.concatenate([np.frombuffer(x, "<u8") for x in answers.sort_values("shelf")[column]])
    _, at = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    counts = found[at].astype(np.float64)
    word, pair = counts[: len(tokens)], counts[len(tokens) :]
    # The first word of each text follows an end token, whose count stands at the text before.
    return word, np.concatenate([word[-1:], word[:-1]]), pair, sizes


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the binary logarithm of its count."""
    return np.where(count > 0, np.floor(np.log2(np.maximum(count, 1))) + 1, 0).astype(np.int64)


def estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, n: float, vocabulary: float) -> np.ndarray:
    """Maximum-likelihood estimates by pair, by word, and equal for every word."""
    return np.stack([pair / np.maximum(before, 1), word / max(n, 1), np.full(len(word), 1 / (vocabulary + 1))])


def fit_weights(binned: pd.DataFrame) -> np.ndarray:
    """Mixture weights for each context bucket, by expectation-maximisation.

    `binned` has held-out tokens grouped by context bucket and by the rounded
    logarithms of their estimates. One extra token for each estimate keeps all
    weights above zero; a context never seen has no pair estimate.
    """
    weights = np.full((65, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    for bucket, rows in binned.groupby("bucket"):
        of = np.stack([np.where(rows[c] > NEVER, 2.0 ** (rows[c] / STEPS_PER_DOUBLING), 0) for c in ("pair", "word")] + [np.ones(len(rows))])
        n, own = rows["n"].to_numpy(np.float64), weights[int(bucket)]
        extra = (own > 0).astype(np.float64)
        for _ in range(EM_ROUNDS):
            part = own[:, None] * of
            own = (part / part.sum(axis=0) * n).sum(axis=1) + extra
            own /= own.sum()
        weights[int(bucket)] = own
    return weights


def score_texts(docs: DataFrame, fold: Column, held_out: int, tuning: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts whose `fold` is not `held_out`.

    The model mixes three estimates of a word: by the word before, by its own
    frequency, and equal for all words. The weights depend on how often the
    word before was seen. They are learned by expectation-maximisation on the
    fold `tuning`, against counts from which that fold is deleted; the final
    counts include it again.

    Returns `doc_id`, `held_out`, `n_tokens` (words and an end), `n_known`
    (tokens seen in learning), `train_tokens`, `base_score` (log10 probability
    by add-one word frequencies) and `score` (log10 probability by the model).
    A null or empty text is an end token alone, repeated rows count each time,
    and an empty table gives no rows.

    Chunks of texts ask shelves of counts for their distinct words and pairs
    only, so what moves is far smaller than one row per token, and every chunk
    and shelf has a bounded size.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), fold.alias("fold"))
    size = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(size / CHUNK_BYTES))
    few = ceil(chunks / 6)
    kind = F.when(F.col("fold") == held_out, HELD_OUT).when(F.col("fold") == tuning, TUNED).otherwise(KEPT)
    spread = F.xxhash64("doc_id", F.length("text"))
    place = (
        F.when(F.col("kind") == TUNED, F.pmod(spread, F.lit(few)))
        .when(F.col("kind") == HELD_OUT, F.pmod(spread, F.lit(few)) + few)
        .otherwise(F.pmod(spread, F.lit(chunks)) + 2 * few)
    )
    dealt = rows.withColumn("kind", kind).withColumn("chunk", place.cast("int")).drop("fold")

    asked = dealt.groupBy("chunk").applyInPandas(
        lambda chunk: asked_counts(chunk, chunks), "shelf int, keys binary, counts binary, chunk int, kind int"
    )
    sizes = ", ".join(f"{c} long" for c in SIZES)
    answers = stored(
        asked.groupBy("shelf").applyInPandas(totalled, f"chunk int, shelf int, total binary, kept binary, {sizes}")
    )
    n_words, n_tokens, n_kept_words, n_kept_tokens = (x or 0 for x in answers.agg(*(F.sum(c) for c in SIZES)).first())

    def tuning_bins(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        word, before, pair, _ = known_counts(chunk, answers, "kept")
        by_pair, by_word, equal = estimates(word, before, pair, n_kept_tokens, n_kept_words)
        steps = lambda x: np.where(x > 0, np.rint(STEPS_PER_DOUBLING * np.log2(np.maximum(x, 1e-300) / equal)), NEVER)
        bins = pd.DataFrame({"bucket": context_bucket(before), "pair": steps(by_pair), "word": steps(by_word)})
        return bins.astype("int64").value_counts().rename("n").reset_index()

    def scored(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        word, before, pair, sizes = known_counts(chunk, answers, "total")
        parts = estimates(word, before, pair, n_tokens, n_words)
        chance = (weights[context_bucket(before)].T * parts).sum(axis=0)
        base = np.log10((word + 1) / (n_tokens + n_words + 1))
        first = np.cumsum(sizes) - sizes
        return pd.DataFrame(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["kind"] == HELD_OUT,
                "n_tokens": sizes,
                "n_known": np.add.reduceat((word > 0).astype(np.int64), first),
                "train_tokens": n_tokens,
                "base_score": np.add.reduceat(base, first),
                "score": np.add.reduceat(np.log10(chance), first),
            }
        )

    def with_answers(some: DataFrame, column: str):
        replies = answers.where(F.col("chunk") < few) if column == "kept" else answers
        replies = replies.select("chunk", "shelf", column)
        return some.groupBy("chunk").cogroup(replies.groupBy("chunk"))

    tuned = with_answers(dealt.where(F.col("kind") == TUNED), "kept")
    bins = tuned.applyInPandas(tuning_bins, "bucket long, pair long, word long, n long")
    # At most a few thousand rows, however many texts: logarithms of counts.
    binned = bins.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    weights = fit_weights(binned)
    result = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return with_answers(dealt, "total").applyInPandas(scored, f"doc_id {id_type}, {result}")


def document_scores(docs: DataFrame) -> DataFrame:
    """Score all documents, learning from those whose id does not fall in fold 2
    of 7; fold 3 tunes the mixture."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_texts(docs, fold, held_out=2, tuning=3)
