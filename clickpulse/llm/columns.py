"""Column expressions and small task-side helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_bytes(name: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty.

    On bytes, `lower()` changes only A-Z and `split()` cuts only at the six
    ASCII white-space characters, which is how the operators define words.
    """
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def documents_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text as bytes, named `doc_id` and `text`; other
    columns, whatever their names, take no part."""
    return docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))


def with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """Rows that hold a document as the struct `document`, as documents with the
    columns of `docs` and another text."""
    columns = {name: F.col("document").getField(name) for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def byte_slices(batch: pd.DataFrame, column: str, most_bytes: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows whose texts hold about `most_bytes` in all."""
    sizes = np.cumsum([len(text) for text in batch[column]]) // most_bytes
    for _, rows in batch.groupby(sizes, sort=True):
        yield rows


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    return pd.util.hash_array(distinct, categorize=False)[codes]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order says nothing about them."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def key_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut batches sorted by `key` into frames that never split a key's rows
    between two frames; a frame holds many keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last or (held and held[-1][key].iloc[-1] != keys[-1]):
            held.append(batch.iloc[:last])
            yield pd.concat(held, ignore_index=True)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)
