"""Token sequences for training, each cut from one document at a power of two."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies with 50,257 entries.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space beside other white space, or at the end, is not the start of a word.
_ODD_SPACE = re.compile(r" \s|\n |\s\n|\n\s| $|\n$|^\n|\x00")
_LINE_START = "\x00"


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ranks(model: dict) -> dict[bytes, int]:
    """The token bytes and ids of a byte-level BPE model, without its special tokens.

    Such files write bytes as letters: printable Latin-1 characters stand for
    themselves, the other bytes in order for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in model.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}


def added_pattern(tokens: list[dict]) -> re.Pattern[str]:
    """Finds a model's added tokens in a text, one group for each in order of `tokens`."""
    groups = (f"({re.escape(token['content'])})" for token in tokens)
    return re.compile("|".join(rf"(?<!\w){g}(?!\w)" if token.get("single_word") else g for token, g in zip(tokens, groups)))


class WordEncoder(dict):
    """Token ids of words as little-endian 32-bit bytes, kept for words seen before.

    The split pattern always cuts before a space that precedes a word and
    around a line break between words, so a text's ids are those of its words
    in a row. An added token of the vocabulary, such as an end mark, has its own
    id wherever it stands, and the texts around it are encoded apart, without the
    white space that the token takes in.
    """

    def __init__(self, ranks: dict[bytes, int], added: list[dict], most: int = 400_000) -> None:
        super().__init__()
        self.added = sorted(added, key=lambda token: -len(token["content"]))
        self.marks = [token["content"] for token in self.added]
        self.pattern = added_pattern(self.added)
        self.bpe = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.most = most

    def exact(self, text: str) -> bytes:
        return array("I", self.bpe.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word == "\n":
            ids = self.exact(word)
        else:
            ids = self.exact(word[1:] if word.startswith(_LINE_START) else f" {word}")
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not any(mark in text for mark in self.marks):
            return self.plain(text)
        out, at, before = [], 0, {}
        for found in self.pattern.finditer(text):
            token = self.added[found.lastindex - 1]
            part = text[at : found.start()]
            part = part.lstrip() if before.get("rstrip") else part
            part = part.rstrip() if token.get("lstrip") else part
            out += [self.plain(part), array("I", [token["id"]]).tobytes()]
            at, before = found.end(), token
        rest = text[at:]
        return b"".join([*out, self.plain(rest.lstrip() if before.get("rstrip") else rest)])

    def plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if not text or text[0] == " " or _ODD_SPACE.search(text):
            return self.exact(text)
        if len(self) > self.most:
            self.clear()
        words = (_LINE_START + text.replace("\n", f" \n {_LINE_START}")).split(" ")
        return b"".join(map(self.__getitem__, words))


def binary_pieces(length: int, most: int) -> list[int]:
    """Powers of two, none above `most` and largest first, that add up to `length`."""
    rest = length % most
    return [most] * (length // most) + [1 << k for k in reversed(range(most.bit_length() - 1)) if rest >> k & 1]


# Kept by the Python worker from task to task, one for each vocabulary.
_ENCODERS: dict[str, WordEncoder] = {}


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    A document's tokens, with `end_id` after the last, are split by the binary
    digits of their number into pieces of at most `max_tokens` (a power of
    two). Each piece is a sequence of its own: no sequence crosses documents
    and none needs padding when a batch is drawn from one `bucket` of equal
    lengths.

    Returns one row per piece: `doc_id`, `start`, `length`, `tokens` (ids as
    little-endian unsigned 32-bit integers), `doc_tokens`, `bucket` (the
    binary logarithm of the length) and `sequence_id`. A null or empty text is
    one piece that holds only the end id. Added tokens of the vocabulary that a
    text spells out get their own ids. Only the id and text columns are read.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    data = Path(tokenizer).read_bytes()
    digest = hashlib.sha256(data).hexdigest()
    model = json.loads(data)
    ranks, added = spark.sparkContext.broadcast(token_ranks(model)), model.get("added_tokens", [])  # as large as the vocabulary
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _ENCODERS.get(digest)
        if encoder is None:
            encoder = _ENCODERS[digest] = WordEncoder(ranks.value, added)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids, start = encoder.encode(text) + end, 0
                for length in binary_pieces(len(ids) // 4, max_tokens):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "tokens", "doc_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    pieces = rows.mapInPandas(packed, f"doc_id {kind}, start long, length long, tokens binary, doc_tokens long")
    return pieces.withColumns(
        {"bucket": F.log2("length").cast("int"), "sequence_id": F.monotonically_increasing_id()}
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write sequences to a new folder, one subfolder per bucket of equal lengths."""
    pieces.write.partitionBy("bucket").parquet(path)


def piece_digest(pieces: DataFrame) -> DataFrame:
    """Where each piece lies and a checksum of its ids, without the ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )
