"""SentencePiece encoding and decoding as shortest paths through a weighted transducer."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
INFINITE = float("inf")
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(model: bytes) -> dict:
    """A model's pieces with ids and scores, and the ids of its 256 bytes."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.vocab_size())
    plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
    return {
        "pieces": {processor.id_to_piece(i): (i, processor.get_score(i)) for i in plain},
        "bytes": {int(processor.id_to_piece(i)[3:5], 16): i for i in ids if processor.is_byte(i)},
    }


class PieceTransducer:
    """A transducer from text to piece ids, composed with one word at a time.

    The normaliser writes a space before the text and every space as a visible
    mark. A path through a word is a row of arcs, one for each piece; a
    character that no piece holds takes the arcs of its bytes. Path weights add
    up and the smallest wins, as in the tropical semiring.

    In a byte-pair model a row of pieces is what merging yields exactly if each
    pair of neighbours, merged alone, stays these two pieces. Such a pair
    weighs nothing and any other is infinite, so one path is left.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: dict[int, int], most: int = 800_000) -> None:
        self.costs = {piece: -score for piece, (_, score) in pieces.items()}
        self.byte_ids, self.most = byte_ids, most
        self.texts = {i: piece.encode() for piece, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in byte_ids.items()}
        self.edges: dict[int, tuple[list, list]] = {}
        self.arcs: dict[str, int] = {}
        self.reach: dict[str, int] = {}  # length of the longest piece with these first three characters
        for piece, (i, _) in pieces.items():
            if edges := self.merges(piece):
                self.edges[i] = edges
                self.arcs[piece] = i
                self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 2))
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merges(self, piece: str) -> tuple[list, list] | None:
        """How merging builds a piece out of its characters.

        Each list holds the cost of every merge and the piece then standing at
        the left or right edge, before it. None if merging ends otherwise.
        """
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            open_ = [(self.costs[ab], i) for i in range(len(parts) - 1) if (ab := parts[i] + parts[i + 1]) in self.costs]
            if not open_:
                return None
            cost, i = min(open_)
            left.append((cost, parts[0]))
            right.append((cost, parts[-1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return left + [(INFINITE, piece)], right + [(INFINITE, piece)]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves the pieces `a` and `b` side by side."""
        before, after = self.edges[a][1], self.edges[b][0]
        i = j = 0
        while True:
            (cost_a, end), (cost_b, start) = before[i], after[j]
            joined = self.costs.get(end + start, INFINITE)
            if joined < cost_a and joined <= cost_b:
                return False
            if cost_a == cost_b == INFINITE:
                return True
            if cost_a <= cost_b:
                i += 1
            else:
                j += 1

    def shortest_path(self, word: str) -> list[int]:
        """The ids on the only path through a word that has a finite weight.

        The search follows the longest arc first and steps back where every arc
        weighs infinitely much. The start of a word has only one finite path too,
        so no place is entered twice. A character that is no piece is its bytes.
        """
        arcs, reach, pairs, n = self.arcs, self.reach, self.pairs, len(word)
        entered = bytearray(n + 1)
        path: list[tuple[int, int]] = []  # where each piece starts, and its id
        start, before = 0, -1
        end = min(n, reach.get(word[:3], 2))
        while start < n:
            while end > start:
                piece = arcs.get(word[start:end], -1)
                if piece >= 0 and not entered[end]:
                    if before < 0:
                        break
                    pair = before << 32 | piece
                    if (apart := pairs.get(pair)) is None:
                        apart = pairs[pair] = self.stay_apart(before, piece)
                    if apart:
                        break
                end -= 1
            else:
                end = start + 1
                if word[start] in arcs or entered[end]:
                    end = start - 1
                    start, piece = path.pop()
                    before = path[-1][1] if path else -1
                    continue
                piece = -1
            path.append((start, piece))
            start, before = end, piece
            entered[end] = 1
            end = min(n, end + reach.get(word[end : end + 3], 2))
        ids: list[int] = []
        for start, piece in path:
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[start].encode()]
        return ids

    def path_bytes(self, word: str) -> bytes:
        """The ids of a word as bytes, kept for words seen before unless they are long."""
        if (ids := self.words.get(word)) is None:
            ids = array("i", self.shortest_path(word)).tobytes()
            if len(self.words) > self.most:
                self.words.clear()
            if len(self.pairs) > 4 * self.most:
                self.pairs.clear()
            if len(word) <= 50:
                self.words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text. No piece goes on past the end of a word, so words are encoded one by one."""
        if not text:
            return np.zeros(0, np.int32)
        words = _WORDS.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.path_bytes, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space before it."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


# Kept by the Python worker from task to task, one for each model.
_TRANSDUCERS: dict[str, PieceTransducer] = {}


def piece_ids(
    spark: SparkSession, docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text into piece ids and decode the ids again.

    Returns `doc_id`, `n_pieces`, `pieces` (ids in order) and `decoded`, the
    text that the ids stand for. Null and empty texts have no pieces and an
    empty text. Repeated rows stay, and only the id and the text are read.

    `model` is the path of a byte-pair SentencePiece model. Its pieces are sent
    to the tasks, which compile the transducer once per process.
    """
    data = Path(model).read_bytes()
    digest = hashlib.sha256(data).hexdigest()
    parts = spark.sparkContext.broadcast(read_pieces(data))  # as large as the model, whatever the documents

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if digest not in _TRANSDUCERS:
            _TRANSDUCERS[digest] = PieceTransducer(parts.value["pieces"], parts.value["bytes"])
        transducer = _TRANSDUCERS[digest]
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.slice(start, 1000)
                ids = [transducer.encode(text) for text in rows["text"].to_pylist()]
                counts = np.array([len(x) for x in ids], np.int64)
                ends = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
                columns = {
                    "doc_id": rows["doc_id"],
                    "n_pieces": pa.array(counts),
                    "pieces": pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                    "decoded": pa.array([transducer.decode(x) for x in ids], pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, n_pieces long, pieces array<int>, decoded string")
