"""Line-first cleaning: judge every line, drop the bad ones, then judge the document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.columns import text_bytes, with_text

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = (b".", b"!", b"?", b":", b";", b'"', b"'", b")", "…".encode(), "”".encode(), "»".encode(), "。".encode())

# Words of site furniture: a short line that holds one is boilerplate.
BOILERPLATE = (
    b"all rights reserved",
    b"click here",
    b"cookie",
    b"javascript",
    b"lorem ipsum",
    b"log in",
    b"newsletter",
    b"privacy policy",
    b"sign up",
    b"subscribe",
    b"terms of service",
    b"terms of use",
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
NAVIGATION_WORDS = 6
BOILERPLATE_WORDS = 20
MIN_KEPT_SHARE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def bad_line(line: bytes, words: list[bytes]) -> bool:
    """Whether a line with words fails a rule.

    - punctuation: symbols in at least three of ten words, or a line all in capitals;
    - repetition: ten words or more, on average each used more than three times;
    - navigation: at most six words and no sentence end;
    - boilerplate: at most twenty words with a phrase of site furniture.
    """
    n = len(words)
    if 10 * (len(line) - len(line.translate(None, SYMBOLS))) >= 3 * n:
        return True
    if n >= 3 and line.isupper():
        return True
    if n >= 10 and 3 * len(set(words)) < n:
        return True
    if n <= NAVIGATION_WORDS and not words[-1].endswith(SENTENCE_ENDS):
        return True
    return n <= BOILERPLATE_WORDS and any(phrase in line.lower() for phrase in BOILERPLATE)


def repeat_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def judge(text: bytes) -> tuple:
    """The counts of a text, whether they fail the base rules, whether it is
    kept, and the text without its bad lines."""
    words, kept_lines, kept_bytes, seen, repeated = text.split(), [], 0, set(), 0
    for line in text.split(b"\n"):
        own = line.split()
        if not own:
            kept_lines.append(line)
            continue
        repeated += line in seen
        seen.add(line)
        if not bad_line(line, own):
            kept_lines.append(line)
            kept_bytes += sum(map(len, own))
    joined = b"".join(words)
    n_repeat = repeat_words(words)
    failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * len(words)
    kept = not failed and kept_bytes >= MIN_KEPT_SHARE * len(joined)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), characters(joined), symbols, repeated, n_repeat, failed, kept, b"\n".join(kept_lines)


def judged_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the line rules' verdict to every row of `docs` in the struct column `line_rules`.

    Its fields are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, `base_failed` (fewer than 50 words, or over half of them
    in repeated three-word windows), `kept` and `clean_text`. A document is
    kept if it passes the base rules and its good lines hold at least half of
    its text. A null text counts as one without words. Other columns pass
    through, whatever their names.
    """

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([judge(text) for text in batch], columns=[*COUNTS, "base_failed", "kept", "clean_text"])
            rows["clean_text"] = [text.decode("utf-8", "replace") for text in rows["clean_text"]]
            yield rows

    kind = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, clean_text string"
    return docs.withColumn("line_rules", F.pandas_udf(judged, kind)(text_bytes(text_col)))


def rule_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document."""
    judged = judged_documents(docs.select("doc_id", "text"))
    return judged.select("doc_id", *(f"line_rules.{c}" for c in [*COUNTS, "base_failed", "kept"]))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents kept, with their bad lines removed and `n_chars` brought up
    to date. All other columns, whatever their names, stay as they are."""
    rows = judged_documents(docs.select(F.struct(*docs.columns).alias("document"), "text")).where("line_rules.kept")
    return with_text(rows, docs, F.col("line_rules.clean_text"))
