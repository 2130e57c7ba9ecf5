"""Keeps or rejects documents by rules on their statistics.

Two fixed rules reject very short and very repetitive texts.  The others are
learnt: gradient-boosted trees over document statistics, fitted to labelled
documents, where more repetition or decoration may never raise the verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.boosting import Trees, fit_trees
from playmetrics.llm.labelled import labelled_sample
from playmetrics.llm.texts import NOT_SPACE, TextBlock, find_words, hash_spans, hash_windows, mix, sum_by_text, text_blocks, window_starts

# The fixed rules: a text needs this many words, and at most this share of
# them in three-word runs that occur more than once.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

# Labelled documents that the trees are fitted to, and the score to be kept.
TRAINING_ROWS = 20_000
KEEP_SCORE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Statistics the trees see, and how they may move the score (0: freely).
STATISTICS = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_char": -1,
    "dup_lines_per_line": -1,
    "repeated_words": -1,
    "capitals_per_char": 0,
    "digits_per_char": 0,
    "points_per_word": 0,
    "exclamations_per_word": -1,
    "words_per_line": 0,
    "distinct_words": 0,
    "words_of_one_char": 0,
}


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOLS = _table("#*$%&|<>")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _table("0123456789")
_POINTS = _table(".,;:?")
_EXCLAMATIONS = _table("!")
_FIRST_BYTE = np.ones(256, dtype=bool)
_FIRST_BYTE[0x80:0xC0] = False


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def measure(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` and ``STATISTICS`` of each text, one row each."""
    data = block.data
    count = lambda table: sum_by_text(table[data], block.starts)
    words = find_words(block, NOT_SPACE[data])
    hashes = hash_spans(data, words.begin, words.end)
    text = words.text_of_word()
    n_words = np.diff(words.first)
    n_chars = sum_by_text(_FIRST_BYTE[data] & NOT_SPACE[data], block.starts)

    of_text = mix(np.arange(block.rows, dtype=np.uint64) + np.uint64(1))
    starts = np.flatnonzero(window_starts(words, 3))
    again, _ = _repeated(hash_windows(hashes, 3, starts) ^ of_text[text[starts]])
    repeated = np.zeros(len(text), dtype=bool)
    for i in range(3):
        repeated[starts[again] + i] = True

    lines = find_words(block, data != ord("\n"))
    line_of_text = lines.text_of_word()
    worded = np.searchsorted(words.begin, lines.end) > np.searchsorted(words.begin, lines.begin)
    keys = hash_spans(data, lines.begin, lines.end)[worded] ^ of_text[line_of_text[worded]]
    copied = np.bincount(line_of_text[worded][_repeated(keys)[1]], minlength=block.rows)
    n_lines = np.bincount(line_of_text[worded], minlength=block.rows)

    n_repeated = sum_by_text(repeated, words.first)
    _, seen = _repeated(hashes ^ of_text[text])
    single = sum_by_text(words.end - words.begin == 1, words.first)
    counts = np.stack([n_words, n_chars, count(_SYMBOLS), copied, n_repeated], axis=1).astype(np.int64)
    some_words, some_chars, some_lines = np.maximum(n_words, 1), np.maximum(n_chars, 1), np.maximum(n_lines, 1)
    statistics = [
        np.log1p(n_words),
        n_chars / some_words,
        counts[:, 2] / some_chars,
        copied / some_lines,
        n_repeated / some_words,
        count(_CAPITALS) / some_chars,
        count(_DIGITS) / some_chars,
        count(_POINTS) / some_words,
        count(_EXCLAMATIONS) / some_words,
        np.log1p(n_words / some_lines),
        1 - sum_by_text(seen, words.first) / some_words,
        single / some_words,
    ]
    return counts, np.stack(statistics, axis=1)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            _, statistics = measure(block)
            label = batch.column("label").slice(block.first_row, block.rows)
            yield pa.RecordBatch.from_arrays([label, *map(pa.array, statistics.T)], ["label", *STATISTICS])


def fit_rules(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fits the trees to at most ``rows`` documents with a quality label.

    Without labelled documents the trees keep everything.
    """
    schema = "label int, " + ", ".join(f"{name} double" for name in STATISTICS)
    sample = labelled_sample(documents, labels, "quality", rows).select("label", "text").mapInArrow(_statistics, schema).toPandas()
    if sample.empty:
        sample.loc[0] = 1
    return fit_trees(sample[list(STATISTICS)].to_numpy(float), sample["label"].to_numpy(float), np.array(list(STATISTICS.values())))


def judge(documents: DataFrame, rules: Trees) -> DataFrame:
    """doc_id, the counts behind the fixed rules, base_failed, score and kept, one row per input row.

    Null and empty texts have no words and fail.
    """

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                counts, failed, score = _verdict(block, rules)
                columns = [*counts.T, failed, score, ~failed & (score >= KEEP_SCORE)]
                ids = batch.column("doc_id").slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(verdicts, schema)


def keep_documents(documents: DataFrame, rules: Trees) -> DataFrame:
    """The rows of ``documents`` that pass the rules, with all their columns."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                _, failed, score = _verdict(block, rules)
                yield batch.slice(block.first_row, block.rows).filter(pa.array(~failed & (score >= KEEP_SCORE)))

    return documents.mapInArrow(passing, documents.schema)


def _verdict(block: TextBlock, rules: Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts, statistics = measure(block)
    n_words, n_repeated = counts[:, 0], counts[:, 4]
    return counts, (n_words < LEAST_WORDS) | (n_repeated > MOST_REPEATED * n_words), rules.score(statistics)
