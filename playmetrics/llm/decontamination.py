"""Finds benchmark passages in documents by winnowing.

Of every ``WINDOW`` consecutive words, winnowing keeps the least hash among the
``MARK_WORDS``-word runs inside.  A passage of ``WINDOW`` words is cut the same
way wherever it stands, so a document that shares one with a benchmark item
also shares a kept hash; only the windows around such a hash are looked at
further.  They are joined with the benchmark's windows by their own hashes,
and the union of the matching windows is the full extent of the shared span.

Items shorter than a window have no such guarantee; their full length is
looked up at every word.  The benchmark's hashes go to the tasks as bit maps of
a fixed size, which only spares rows: the join decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.storage import settle, small_side, store_rows
from playmetrics.llm.texts import (
    ALPHANUMERIC,
    LOWER,
    TextBlock,
    Words,
    find_words,
    hash_spans,
    hash_windows,
    text_blocks,
    window_starts,
)

# Words of a shared passage, and of the hashed runs that winnowing chooses from.
WINDOW = 10
MARK_WORDS = 5

# Size of the bit maps of benchmark hashes, as a power of two.
MAP_BITS = 22

_ITEM_SCHEMA = "item_id string, kind string, length int, hash long"
_DOCUMENT_SCHEMA = "doc_id long, n_words long, starts array<int>, lengths array<int>, hashes array<long>"


def winnow(hashes: np.ndarray, inside: np.ndarray, span: int) -> np.ndarray:
    """Positions of the least hash in each run of ``span`` hashes, the last one of equals.

    ``inside`` tells which runs stay within their text, by their start.
    """
    starts = np.flatnonzero(inside)
    if not len(starts):
        return starts
    best, place = hashes[starts], np.zeros(len(starts), dtype=np.int64)
    for i in range(1, span):
        other = hashes[starts + i]
        less = other <= best
        best, place = np.where(less, other, best), np.where(less, i, place)
    return np.unique(starts + place)


def _word_hashes(block: TextBlock) -> tuple[Words, np.ndarray]:
    data = LOWER[block.data]
    words = find_words(block, ALPHANUMERIC[data])
    return words, hash_spans(data, words.begin, words.end)


def _marks(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that winnowing keeps."""
    runs = hash_windows(hashes, MARK_WORDS)
    kept = winnow(runs, window_starts(words, WINDOW), WINDOW - MARK_WORDS + 1)
    return kept, runs[kept]


def _windows_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("item_id").to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column("text")):
            words, hashes = _word_hashes(block)
            text, counts = words.text_of_word(), np.diff(words.first)
            kept, marks = _marks(words, hashes)
            found = [("mark", MARK_WORDS, kept, marks)]
            starts = np.flatnonzero(window_starts(words, WINDOW))
            found.append(("window", WINDOW, starts, hash_windows(hashes, WINDOW, starts)))
            for length in np.unique(counts[(counts > 0) & (counts < WINDOW)]):
                starts = words.first[:-1][counts == length]
                found.append(("window", int(length), starts, hash_windows(hashes, int(length), starts)))
            for kind, length, starts, values in found:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[block.first_row + text[starts]], pa.string()),
                        pa.array([kind] * len(starts), pa.string()),
                        pa.array(np.full(len(starts), length, np.int32)),
                        pa.array(values.view(np.int64)),
                    ],
                    ["item_id", "kind", "length", "hash"],
                )


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, kind, length, hash: the windows of every item and the marks that winnowing keeps."""
    return benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(_windows_of_items, _ITEM_SCHEMA)


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """Which low bits the hashes have; its size doesn't depend on theirs."""
    slots = hashes.select(F.col("hash").bitwiseAND((1 << MAP_BITS) - 1).cast("int").alias("slot")).distinct()
    found = np.zeros(1 << MAP_BITS, dtype=bool)
    found[slots.toArrow().column("slot").to_numpy()] = True
    return np.packbits(found)


def _finder(marks: np.ndarray, windows: np.ndarray, short: list[int]) -> Callable:
    """Task code that keeps each document's windows that may be the benchmark's."""
    low = np.uint64((1 << MAP_BITS) - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_mark, has_window = np.unpackbits(marks).view(bool), np.unpackbits(windows).view(bool)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, hashes = _word_hashes(block)
                kept, values = _marks(words, hashes)
                kept = kept[has_mark[(values & low).astype(np.int64)]]
                around = np.unique((kept[:, None] - np.arange(WINDOW - MARK_WORDS + 1)).ravel())
                inside = window_starts(words, WINDOW)
                around = around[(around >= 0) & (around < len(inside))]
                found = [(WINDOW, around[inside[around]])]
                found += [(length, np.flatnonzero(window_starts(words, length))) for length in short]
                starts, lengths, keys = [], [], []
                for length, at in found:
                    key = hash_windows(hashes, length, at)
                    hit = has_window[(key & low).astype(np.int64)]
                    starts.append(at[hit])
                    lengths.append(np.full(int(hit.sum()), length, np.int32))
                    keys.append(key[hit])
                starts, lengths, keys = map(np.concatenate, (starts, lengths, keys))
                order = np.argsort(starts, kind="stable")
                starts, lengths, keys = starts[order], lengths[order], keys[order]
                cuts = pa.array(np.searchsorted(starts, words.first).astype(np.int32))
                text = np.searchsorted(words.first, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first_row, block.rows),
                        pa.array(np.diff(words.first)),
                        pa.ListArray.from_arrays(cuts, pa.array((starts - words.first[text]).astype(np.int32))),
                        pa.ListArray.from_arrays(cuts, pa.array(lengths)),
                        pa.ListArray.from_arrays(cuts, pa.array(keys.view(np.int64))),
                    ],
                    ["doc_id", "n_words", "starts", "lengths", "hashes"],
                )

    return find


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, items: what each document shares with the benchmark.

    ``n_hit`` counts the words that lie in a shared window, ``items`` lists the
    distinct ids of the items (as strings, sorted) whose windows occur.  Null
    and empty texts have no words and no hits; an item without an id marks
    words but isn't listed.  Each input row gives one row, repeated rows too.
    """
    known = settle(benchmark_windows(benchmark))
    windows = known.filter("kind = 'window'")
    short = sorted(r["length"] for r in windows.filter(F.col("length") < WINDOW).select("length").distinct().collect())
    find = _finder(_bit_map(known.filter("kind = 'mark'")), _bit_map(windows), short)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = settle(texts.mapInArrow(find, _DOCUMENT_SCHEMA).withColumn("row", F.monotonically_increasing_id()))
    seen = scanned.select("row", F.explode(F.arrays_zip("starts", "lengths", "hashes")).alias("w")).select("row", "w.starts", "w.lengths", "w.hashes")
    items = settle(windows.groupBy("length", "hash").agg(F.collect_set("item_id").alias("ids")))
    shared = seen.join(small_side(items), (F.col("hashes") == F.col("hash")) & (F.col("lengths") == F.col("length")))
    spans = F.sort_array(F.collect_set(F.struct(F.col("starts").alias("start"), (F.col("starts") + F.col("lengths")).alias("end"))))
    found = shared.groupBy("row").agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["until"]))).alias("n"),
            F.greatest(seen["until"], span["end"]).alias("until"),
        ),
    )["n"]
    found = found.select("row", covered.cast("long").alias("n_hit"), "items")
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that share a passage with the benchmark, whatever their doc_id."""
    stored = store_rows(documents)
    found = find_passages(stored.select(F.col("_stored_row").alias("doc_id"), "text"), benchmark)
    hit = settle(found.filter("n_hit > 0").select(F.col("doc_id").alias("_stored_row")))
    return stored.join(small_side(hit), "_stored_row", "left_anti").select(*documents.columns)
