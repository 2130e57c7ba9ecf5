"""Scores texts by context-tree weighting over bytes, next to a word-count base.

Each byte is eight binary choices, and every choice has a node in the tree of
every context of up to ``DEPTH`` preceding bytes.  A node's Krichevsky-Trofimov
estimate depends only on how often each bit followed, so the whole tree comes
from counts of short byte runs over all training texts.  Towards the root, every
node weighs its own estimate against those of its longer contexts.  Runs whose
contexts end alike lie in one row, so a task weighs their part of the tree on
its own; only nodes of the shortest contexts are shared, and these are few.
Scoring mixes the estimates along the path with these weights; a context that
training never saw leaves its share to the longest one that it did.  That gives
the probability of every distinct run.  Tasks hold the most frequent ones, and
the others are joined to the texts that have them.

The code length of a text ends with an end mark, like its words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.slot_tables import SlotTable, slot_entries
from playmetrics.llm.storage import large_side, write_table
from playmetrics.llm.texts import LOWER, NOT_SPACE, TextBlock, find_words, hash_spans, mix, sum_by_text, text_blocks

# Bytes of context.
DEPTH = 5

# Contexts with so many last bytes in common are weighed together, and about so many runs at a time.
SHARED = 3
RUNS_AT_ONCE = 250_000

# Slots of the tables that tasks hold, as powers of two: byte runs and words.
RUN_BITS = 22
WORD_BITS = 20

# Stands for the end of a text among the word hashes.
END_WORD = np.uint64(1)


def _runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number, end marks included, and where each text's begin.

    Texts are set apart by zeros: a text starts in an empty context and ends
    with a zero.
    """
    starts = block.starts + np.arange(block.rows + 1) * DEPTH
    data = np.zeros(starts[-1] + DEPTH, dtype=np.uint64)
    data[np.arange(len(block.data)) + np.repeat((np.arange(block.rows) + 1) * DEPTH, np.diff(block.starts))] = LOWER[block.data]
    codes = np.zeros(len(data) - DEPTH, dtype=np.uint64)
    for i in range(DEPTH + 1):
        codes = (codes << np.uint64(8)) | data[i : len(data) - DEPTH + i]
    inside = np.ones(len(codes), dtype=bool)
    gaps = starts[1:, None] - np.arange(1, DEPTH)
    inside[gaps.ravel()] = False
    return codes[inside], block.starts + np.arange(block.rows + 1)


def _word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, with its end mark last, and where each text's begin."""
    data = LOWER[block.data]
    words = find_words(block, NOT_SPACE[data])
    hashes = np.insert(hash_spans(data, words.begin, words.end), words.first[1:], END_WORD)
    return hashes, words.first + np.arange(block.rows + 1)


def _counter(keys_of: Callable) -> Callable:
    """Task code that counts the keys of all its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                codes, keys = pd.factorize(keys_of(block)[0].view(np.int64))
                found = pd.Series(np.bincount(codes, minlength=len(keys)), index=keys)
                held = pd.concat([held, found])
                if len(held) > 2_000_000:
                    held = held.groupby(level=0).sum()
                if len(held) > 1_000_000:
                    yield _counts(held)
                    held = held.iloc[:0]
        yield _counts(held.groupby(level=0).sum())

    return count


def _counts(held: pd.Series) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.index.to_numpy(np.int64)), pa.array(held.to_numpy(np.int64))], ["key", "n"])


def _count_by_task(texts: DataFrame, keys_of: Callable) -> DataFrame:
    return texts.mapInArrow(_counter(keys_of), "key long, n long")


def count_keys(texts: DataFrame, keys_of: Callable) -> DataFrame:
    """key, n: how often each key occurs in all of ``texts``."""
    return _count_by_task(texts, keys_of).groupBy("key").agg(F.sum("n").alias("n"))


def _log_gamma(counts: np.ndarray, above: float) -> np.ndarray:
    """Logarithm of the gamma function at ``counts + above``, by Stirling's series above 6; small counts are looked up."""

    def series(z: np.ndarray) -> np.ndarray:
        y = z + 6
        value = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
        return value - np.log(z * (z + 1) * (z + 2)) - np.log((z + 3) * (z + 4) * (z + 5))

    small = series(np.arange(1000) + above)
    found = small[np.minimum(counts, len(small) - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= len(small))
    found[large] = series(counts[large] + above)
    return found


@dataclass
class Level:
    """The nodes of one depth in order of their numbers, and what follows in each.

    A node's number is its context, and the bits of the byte so far behind a
    leading one.  ``own`` is the weight of its own estimate against its longer
    contexts.  ``one`` is the chance of a one if training never saw a longer
    context; ``mixed`` and ``left`` are the mix so far and the share that is
    left to longer ones.
    """

    depth: int
    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray
    weighted: np.ndarray
    mixed: np.ndarray | None = None
    left: np.ndarray | None = None
    one: np.ndarray | None = None

    def find(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the nodes that end the contexts of ``nodes`` here, and whether they exist."""
        wanted = _ending(nodes, self.depth)
        place = np.minimum(np.searchsorted(self.node, wanted), max(len(self.node) - 1, 0))
        return place, self.node[place] == wanted if len(self.node) else np.zeros(len(nodes), dtype=bool)


def _ending(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Numbers of the nodes with only the last ``depth`` bytes of each context."""
    return nodes & ((1 << 8 * (depth + 1)) - 1)


def _choices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node and bit of the eight binary choices behind the last byte of each run."""
    at, byte = np.arange(8), (keys & 255)[:, None]
    return ((keys & ~255)[:, None] | byte >> (8 - at) | 1 << at).ravel(), (byte >> (7 - at) & 1).ravel()


def _weigh(depth: int, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None = None) -> Level:
    """Brings equal nodes together; ``longer`` has the logarithms of what their longer contexts estimate."""
    node, place = np.unique(nodes, return_inverse=True)
    zeros, ones = (np.bincount(place, counts, len(node)) for counts in (zeros, ones))
    estimate = _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1.0) - math.log(math.pi)
    if longer is None:
        return Level(depth, node, zeros, ones, np.ones(len(node)), estimate)
    weighted = np.logaddexp(estimate, np.bincount(place, longer, len(node))) - math.log(2)
    return Level(depth, node, zeros, ones, np.exp(estimate - math.log(2) - weighted), weighted)


def _weigh_up(level: Level, depth: int) -> list[Level]:
    """The levels from ``depth`` down to the given one."""
    levels = [level]
    while levels[0].depth > depth:
        below = levels[0]
        levels.insert(0, _weigh(below.depth - 1, _ending(below.node, below.depth - 1), below.zeros, below.ones, below.weighted))
    return levels


def _mix_down(levels: list[Level], above: Level | None) -> None:
    """Mixes the estimates along each path, from the shortest context to the longest."""
    for level in levels:
        estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        place = above.find(level.node)[0] if above else None
        mixed, left = (above.mixed[place], above.left[place]) if above else (0.0, 1.0)
        level.mixed, level.left = mixed + left * level.own * estimate, left * (1 - level.own)
        level.one = level.mixed + level.left * estimate
        above = level


def _shared_depth() -> int:
    return min(SHARED, DEPTH)


def group_runs(counts: DataFrame) -> DataFrame:
    """runs: key, n and trained of all runs whose contexts end alike, one row for each ending.

    ``counts`` may have a key several times.  A row has at most ``256 ** 3``
    runs, however large the corpus is.
    """
    ending = F.shiftright("key", 8).bitwiseAND((1 << 8 * _shared_depth()) - 1)
    merged = counts.withColumn("ending", ending).repartition("ending").groupBy("ending", "key").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))
    return write_table(merged.groupBy("ending").agg(F.collect_list(F.struct("key", "n", "trained")).alias("runs")).select("runs"))


def _run_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[Level]]]:
    """Keys and counts of the runs of some endings, and the levels of the tree that their contexts don't share with others."""
    for batch in batches:
        column, row = batch.column("runs"), 0
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy())])
        while row < len(column):
            last = max(int(np.searchsorted(ends, ends[row] + RUNS_AT_ONCE, side="right")) - 1, row + 1)
            keys, n, trained = (part.to_numpy() for part in column.slice(row, last - row).flatten().flatten())
            seen = np.flatnonzero(trained)
            nodes, bits = _choices(keys[seen])
            counts = np.repeat(trained[seen], 8)
            yield keys, n, _weigh_up(_weigh(DEPTH, nodes, counts * (1 - bits), counts * bits), _shared_depth())
            row = last


def _shared_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the tasks' levels add to the nodes of the next shorter contexts."""
    for _, _, levels in _run_blocks(batches):
        top = levels[0]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (_ending(top.node, top.depth - 1), top.zeros, top.ones, top.weighted)], ["node", "zeros", "ones", "longer"])


def shortest_levels(groups: DataFrame) -> list[Level]:
    """The levels above those that tasks weigh on their own: at most ``2 ** 24`` nodes, however large the corpus is."""
    added = groups.mapInArrow(_shared_nodes, "node long, zeros double, ones double, longer double")
    sums = added.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).toArrow()
    depth = _shared_depth() - 1
    levels = _weigh_up(_weigh(depth, *(sums.column(c).to_numpy() for c in ("node", "zeros", "ones", "longer"))), 0)
    _mix_down(levels, None)
    return levels


def context_tree(runs: DataFrame) -> DataFrame:
    """depth, context, node, zeros, ones, own: every node of the weighted tree over counted ``runs`` (key, n)."""
    schema = "depth int, context long, node int, zeros long, ones long, own double"

    def rows(level: Level) -> pa.RecordBatch:
        columns = [np.full(len(level.node), level.depth, np.int32), level.node >> 8, (level.node & 255).astype(np.int32)]
        columns += [level.zeros.astype(np.int64), level.ones.astype(np.int64), level.own]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["depth", "context", "node", "zeros", "ones", "own"])

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, levels in _run_blocks(batches):
            yield from map(rows, levels)

    groups = group_runs(runs.withColumn("trained", F.col("n")))
    shortest = pa.Table.from_batches([rows(level) for level in shortest_levels(groups)])
    return runs.sparkSession.createDataFrame(shortest, schema).union(groups.mapInArrow(longest, schema))


def run_chances(groups: DataFrame, shortest: list[Level]) -> DataFrame:
    """key, n, chance: log10 probability of the last byte of each run after the bytes before it.

    Each choice takes the longest context that training saw.  Keys are mixed for
    use in a slot table, as the low bits of runs are alike.
    """
    shared = groups.sparkSession.sparkContext.broadcast([vars(level) for level in shortest])

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above = [Level(**level) for level in shared.value]
        for keys, n, levels in _run_blocks(batches):
            _mix_down(levels, above[-1])
            nodes, bits = _choices(keys)
            one, left = np.full(len(nodes), 0.5), np.arange(len(nodes))
            for level in reversed(above + levels):
                place, found = level.find(nodes[left])
                one[left[found]] = level.one[place[found]]
                left = left[~found]
            chance = np.log10(np.where(bits == 1, one, 1 - one)).reshape(-1, 8).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(mix(keys.view(np.uint64)).view(np.int64)), pa.array(n), pa.array(chance)], ["key", "n", "chance"])

    return groups.mapInArrow(chances, "key long, n long, chance double")


_SCANNED = "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, logs double, score double, rare array<long>, rare_runs array<long>"


def _lists(values: np.ndarray, kept: np.ndarray, first: np.ndarray) -> pa.Array:
    """The ``kept`` ones of each text's values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[first].astype(np.int32)), pa.array(values[kept].view(np.int64)))


def _scorer(runs: Broadcast, words: Broadcast) -> Callable:
    """Task code that scores texts; runs and words that aren't in the tables are left for a join."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, known = SlotTable.spread(**runs.value), SlotTable.spread(**words.value)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                keys, first_run = _runs(block)
                keys = mix(keys)
                slots, scored = chances.find(keys)
                score = np.where(scored, chances.values["chance"][slots], 0)
                hashes, first = _word_hashes(block)
                slots, found = known.find(hashes)
                counts = np.where(found, known.values["n"][slots], 0)
                kept = batch.slice(block.first_row, block.rows)
                columns = [
                    kept.column("doc_id"),
                    kept.column("held_out"),
                    pa.array(np.diff(block.starts)),
                    pa.array(np.diff(first)),
                    pa.array(sum_by_text(found, first)),
                    pa.array(sum_by_text(np.log10(counts + 1), first)),
                    pa.array(sum_by_text(score, first_run)),
                    _lists(hashes, ~found, first),
                    _lists(keys, ~scored, first_run),
                ]
                names = ["doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "logs", "score", "rare", "rare_runs"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return scan


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores every document by a model of those that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score and bits_per_byte.  Words are cut at white space, A-Z lower-cased;
    the base is their add-one log10 probability.  A null text is empty: it has
    its end mark only.  Each input row gives one row.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"))
    kept_out = F.coalesce("held_out", F.lit(False))
    training = texts.filter(~kept_out).select("text")
    trained, others = (_count_by_task(part, _runs) for part in (training, texts.filter(kept_out).select("text")))
    groups = group_runs(trained.withColumn("trained", F.col("n")).union(others.withColumn("trained", F.lit(0))))
    chances = write_table(run_chances(groups, shortest_levels(groups)))
    runs = context.broadcast(slot_entries(chances, "key", "n", {"chance": np.float64}, RUN_BITS))
    vocabulary = write_table(count_keys(training, _word_hashes))
    words = context.broadcast(slot_entries(vocabulary, "key", "n", {"n": np.int64}, WORD_BITS))
    totals = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()

    scanned = write_table(texts.mapInArrow(_scorer(runs, words), _SCANNED).withColumn("row", F.monotonically_increasing_id()))
    rare = scanned.select("row", F.explode("rare").alias("key")).join(large_side(vocabulary), "key")
    found = rare.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    rare_runs = scanned.select("row", F.explode("rare_runs").alias("key")).join(large_side(chances), "key")
    found_runs = rare_runs.groupBy("row").agg(F.sum("chance").alias("more_score"))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    base = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(totals["tokens"] + totals["words"] + 1)
    return scanned.drop("rare", "rare_runs").join(large_side(found), "row", "left").join(large_side(found_runs), "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
