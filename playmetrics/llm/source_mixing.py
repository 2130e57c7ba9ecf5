"""Mixes sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a word budget.  Whole epochs of a source come first; the
rest of its budget goes to documents in the order of their sampling keys
``-ln(u) / quality``, where ``u`` is a hash of the document id, so that better
documents tend to come first and reruns agree.  The last document may be cut:
a source gets its budget to the word.

The running sums along the keys never bring a source into one task: keys are
counted in narrow ranges, the range where the budget ends is found from those
counts (in two steps of refinement), and only documents of that range are
lined up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.llm.storage import settle, small_side, store_rows
from playmetrics.llm.texts import NOT_SPACE, find_words, sum_by_text, text_blocks

# Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (1, 2, 3)

# A source is read at most this often.
MAX_EPOCHS = 3

# Keys are counted in ranges of this width, then of the finer one.
KEY_RANGES = (1 / 256, 1 / 65536)

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 256)]] = True


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, quality = [], []
        for block in text_blocks(batch.column("text")):
            filled = NOT_SPACE[block.data]
            sizes.append(np.diff(find_words(block, filled).first))
            letters = sum_by_text(_LETTERS[block.data], block.starts)
            quality.append((letters + 1) / (sum_by_text(filled, block.starts) + 1))
        if sizes:
            others = batch.drop_columns(["text"])
            columns = [*others.columns, pa.array(np.concatenate(sizes)), pa.array(np.concatenate(quality) ** 4)]
            yield pa.RecordBatch.from_arrays(columns, [*others.schema.names, "size", "quality"])


def measure_documents(documents: DataFrame, *row_keys: str) -> DataFrame:
    """doc_id, source, the ``row_keys`` (long), size in words, and quality between 0 and 1.

    Quality is the share of letters among the characters that are not white
    space, to the fourth power; tables and decorated text get little of it.
    """
    measured = "".join(f", {key} long" for key in row_keys)
    return documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), *row_keys, F.col("text").cast("string")).mapInArrow(
        _measure, f"doc_id long, source string{measured}, size long, quality double"
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """source, source_size, target: each source's share of all words.

    Sources in code-point order (null last) weigh ``weights``, repeating.  A
    target stops at ``max_epochs`` times the source's size; what is over goes
    to the others by weight, until none is above.  In the order of size per
    weight, that is one pass: a source is full if its share of what the
    sources before it left is more than it can give.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    order = W.orderBy(F.col("most") / F.col("weight"), "place")
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    share = F.col("left") * F.col("weight") / F.col("weight_left")
    return (
        totals.select("*", place.alias("place"), weight.alias("weight"), (max_epochs * F.col("source_size")).alias("most"))
        .withColumn("left", F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(after))
        .withColumn("full", F.col("most") <= share)
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "place", F.col("left") / F.col("weight_left")))).over(W.partitionBy())["col3"])
        .select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def _budget_ends(keyed: DataFrame, budgets: DataFrame) -> DataFrame:
    """source, epochs, last_range, words_left: where the rest of each budget ends along the keys."""
    ends = budgets.select("source", "source_size", "target", "epochs", "words_left", F.lit(None).cast("long").alias("last_range"))
    wider = None
    for width in KEY_RANGES:
        within = keyed.join(small_side(ends), keyed["source"].eqNullSafe(ends["source"])).drop(keyed["source"])
        if wider:
            within = within.filter(F.floor(F.col("key") / wider) == F.col("last_range"))
        along = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, 0)
        counted = (
            within.groupBy("source", F.floor(F.col("key") / width).alias("range"))
            .agg(F.sum("size").alias("words"), F.first("words_left").alias("left"))
            .withColumn("until", F.sum("words").over(along))
            .filter(F.col("until") >= F.col("left"))
            .groupBy("source")
            .agg(F.min_by(F.struct("range", (F.col("left") - F.col("until") + F.col("words")).alias("left")), "range").alias("end"))
        )
        ends = settle(
            ends.alias("e")
            .join(counted.alias("c"), F.col("e.source").eqNullSafe(F.col("c.source")), "left")
            .select("e.source", "source_size", "target", "epochs", F.coalesce("end.left", F.lit(0)).alias("words_left"), F.coalesce("end.range", F.lit(-1)).alias("last_range"))
        )
        wider = width
    return ends


def mix_sources(sizes: DataFrame, targets: DataFrame, seed: int = 17, row_key: str | None = None) -> DataFrame:
    """doc_id, size, source_size, target, taken: the words that the mix takes of each document.

    ``sizes`` has doc_id, source, size and quality, ``targets`` has source,
    source_size and target.  ``taken`` counts repeats: a trainer reads that
    many words of the text, starting over at its end.  Empty documents take
    nothing; null sources form one source; rows with one id and size are
    interchangeable.  A ``row_key`` among the columns of ``sizes`` is returned,
    too, and draws the rows without an id.
    """
    drawn_by = F.coalesce("doc_id", row_key) if row_key else F.col("doc_id")
    hashed = (F.xxhash64(drawn_by, F.lit(seed)).bitwiseAND((1 << 52) - 1) + 1) / F.lit(float(1 << 52))
    keyed = sizes.withColumn("key", -F.log(hashed) / F.greatest("quality", F.lit(0.01)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = settle(
        targets.withColumn("epochs", epochs).withColumn("words_left", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    )
    ends = small_side(_budget_ends(keyed, budgets))
    placed = keyed.join(ends, keyed["source"].eqNullSafe(ends["source"])).drop(ends["source"])
    placed = placed.withColumn("range", F.floor(F.col("key") / KEY_RANGES[-1]))
    line = W.partitionBy("source").orderBy("key", "doc_id", "size", *filter(None, [row_key])).rowsBetween(W.unboundedPreceding, -1)
    room = F.col("words_left") - F.coalesce(F.sum("size").over(line), F.lit(0))
    inside = placed.filter(F.col("range") == F.col("last_range")).withColumn("more", F.greatest(F.lit(0), F.least("size", room)))
    outside = placed.filter(F.col("range") != F.col("last_range")).withColumn(
        "more", F.when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(0)
    )
    taken = (F.col("epochs") * F.col("size") + F.col("more")).cast("long").alias("taken")
    return inside.unionByName(outside).select("doc_id", "size", "source_size", "target", taken, *filter(None, [row_key]))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix of ``documents`` (doc_id, source, text) by the default weights."""
    sizes = settle(measure_documents(documents))
    return mix_sources(sizes, source_targets(sizes))


def select_mix(documents: DataFrame) -> DataFrame:
    """The documents that the mix reads, with ``taken``: how many words it takes of each.

    A number above the text's own words means that it is read again from its
    start.  A column that is already called ``taken`` is replaced.  Every row has
    a share of its own, also if its doc_id is missing or repeated.
    """
    stored = store_rows(documents)
    sizes = settle(measure_documents(stored, "_stored_row"))
    mixed = mix_sources(sizes, source_targets(sizes), row_key="_stored_row").filter("taken > 0")
    joined = stored.join(mixed.select("_stored_row", F.col("taken").alias("_mixed_taken")), "_stored_row")
    return joined.withColumn("taken", F.col("_mixed_taken")).drop("_stored_row", "_mixed_taken")
