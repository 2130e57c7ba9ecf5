"""The trie of all conversation prefixes, by collapsing whole conversations first.

Equal conversations become one weighted sequence with the list of its members.
Sequences that are a proper prefix of another are told from the leaves by an
anti-join.  Every node is then the aggregate of the sequences that pass through
it, so a node costs the distinct sequences below it, not the conversations.

A prefix is named by its length and by two 64-bit sums (exclusive or) over its
turns' hashes with their places.  So prefixes are running totals, which also
long conversations get in blocks, and no task needs a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.llm.storage import SMALL_ROWS, settle, write_table
from playmetrics.operators.hot_keys import join_facts

# Turns of a conversation that are counted through by one task.
BLOCK_TURNS = 512

# Members whose ids lie in a range of so many are listed together.
ID_RANGE = 1024

NODE = ["depth", "key_1", "key_2"]

_COMBINE = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}


def running_totals(rows: DataFrame, group: str, block: Column, order: list[Column], totals: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """Adds totals over the rows of a group up to and including each row.

    ``block`` cuts a group into consecutive parts, which are gone through by
    different tasks; the totals of a group's earlier parts are added after.
    ``totals`` maps a column to an aggregate and what it is taken of.
    """
    cut = rows.withColumn("_block", block)
    within = W.partitionBy(group, "_block").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    before = W.partitionBy(group).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    parts = cut.groupBy(group, "_block").agg(*(total(value).alias(name) for name, (total, value) in totals.items()))
    earlier = parts.select(group, "_block", *(total(name).over(before).alias(f"_{name}") for name, (total, _) in totals.items()))
    earlier = earlier.filter(F.col(f"_{next(iter(totals))}").isNotNull())
    here = cut.withColumns({name: total(value).over(within) for name, (total, value) in totals.items()})
    added = {name: _COMBINE[total](F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name, (total, _) in totals.items()}
    return here.join(earlier, [group, "_block"], "left").withColumns(added).drop("_block", *(f"_{name}" for name in totals))


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place, hash_1, hash_2, n_bytes for every turn of a conversation, in order.

    Turns without a number come first; equal numbers are ordered by role and
    text.  A missing role or text is empty.  Rows without a conv_id belong to no
    conversation and are left out.
    """
    said = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *said).filter("conv_id is not null")
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**60)))
    placed = running_totals(turns, "conv_id", block, [F.asc_nulls_first("turn"), F.col("role"), F.col("text")], {"place": (F.sum, F.lit(1))})
    return placed.select(
        "conv_id", "place", F.xxhash64("role", "text").alias("hash_1"), F.xxhash64(F.lit(1), "text", "role").alias("hash_2"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    )


def share_openings(turns: DataFrame, base: Column, shared: Column, most_shared: int) -> DataFrame:
    """``turns`` with the first ``shared`` places of each conversation taken from conversation ``base``.

    If the base has fewer turns, all are taken; if it is missing, none.  What
    follows moves up behind them.  Both columns are expressions over conv_id.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("size"))
    heads = sizes.select("conv_id", base.alias("base"), shared.cast("long").alias("shared"))
    bases = sizes.select(F.col("conv_id").alias("base"), F.col("size").alias("base_size"))
    heads = heads.join(bases, "base", "left").withColumn("taken", F.least("shared", F.coalesce("base_size", F.lit(0)))).drop("base_size")
    own = turns.join(heads, "conv_id").filter("place > shared").withColumn("place", F.expr("place - shared + taken"))
    openings = turns.filter(F.col("place") <= most_shared).withColumnRenamed("conv_id", "base")
    opened = openings.join(heads, "base").filter("place <= shared")
    return own.select(turns.columns).union(opened.select(turns.columns))


def _list_members(members: DataFrame) -> DataFrame:
    """sequence, ends_sha256: the hash of each sequence's conversation ids, ascending and joined by commas.

    Ids are joined in ranges first, which bounds the length of each part.  Only
    a sequence with several parts needs them one after another, and the hash is
    then fed part by part.
    """
    parts = members.groupBy("sequence", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    parts = settle(parts)
    counts = parts.groupBy("sequence").agg(F.count("*").alias("parts"), F.first("ids").alias("ids"))
    single = counts.filter("parts = 1").select("sequence", F.sha2("ids", 256).alias("ends_sha256"))
    several = parts.join(counts.filter("parts > 1").select("sequence"), "sequence", "left_semi")

    def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(sequence, digest):
            return pa.RecordBatch.from_arrays([pa.array([sequence], pa.int64()), pa.array([digest.hexdigest()])], ["sequence", "ends_sha256"])

        current, digest = None, None
        for batch in batches:
            for sequence, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids")):
                if sequence != current:
                    if digest:
                        yield row(current, digest)
                    current, digest = sequence, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.as_py().encode())
        if digest:
            yield row(current, digest)

    ordered = several.repartition("sequence").sortWithinPartitions("sequence", "part").select("sequence", "ids")
    return single.union(ordered.mapInArrow(feed, "sequence long, ends_sha256 string"))


def build_trie(conv_ids: DataFrame, turns: DataFrame) -> DataFrame:
    """One row for every distinct prefix of the conversations in ``conv_ids``, the empty one included.

    ``turns`` is laid out like the result of :func:`number_turns`; places run
    from 1 without gaps.  Conversations without a turn end at the root.

    A node has conv_id (its smallest member), depth, parent_conv_id (null for
    the root), n_convs (members), n_children, n_leaves (childless nodes at or
    below it), saved_tokens (bytes that needn't be stored again: over all nodes
    at or below it, the last text's size for every member but one) and
    ends_sha256 (of the members that end there).
    """
    keyed = turns.withColumns({f"key_{i}": F.xxhash64(F.lit(i), "place", "hash_1", "hash_2") for i in (1, 2)})
    whole = keyed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("key_1").alias("key_1"), F.bit_xor("key_2").alias("key_2"), F.sum("n_bytes").alias("total"))
    whole = settle(conv_ids.select("conv_id").distinct().join(whole, "conv_id", "left").na.fill(0))
    sequences = settle(whole.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("sequence"), F.first("total").alias("total")))
    members = join_facts(whole, sequences.select(*NODE, "sequence"), NODE, SMALL_ROWS).select("sequence", "conv_id")

    # One conversation stands for each sequence; these are its prefixes.
    steps = keyed.withColumnRenamed("conv_id", "sequence").join(sequences.select("sequence"), "sequence", "left_semi")
    steps = steps.select("sequence", F.col("place").alias("depth"), "n_bytes", F.col("key_1").alias("step_1"), F.col("key_2").alias("step_2"))
    totals = {"key_1": (F.bit_xor, F.col("step_1")), "key_2": (F.bit_xor, F.col("step_2")), "so_far": (F.sum, F.col("n_bytes"))}
    steps = running_totals(settle(steps), "sequence", F.floor(F.col("depth") / BLOCK_TURNS), [F.col("depth")], totals)
    root = sequences.select("sequence", F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "key_1", "key_2", "so_far")))
    prefixes = write_table(steps.select(root.columns).union(root))

    lengths = sequences.select("sequence", F.col("depth").alias("length"), "weight", "total")
    proper = prefixes.join(lengths, "sequence").filter("depth < length").select(*NODE).distinct()
    leaves = sequences.join(proper, NODE, "left_anti").select("sequence", F.lit(1).alias("leaf"))
    ends = lengths.join(leaves, "sequence", "left").join(_list_members(members), "sequence")

    # A node belongs to the sequence with its smallest member.  A sequence owns
    # its prefixes from some depth on, and the one before has the parent's name.
    named = join_facts(prefixes, settle(prefixes.groupBy(*NODE).agg(F.min("sequence").alias("conv_id"))), NODE, SMALL_ROWS)
    named = write_table(named.join(ends.select("sequence", "total"), "sequence").withColumn("rest", F.expr("total - so_far + n_bytes")).drop("total", "so_far", "n_bytes"))
    owns = F.col("conv_id") == F.col("sequence")
    owned = named.groupBy("sequence").agg(
        F.min(F.when(owns, F.col("depth"))).alias("first_owned"), F.coalesce(F.max(F.when(owns, F.col("rest"))), F.lit(0)).alias("owned_rest"),
        F.max(F.when(~owns, F.col("conv_id"))).alias("above"),
    )
    passing = named.join(owned.join(ends, "sequence"), "sequence")
    parent = F.when(F.col("depth") > F.col("first_owned"), F.col("sequence")).when(F.col("depth") > 0, F.col("above"))
    next_owned = (F.col("depth") + 1 >= F.col("first_owned")) & (F.col("depth") < F.col("length"))
    nodes = passing.groupBy(*NODE).agg(
        F.min("sequence").alias("conv_id"),
        F.max(F.when(owns, parent)).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if(next_owned).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.expr("weight * rest - least(rest, owned_rest)")).alias("saved_tokens"),
        F.coalesce(F.max(F.when(F.col("depth") == F.col("length"), F.col("ends_sha256"))), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
