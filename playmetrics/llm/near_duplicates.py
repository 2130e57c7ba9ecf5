"""Near-duplicate documents: a Jaccard join on word shingles by chosen paths.

Documents with equal shingle sets are one class from the start.  Classes are
split into buckets: a bucket draws a few of ``COORDINATES`` min-hash positions
and sends every member along each of them to the bucket of its value there, so
similar sets keep meeting while others part.  Buckets are split until few
members are left, which are compared with each other; the whole is repeated
``RUNS`` times to reach the target recall.  A bucket that ``DEPTH`` splits don't
break up is a group of near copies and stays together.

What meets and looks alike makes candidate groups.  Within each of them every
pair is then compared exactly, in blocks, so that a large group is spread over
tasks; only counts and one link per member leave a block, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.components import connected_components
from playmetrics.llm.storage import settle, small_side, store_rows, write_table
from playmetrics.llm.texts import (
    LOWER,
    NOT_SPACE,
    TextBlock,
    find_words,
    hash_spans,
    hash_windows,
    mix,
    text_blocks,
    window_starts,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Min-hash positions; the share of them on which candidates agree at least (about
# four standard deviations below the similarity asked for).
COORDINATES = 64
ALIKE = 0.6

# A pair at the least similarity meets in one run with a chance of about 0.63
# for one split and 0.37 for three, so these miss fewer than one in 200.
RUNS = 12
DEPTH = 4

# Members of a bucket that are compared without further splits, and rows of a
# block in the exact comparison.
SMALL_BUCKET = 32
BLOCK_ROWS = 256

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_CHOSEN = np.uint64(int(2**64 / (SIMILARITY * COORDINATES)))


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles, and where each text's begin.

    Words are cut at white space, with A-Z lower-cased.  A text of fewer words
    than a shingle has one shingle of all its words.
    """
    data = LOWER[block.data]
    words = find_words(block, NOT_SPACE[data])
    hashes = hash_spans(data, words.begin, words.end)
    starts = np.flatnonzero(window_starts(words, SHINGLE_WORDS))
    values = hash_windows(hashes, SHINGLE_WORDS, starts)
    counts = np.diff(words.first)
    for length in range(1, SHINGLE_WORDS):
        short = words.first[:-1][counts == length]
        starts = np.concatenate([starts, short])
        values = np.concatenate([values, hash_windows(hashes, length, short)])
    order = np.argsort(starts, kind="stable")
    return values[order], np.searchsorted(starts[order], words.first)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles as two order-free sums, their number, and its min-hashes."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            values, first = shingles(block)
            text = np.repeat(np.arange(block.rows), np.diff(first))
            order = np.lexsort((values, text))
            values, text = values[order], text[order]
            new = np.ones(len(values), dtype=bool)
            new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
            values, first = values[new], np.searchsorted(text[new], np.arange(block.rows + 1))
            filled = np.flatnonzero(np.diff(first))
            least = np.zeros((block.rows, COORDINATES), dtype=np.uint64)
            sums = np.zeros((2, block.rows), dtype=np.uint64)
            if len(filled):
                for i, factor in enumerate(_FACTORS):
                    least[filled, i] = np.minimum.reduceat(values * factor, first[filled])
                for i in range(2):
                    sums[i, filled] = np.add.reduceat(mix(values + np.uint64(i)), first[filled])
            columns = [
                batch.column("doc_id").slice(block.first_row, block.rows),
                *map(pa.array, sums.view(np.int64)),
                pa.array(np.diff(first)),
                _binary(mix(least).astype(np.uint32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "sum_1", "sum_2", "n_shingles", "hashes"])


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The rows of a column that ``_binary`` made."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), COORDINATES)


def _onward(ids: np.ndarray, bucket: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sends the members of each bucket on along the positions that the bucket draws."""
    for i, factor in enumerate(_FACTORS):
        rows = np.flatnonzero(mix(bucket ^ factor) < _CHOSEN)
        if len(rows):
            onward = mix(mix(bucket[rows] + factor) ^ hashes[rows, i])
            columns = [pa.array(ids[rows]), pa.array(onward.view(np.int64)), _binary(hashes[rows].astype(np.uint8))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "bucket", "hashes"])


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first buckets of every run; from there on a byte of each min-hash is enough."""
    for batch in batches:
        for run in range(RUNS):
            bucket = mix(np.full(batch.num_rows, run + 1, dtype=np.uint64))
            yield from _onward(batch.column("id").to_numpy(), bucket, _matrix(batch.column("hashes"), np.uint32))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket = batch.column("bucket").to_numpy().view(np.uint64)
        yield from _onward(batch.column("id").to_numpy(), bucket, _matrix(batch.column("hashes"), np.uint8))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a bucket that agree on enough min-hashes; rows come sorted by bucket."""
    rest = None
    for batch in batches:
        rest = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
        bucket = rest.column("bucket").to_numpy()
        whole = int(np.searchsorted(bucket, bucket[-1]))
        yield from _alike(rest.slice(0, whole))
        rest = rest.slice(whole)
    if rest is not None:
        yield from _alike(rest)


def _alike(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    ids, bucket, hashes = batch.column("id").to_numpy(), batch.column("bucket").to_numpy(), _matrix(batch.column("hashes"), np.uint8)
    for distance in range(1, batch.num_rows):
        rows = np.flatnonzero(bucket[distance:] == bucket[:-distance])
        if not len(rows):
            return
        rows = rows[(hashes[rows] == hashes[rows + distance]).mean(axis=1) >= ALIKE]
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[rows + distance])], ["a", "b"])


def candidate_links(classes: DataFrame) -> DataFrame:
    """a, b: links that hold candidate groups together, from ``classes`` (id, hashes)."""
    schema = "id long, bucket long, hashes binary"
    members, links = classes.select("id", "hashes"), None
    for depth in range(DEPTH):
        members = members.mapInArrow(_split if depth else _enter, schema)
        large = settle(members.groupBy("bucket").count().filter(F.col("count") > SMALL_BUCKET).select("bucket"))
        known = small_side(large)
        small = members.join(known, "bucket", "left_anti").select("id", "bucket", "hashes")
        found = small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare, "a long, b long").distinct()
        links = found if links is None else links.union(found)
        members = settle(members.join(known, "bucket", "left_semi").select("id", "bucket", "hashes"))
    least = members.groupBy("bucket").agg(F.min("id").alias("a"))
    return links.union(members.join(least, "bucket").select("a", F.col("id").alias("b")))


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each class, from the text that stands for it."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            values, first = shingles(block)
            sets = [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]
            kept = batch.slice(block.first_row, block.rows)
            columns = [kept.column(name) for name in ("id", "copies", "candidate", "blocks")]
            rows = pa.RecordBatch.from_arrays(
                [*columns, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "copies", "candidate", "blocks", "shingles"]
            )
            own = np.array([mix(s).sum() for s in sets], dtype=np.uint64).view(np.int64) == kept.column("id").to_numpy()
            yield rows.filter(pa.array(own))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = times[element] > 1
    owner, element = owner[kept], (np.cumsum(times > 1) - 1)[element[kept]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for a in range(0, int(element[-1]) + 1 if len(element) else 0, 8192):
        rows = slice(*np.searchsorted(element, [a, a + 8192]))
        holds = np.zeros((len(sets), 8192), dtype=np.float32)
        holds[owner[rows], element[rows] - a] = 1
        shared += holds @ holds.T
    return shared


def _verify(table: pa.Table) -> pa.Table:
    """Exact links between two blocks of a candidate group, or within one."""
    table = table.take(pa.array(np.unique(table.column("id").to_numpy(), return_index=True)[1]))
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    block, pair = table.column("block").to_numpy(), (table.column("low")[0].as_py(), table.column("high")[0].as_py())
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    sizes, shared = np.array([len(s) for s in sets]), _shared(sets)
    linked = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if pair[0] != pair[1]:
        linked &= block[:, None] != block
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (lower == least).all():
            break
        least = lower
    return pa.table({"id": ids, "least": least, "links": linked @ copies})


def link_documents(documents: DataFrame) -> DataFrame:
    """doc_id, class_id, n_links: the near-duplicate class of every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    ``SIMILARITY`` or more.  ``class_id`` is the least doc_id that links lead
    to, ``n_links`` the number of documents linked to this one, copies
    included.  A text without words (or null) is linked to nothing.  Rows that
    repeat a doc_id count as copies if their texts agree.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = settle(texts.mapInArrow(_sets, "doc_id long, sum_1 long, sum_2 long, n_shingles long, hashes binary"))
    key = ["sum_1", "sum_2", "n_shingles"]
    worded = sets.filter("n_shingles > 0 and doc_id is not null").groupBy(key)
    classes = settle(worded.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("hashes").alias("hashes")).withColumn("id", F.col("sum_1")))

    groups = connected_components(candidate_links(classes))
    groups = groups.union(groups.select("component", "component").distinct())
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(classes, F.col("node") == F.col("id"))
    members = settle(members.select(F.col("doc_id").alias("of"), "id", "copies", F.col("component").alias("candidate"), "blocks"))
    read = texts.join(small_side(members), F.col("doc_id") == F.col("of")).select("id", "copies", "candidate", "blocks", "text")
    filled = read.mapInArrow(_shingle_sets, "id long, copies long, candidate long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = filled.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    checked = settle(spread.groupBy("candidate", "low", "high").applyInArrow(_verify, "id long, least long, links long"))

    linked = connected_components(checked.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = checked.groupBy("id").agg(F.sum("links").alias("links"))
    rooted = classes.join(linked, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("component", "id"))
    named = (
        rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("class_id")), "root")
        .join(links, "id", "left")
        .select(*key, "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return sets.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without those that a near duplicate with a lesser doc_id stands for.

    Every row is a document of its own, also if its doc_id is null or repeated;
    rows without one come last.  Texts without words all stay.
    """
    stored = store_rows(documents)
    links = link_documents(stored.select(F.col("_stored_row").alias("doc_id"), "text"))
    classes = settle(links.filter("n_links > 0 or doc_id != class_id").select(F.col("doc_id").alias("_stored_row"), "class_id"))
    members = stored.select("_stored_row", F.col("doc_id").cast("long").alias("doc_id")).join(small_side(classes), "_stored_row")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_stored_row")
    first = members.groupBy("class_id").agg(F.min(place)["_stored_row"].alias("first"))
    represented = write_table(members.join(first, "class_id").filter("_stored_row != first").select("_stored_row"))
    return stored.join(small_side(represented), "_stored_row", "left_anti").select(*documents.columns)
