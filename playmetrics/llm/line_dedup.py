"""Removes near-duplicate lines across documents with DataFrame functions alone.

Every distinct line gets ``BANDS * ROWS`` min-hashes of its character shingles,
taken as runs of ``SHINGLE_BYTES`` bytes of its UTF-8 form.  Lines that agree on
a whole band meet in a bucket.  Groups of near copies mostly are edits of one
line, which meets more lines than any of them does.  So each bucket is first
compared with the line that meets most others, its hub, which connects nearly
all copies.  Only lines around a hub that are still apart can have links left to
find.  If they are few, they are compared with each other; if they are many,
only those that share a rare shingle.  Short sketches rule out nearly all pairs
that aren't similar; the others take the exact Jaccard similarity.  Linked lines
form components, and of each component the first occurrence stays, by document
id and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.llm.components import connected_components
from playmetrics.llm.storage import large_side, settle, small_side, store_rows, write_table

SHINGLE_BYTES = 8
SIMILARITY = 0.8

# At the least similarity two lines share a band with a chance of 0.999.
BANDS = 13
ROWS = 4

# Lines of fewer bytes have too few shingles to part them.
SHORT_LINE = 64

# Bits of a bucket's number.  Zeros in the others are compressed away.
BUCKET_BITS = 48

# Buckets of more than two lines that are broadcast at most: 8 bytes each.
LARGER_BUCKETS = 1_000_000

# Numbers of 64 bits that sketch a line.
SKETCH_WORDS = 16

# Lines around a hub whose sketches are all compared with each other.
SMALL_STAR = 500


def _lines(documents: DataFrame) -> DataFrame:
    """_stored_row, doc_id, line_no, line, id (a 64-bit hash of the line) for every line that isn't blank."""
    texts = documents.select("_stored_row", F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
    return texts.filter(F.trim("line") != "").withColumn("id", F.xxhash64("line"))


def _shingle_hash(line: Column, at: Column) -> Column:
    return F.hash(F.substring(line, at, F.lit(SHINGLE_BYTES)))


def _shingle_starts(line: Column) -> Column:
    """Where the shingles begin; a shorter line is one shingle."""
    return F.sequence(F.lit(1), F.greatest(F.octet_length(line) - SHINGLE_BYTES + 1, F.lit(1)))


def _bands(lines: DataFrame) -> DataFrame:
    """id, buckets: the bucket of each distinct line in every band.

    A shingle's hash deals it to one of ``ROWS`` parts, and each band takes the
    least shingle of every part in an order of its own.  Parts of a short line
    hold too few shingles for that, so it has a second row, with all of them in
    every part.  Flipping bits of one hash gives as many orders as there are
    patterns; the patterns differ in their first bits, so that the least
    shingles of different orders are different ones.

    Lines are brought together by id first, as their text is smaller than their
    min-hashes; all sums after that stay within a task.
    """
    patterns = [((i * 2**32 // BANDS) ^ (i * 0x9E3779B1 % (2**32 // BANDS))) - 2**31 for i in range(BANDS)]
    distinct = lines.groupBy("id").agg(F.first("line").alias("line")).select("id", F.col("line").cast("binary").alias("line"))
    turns = F.sequence(F.lit(0), F.when(F.octet_length("line") < SHORT_LINE, ROWS).otherwise(0))
    placed = distinct.select("id", "line", F.explode(turns).alias("turn")).select("id", "turn", "line", F.explode(_shingle_starts(F.col("line"))).alias("at"))
    hashed = placed.select("id", "turn", _shingle_hash(F.col("line"), F.col("at")).alias("hash"))
    part = F.when(F.col("turn") == 0, F.pmod("hash", F.lit(ROWS))).otherwise(F.col("turn") + (ROWS - 1))
    order = F.when(F.col("turn") == 0, F.col("hash")).otherwise(F.hash("hash", "turn"))
    dealt = hashed.select("id", part.alias("part"), order.alias("hash"))
    least = dealt.groupBy("id", "part").agg(*(F.min(F.col("hash").bitwiseXOR(F.lit(p))).alias(f"least_{b}") for b, p in enumerate(patterns)))
    bands = (F.bit_xor(F.xxhash64(F.lit(b), "part", f"least_{b}")) for b in range(BANDS))
    return least.groupBy("id", (F.col("part") >= ROWS).alias("whole")).agg(*(c.alias(f"band_{b}") for b, c in enumerate(bands))).select(
        "id", F.array(*(F.shiftrightunsigned(f"band_{b}", 64 - BUCKET_BITS) for b in range(BANDS))).alias("buckets")
    )


def _bucket_members(bands: DataFrame) -> DataFrame:
    """id, bucket: the lines of all buckets that have more than one.

    Most of these have two, which the bucket's least and greatest id name.
    """
    every = bands.select("id", F.explode("buckets").alias("bucket"))
    shared = every.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("greatest"), F.count("*").alias("size"))
    shared = settle(shared.filter("size > 1"))
    larger = small_side(settle(shared.filter("size > 2").select("bucket")), LARGER_BUCKETS)
    pairs = shared.filter("size = 2").select(F.explode(F.array("least", "greatest")).alias("id"), "bucket")
    return settle(pairs.union(every.join(larger, "bucket").select("id", "bucket")))


def _shingles(line: Column) -> Column:
    """The different shingles of a line, as an array.

    The line is an element of an array itself, as Spark would copy a column of
    bytes for every shingle.
    """
    hashes = lambda text: F.transform(_shingle_starts(text), lambda at: _shingle_hash(text, at))
    return F.array_distinct(F.transform(F.array(line), hashes)[0])


def _sets(texts: DataFrame) -> DataFrame:
    """id, shingles.  ``inline`` makes Spark compute them once, and not again for every use."""
    return texts.select("id", F.inline(F.array(F.struct(_shingles(F.col("line")).alias("shingles")))))


def _sketches(texts: DataFrame) -> DataFrame:
    """id, size (number of different shingles) and a sketch of ``SKETCH_WORDS`` numbers for each line.

    A shingle flips one bit.  So two sketches differ in no more bits than the
    lines have shingles that the other one lacks.
    """
    words = (F.expr(f"bit_xor(if(pmod(shingle, {SKETCH_WORDS}) = {i}, shiftleft(1L, shingle div {SKETCH_WORDS} & 63), 0L))") for i in range(SKETCH_WORDS))
    held = _sets(texts).select("id", F.explode("shingles").alias("shingle"))
    return held.groupBy("id").agg(F.count("*").alias("size"), *(w.alias(f"sketch_{i}") for i, w in enumerate(words)))


def _other(frame: DataFrame) -> DataFrame:
    return frame.select(*(F.col(c).alias(f"other_{c}") for c in frame.columns))


def _may_be_similar() -> Column:
    """Whether a line and the other one can be similar, by the bits in which their sketches differ."""
    differ = sum((F.bit_count(F.col(f"sketch_{i}").bitwiseXOR(F.col(f"other_sketch_{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    return differ <= (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("size") + F.col("other_size")) + 1e-6


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """a, b: those of the pairs whose exact Jaccard similarity is high enough, each once."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first, second = (texts.select(F.col("id").alias(name), F.col("line").alias(f"line_{name}")) for name in "ab")
    both = F.struct(*(_shingles(F.col(f"line_{name}")).alias(f"set_{name}") for name in "ab"))
    sets = pairs.join(large_side(first), "a").join(large_side(second), "b").select("a", "b", F.inline(F.array(both)))
    counts = F.struct(F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both"))
    counted = sets.select("a", "b", F.inline(F.array(counts)))
    return write_table(counted.filter(F.col("shared") >= SIMILARITY * (F.col("both") - F.col("shared"))).select("a", "b"))


def _stars(members: DataFrame) -> DataFrame:
    """hub, id: the lines that share a bucket with its hub, the one that meets most lines in all its buckets."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    reach = settle(members.join(large_side(sizes), "bucket").groupBy("id").agg(F.sum("size").alias("reach")))
    hubs = members.join(large_side(reach), "id").groupBy("bucket").agg(F.max(F.struct("reach", "id"))["id"].alias("hub"))
    return settle(members.join(large_side(settle(hubs)), "bucket").filter("id != hub").select("hub", "id").distinct())


def _pairs_with_hubs(members: DataFrame) -> DataFrame:
    """a, b: the lines of each bucket with its hub."""
    return _stars(members).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _still_apart(members: DataFrame) -> DataFrame:
    """``members`` (id, bucket, group) of buckets with several groups, and whether a line is outside of the bucket's largest one.

    ``lines`` has the number of lines in the bucket.  Of two lines in different
    groups, one at least is outside.
    """
    sizes = members.groupBy("bucket", "group").agg(F.count("*").alias("lines"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("lines", "group"))["group"].alias("largest"), F.sum("lines").alias("lines"), F.count("*").alias("groups"))
    largest = settle(largest.filter("groups > 1").drop("groups"))
    return settle(members.join(small_side(largest), "bucket").select("id", "bucket", "group", "lines", (F.col("group") != F.col("largest")).alias("outside")))


def _pairs_apart(lines: DataFrame, others: DataFrame, key: str, condition: Column) -> DataFrame:
    """a, b: lines that are outside, and others with the same key, if they are in different groups and meet the condition."""
    others = _other(others).withColumnRenamed(f"other_{key}", key)
    met = lines.filter("outside").join(large_side(others), key)
    met = met.filter(F.expr("group != other_group and (id < other_id or not other_outside)") & condition)
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))


def _pairs_by_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """a, b: lines of different groups that may be similar, without comparing all lines of a bucket.

    With the shingles of every line in one order, the first that similar lines
    share has so few before it that the rest can make them similar.  Rare
    shingles come first, so lines that only have a passage in common don't meet.
    """
    lines = _still_apart(members).groupBy("id", "group").agg(F.bool_or("outside").alias("outside"))
    texts = write_table(texts.join(large_side(settle(lines)), "id").select("id", "line"))
    sketches = settle(_sketches(texts))
    lines = settle(lines.join(large_side(sketches.select("id", "size")), "id"))
    held = write_table(_sets(texts).select("id", F.explode("shingles").alias("shingle")))
    known = settle(held.groupBy("shingle").agg(F.count("*").alias("lines")))
    place = F.row_number().over(W.partitionBy("id").orderBy("lines", "shingle"))
    first = lambda share: F.col("place") <= F.col("size") - F.ceil(share * F.col("size") - 1e-6) + 1
    placed = held.join(large_side(known), "shingle").select("id", "shingle", place.alias("place")).join(large_side(lines), "id")
    longer = settle(placed.filter(first(SIMILARITY)))
    shorter = settle(longer.filter(first(2 * SIMILARITY / (1 + SIMILARITY))))
    enough = f"least(size - place, other_size - other_place) + 1 >= {SIMILARITY / (1 + SIMILARITY)} * (size + other_size) - 1e-6"
    found = _pairs_apart(longer, shorter, "shingle", F.expr(f"size >= other_size and {enough}"))
    found = settle(found.union(_pairs_apart(shorter, longer, "shingle", F.expr(f"size < other_size and {enough}"))).distinct())
    sketched = found.join(large_side(sketches), F.col("a") == F.col("id")).join(large_side(_other(sketches)), F.col("b") == F.col("other_id"))
    return sketched.filter(_may_be_similar()).select("a", "b")


def similar_lines(lines: DataFrame) -> DataFrame:
    """a, b: links between different lines that connect each group of similar ones.

    Results of a step are stored, so that no later one repeats its comparisons.
    """
    members = _bucket_members(write_table(_bands(lines)))
    wanted = settle(members.select("id").distinct())
    texts = write_table(lines.join(small_side(wanted), "id", "left_semi").groupBy("id").agg(F.first("line").cast("binary").alias("line")))
    stars = _stars(members)
    groups = connected_components(_similar(stars.select(F.col("id").alias("a"), F.col("hub").alias("b")), texts))

    around = stars.join(small_side(groups), F.col("id") == F.col("node"), "left").select("id", F.col("hub").alias("bucket"), F.coalesce("component", "id").alias("group"))
    apart = _still_apart(settle(around))
    few, many = apart.filter(F.col("lines") <= SMALL_STAR), apart.filter(F.col("lines") > SMALL_STAR)
    sketches = settle(_sketches(texts.join(small_side(settle(few.select("id").distinct())), "id", "left_semi")))
    few = settle(few.join(large_side(sketches), "id"))
    pairs = _pairs_apart(few, few, "bucket", _may_be_similar())
    if not many.isEmpty():
        pairs = pairs.union(_pairs_by_shingles(many.select("id", "bucket", "group"), texts))
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_similar(pairs, texts))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """_stored_row, dropped: the numbers of the lines that a similar line elsewhere makes redundant."""
    lines = _lines(documents)
    groups = connected_components(similar_lines(lines))
    placed = lines.select("_stored_row", "doc_id", "line_no", "id").join(small_side(groups), F.col("id") == F.col("node"), "left")
    placed = settle(placed.select("_stored_row", "doc_id", "line_no", F.coalesce("component", "id").alias("component")))
    here = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_stored_row", "line_no")
    kept = settle(placed.groupBy("component").agg(F.min(here).alias("kept"), F.count("*").alias("size")).filter("size > 1").drop("size"))
    redundant = placed.join(small_side(kept), "component").filter(~here.eqNullSafe(F.col("kept")))
    return redundant.groupBy("_stored_row").agg(F.collect_set("line_no").alias("dropped"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without lines that repeat an earlier one, exactly or nearly.

    All columns stay; ``text`` loses the lines.  Blank lines are never dropped
    or compared, and a null text stays null.  Every row is a document of its own,
    also if its doc_id is null or repeated; rows without one come last.  A
    document whose every line is redundant keeps its row with an empty text.
    """
    stored = store_rows(documents)
    repeated = settle(repeated_lines(stored)).select("_stored_row", F.col("dropped").alias("_repeated_lines"))
    joined = stored.join(small_side(repeated), "_stored_row", "left")
    kept = F.filter(F.split(F.col("text").cast("string"), "\n"), lambda line, at: ~F.array_contains("_repeated_lines", at))
    text = F.when(F.col("_repeated_lines").isNull(), F.col("text")).when(F.trim(F.array_join(kept, "")) == "", F.lit("")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).select(*documents.columns)
