"""IP-to-province rules: parse, drop malformed rules and resolve overlaps.

A rule line is pipe-delimited; field 2 and 3 are the inclusive start and end
of the range as integers and field 6 is the province.  Rules are taken in
line order and a rule is kept unless its range shares an address with a rule
already kept, so the kept ranges are pairwise disjoint and every address maps
to at most one province.

Overlap resolution runs as Spark jobs: overlapping pairs come from a bucketed
point-in-range self join (two ranges overlap exactly when one's start lies in
the other), then a rule is decided once the earlier rules it overlaps are
decided.  When no overlapped rule is itself the earlier partner of another
overlap (the usual case), one check decides every rule; otherwise each round
is a small join over the pair table, and the number of rounds is the length
of the longest chain of overlapping rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.parsing import strict_long
from playmetrics.operators.numbering import read_text_lines
from playmetrics.operators.range_join import point_in_range_join
from playmetrics.sources.tables import IP_RULES_SCHEMA

KEPT = "kept"
MALFORMED = "malformed"
OVERLAP = "overlap"


def parse_ip_rules(raw: DataFrame) -> DataFrame:
    """Rule lines with typed bounds and a ``well_formed`` flag.

    A rule is well formed when it has at least seven fields, both bounds are
    decimal integers with start <= end, and the province is not empty.
    """
    fields = F.split(F.col("line"), r"\|", -1)
    start = strict_long(F.get(fields, 2))
    end = strict_long(F.get(fields, 3))
    province = F.get(fields, 6)
    well_formed = (
        (F.size(fields) >= 7)
        & start.isNotNull()
        & end.isNotNull()
        & (start <= end)
        & (province != "")
    )
    return raw.select(
        "rule_no",
        "line",
        start.alias("ip_start"),
        end.alias("ip_end"),
        province.alias("province"),
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
    )


def overlapping_rule_pairs(rules: DataFrame) -> DataFrame:
    """Pairs ``(earlier, later)`` of rule numbers whose closed ranges overlap."""
    starts = rules.select(F.col("rule_no").alias("b_rule"), F.col("ip_start").alias("b_start"))
    ranges = rules.select(
        F.col("rule_no").alias("a_rule"), F.col("ip_start").alias("a_start"), F.col("ip_end").alias("a_end")
    )
    hits = point_in_range_join(starts, "b_start", ranges, "a_start", "a_end", how="inner")
    return (
        hits.where(F.col("a_rule") != F.col("b_rule"))
        .select(
            F.least("a_rule", "b_rule").alias("earlier"),
            F.greatest("a_rule", "b_rule").alias("later"),
        )
        .distinct()
    )


def _checkpoint_if_possible(df: DataFrame, round_no: int) -> DataFrame:
    """Cuts lineage every few rounds when a checkpoint folder is configured."""
    spark = df.sparkSession
    if round_no % 8 == 0 and spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def _decide_in_rounds(status: DataFrame, pairs: DataFrame) -> DataFrame:
    """Decides undecided rules round by round.

    A rule is dropped as soon as a kept earlier rule overlaps it, and kept
    once every earlier rule it overlaps is decided and dropped.  The
    smallest undecided rule is always decidable, so each round makes
    progress.
    """
    round_no = 0
    while status.where(F.col("status").isNull()).limit(1).count() > 0:
        round_no += 1
        earlier_status = pairs.join(
            status.select(F.col("rule_no").alias("earlier"), F.col("status").alias("earlier_status")),
            "earlier",
        )
        decision = earlier_status.groupBy(F.col("later").alias("rule_no")).agg(
            F.max(F.col("earlier_status") == KEPT).alias("any_kept"),
            F.min(F.col("earlier_status").isNotNull()).alias("all_decided"),
        )
        updated = (
            status.join(decision, "rule_no", "left")
            .select(
                "rule_no",
                F.coalesce(
                    F.col("status"),
                    F.when(F.col("any_kept"), F.lit(OVERLAP)).when(F.col("all_decided"), F.lit(KEPT)),
                ).alias("status"),
            )
            .cache()
        )
        updated = _checkpoint_if_possible(updated, round_no)
        updated.count()
        status.unpersist()
        status = updated
    return status


def resolve_ip_rules(raw: DataFrame) -> DataFrame:
    """Every rule with ``status`` (kept, malformed or overlap) and ``conflicts_with``.

    ``conflicts_with`` is, for an overlapping rule, the smallest rule number
    among kept rules sharing an address with it.
    """
    parsed = parse_ip_rules(raw).cache()
    good = parsed.where("well_formed").select("rule_no", "ip_start", "ip_end", "province")
    pairs = overlapping_rule_pairs(good).cache()

    # Rules that no earlier rule overlaps are kept.  When no overlapped rule
    # is itself the earlier partner of another overlap, every overlapped
    # rule meets a kept rule and is dropped, and one check settles all.
    blocked = pairs.select(F.col("later").alias("rule_no")).distinct().withColumn("_blocked", F.lit(True))
    first_guess = good.select("rule_no").join(blocked, "rule_no", "left").select(
        "rule_no", F.when(F.col("_blocked").isNull(), F.lit(KEPT)).alias("status")
    )
    chained = pairs.join(blocked.select(F.col("rule_no").alias("earlier")), "earlier")
    if chained.limit(1).count() == 0:
        status = first_guess.select("rule_no", F.coalesce("status", F.lit(OVERLAP)).alias("status")).cache()
    else:
        status = _decide_in_rounds(first_guess.cache(), pairs)

    kept = status.where(F.col("status") == KEPT).select(F.col("rule_no").alias("partner"))
    both_ways = pairs.select(F.col("earlier").alias("rule_no"), F.col("later").alias("partner")).unionByName(
        pairs.select(F.col("later").alias("rule_no"), F.col("earlier").alias("partner"))
    )
    conflicts = both_ways.join(kept, "partner").groupBy("rule_no").agg(F.min("partner").alias("conflicts_with"))

    return (
        parsed.join(status, "rule_no", "left")
        .join(conflicts, "rule_no", "left")
        .select(
            "rule_no",
            "line",
            "ip_start",
            "ip_end",
            "province",
            F.coalesce(F.col("status"), F.lit(MALFORMED)).alias("status"),
            F.when(F.col("status") == OVERLAP, F.col("conflicts_with")).alias("conflicts_with"),
        )
    )


def read_ip_ranges(raw: DataFrame) -> DataFrame:
    """Kept rules: ``rule_no, ip_start, ip_end, province``, pairwise disjoint."""
    return (
        resolve_ip_rules(raw)
        .where(F.col("status") == KEPT)
        .select("rule_no", "ip_start", "ip_end", "province")
    )


def ip_rule_conflicts(raw: DataFrame) -> DataFrame:
    """Dropped rules with ``reason`` (malformed or overlap) and ``conflicts_with``."""
    return (
        resolve_ip_rules(raw)
        .where(F.col("status") != KEPT)
        .select("rule_no", "line", F.col("status").alias("reason"), "conflicts_with")
    )


def read_ip_rules_text(spark: SparkSession, path: str) -> DataFrame:
    """Rule lines (``rule_no, line``) from one pipe-delimited text file; rule_no is the line number."""
    lines = read_text_lines(spark, path, "_file", "rule_no")
    return lines.select(F.col("rule_no").cast("long").alias("rule_no"), "line")


def load_ip_rules(spark: SparkSession, path: str) -> DataFrame:
    """Raw rule lines (``rule_no, line``) from a Parquet table."""
    return spark.read.schema(IP_RULES_SCHEMA).parquet(path)
