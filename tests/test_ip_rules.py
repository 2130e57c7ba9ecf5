"""IP rule resolution and the bucketed range join against brute-force versions."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lines import rule_lines
from playmetrics.operators.geo import encode_ip_addresses, join_ip_ranges
from playmetrics.operators.range_join import point_in_range_join
from playmetrics.sources.ip_rules import ip_rule_conflicts, read_ip_ranges


def greedy(rules):
    """Keeps rules in order unless they overlap one already kept."""
    kept = []
    for no, start, end, prov in rules:
        if not any(s <= end and start <= e for _, s, e, _ in kept):
            kept.append((no, start, end, prov))
    return kept


def make_rules(draw_ranges):
    return [f"a|b|{s}|{e}|c|d|p{i % 5}" for i, (s, e) in enumerate(draw_ranges)]


range_pairs = st.lists(
    st.tuples(st.integers(0, 2**20), st.integers(0, 2**18)).map(lambda t: (t[0], t[0] + t[1])),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(range_pairs)
def test_resolution_matches_greedy(spark, pairs):
    lines = make_rules(pairs)
    expected = greedy([(i + 1, s, e, f"p{i % 5}") for i, (s, e) in enumerate(pairs)])
    got = sorted(tuple(r) for r in read_ip_ranges(rule_lines(spark, lines)).collect())
    assert got == sorted(expected)


def test_malformed_and_conflicts(spark):
    # Made-up rule lines: header, empty, short, non-numeric, reversed, no province, duplicate, overlap.
    lines = [
        "start|end|s|e|continent|country|province|city",
        "",
        "1.0.0.0|1.0.0.255|16777216",
        "x|x|abc|100|x|x|p",
        "x|x|200|100|x|x|p",
        "x|x|100|200|x|x|",
        "x|x|100|200|x|x|north",
        "x|x|100|200|x|x|north",
        "x|x|150|300|x|x|south",
        "x|x|301|400|x|x|east",
    ]
    kept = {r["rule_no"] for r in read_ip_ranges(rule_lines(spark, lines)).collect()}
    assert kept == {7, 10}
    conflicts = {r["rule_no"]: (r["reason"], r["conflicts_with"]) for r in ip_rule_conflicts(rule_lines(spark, lines)).collect()}
    assert conflicts == {
        1: ("malformed", None), 2: ("malformed", None), 3: ("malformed", None), 4: ("malformed", None),
        5: ("malformed", None), 6: ("malformed", None), 8: ("overlap", 7), 9: ("overlap", 7),
    }


def test_range_join_matches_brute_force(spark):
    rng = random.Random(7)
    rules, start = [], 0
    for i in range(60):
        start += rng.randint(1, 300_000)
        end = start + rng.choice([0, 10, 70_000, 200_000])
        rules.append((start, end, f"p{i}"))
        start = end
    ranges = spark.createDataFrame(rules, "ip_start long, ip_end long, province string")
    points = [rng.randint(0, start + 1000) for _ in range(2000)] + [s for s, _, _ in rules] + [e for _, e, _ in rules]
    df = spark.createDataFrame([(p,) for p in points], "ip_num long")
    got = sorted((r["ip_num"], r["province"]) for r in join_ip_ranges(df, ranges).collect())
    expected = sorted((p, next((n for s, e, n in rules if s <= p <= e), "unknown")) for p in points)
    assert got == expected


def test_range_join_plans_as_hash_join(spark):
    ranges = spark.createDataFrame([(0, 100, "a")], "ip_start long, ip_end long, province string")
    points = spark.createDataFrame([(5,)], "p long")
    plan = point_in_range_join(points, "p", ranges, "ip_start", "ip_end")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_invalid_addresses_are_unknown(spark):
    ranges = spark.createDataFrame([(0, 2**32 - 1, "all")], "ip_start long, ip_end long, province string")
    df = spark.createDataFrame([("1.2.3.4",), ("256.1.2.3",), ("1.2.3",), ("a.b.c.d",), ("",), (None,), ("01.2.3.4",)], "ip string")
    got = {r["ip"]: (r["ip_num"], r["province"]) for r in join_ip_ranges(encode_ip_addresses(df), ranges).collect()}
    assert got["1.2.3.4"] == (16909060, "all")
    assert got["01.2.3.4"] == (16909060, "all")
    for bad in ["256.1.2.3", "1.2.3", "a.b.c.d", "", None]:
        assert got[bad] == (None, "unknown")
