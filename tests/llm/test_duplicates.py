"""Near-duplicate documents and lines against comparisons of all pairs."""

import random

import numpy as np
from corpus import documents, prose, words

from playmetrics.llm import line_dedup, near_duplicates
from playmetrics.llm.components import connected_components


def shingle_sets(texts, size=5):
    tokens = [(t or "").lower().split() for t in texts]
    return [{tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))} for w in tokens]


def similar(a, b):
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def edited(text, edits, seed):
    draw, tokens = random.Random(seed), text.split(" ")
    for _ in range(edits):
        tokens[draw.randrange(len(tokens))] = "edited"
    return " ".join(tokens)


def test_links_match_all_pairs(spark):
    base = [" ".join(words(120, i)) for i in range(12)]
    texts = base + [edited(base[i % 4], i % 5, i) for i in range(120)] + [base[0]] * 5 + ["one two", "one two", "", None]
    sets = shingle_sets(texts)
    links = [[j for j in range(len(texts)) if j != i and similar(sets[i], sets[j])] for i in range(len(texts))]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(texts))]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.link_documents(documents(spark, texts)).collect()}
    assert got == {i: (root[i], len(links[i])) for i in range(len(texts))}
    kept = near_duplicates.keep_one_of_each(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    random.Random(3).shuffle(chain)
    edges = chain + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)}


def test_one_line_of_each_group_stays(spark):
    lines = [" ".join(words(30, i)) for i in range(30)]
    near = [edited(lines[i % 3], 1, i) for i in range(60)]
    texts = ["\n".join(lines), "\n".join([lines[4], "", "own words of this text", *near]), lines[5], "tiny", "tiny\nand more", None]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "\nown words of this text", 2: "", 3: "tiny", 4: "and more", 5: None}


def test_lines_that_only_share_a_passage_all_stay(spark):
    passage = " ".join(words(25, 1))
    lines = [f"{passage} {' '.join(words(20, i))}" for i in range(40)]
    result = line_dedup.drop_repeated_lines(documents(spark, lines))
    assert sorted(r["text"] for r in result.collect()) == sorted(lines)


def test_similar_lines_share_two_bands(spark):
    """Lines of large buckets only meet again if they share a second one."""
    draw, rows = random.Random(8), []
    for i in range(0, 2_000, 2):
        line = "".join(draw.choices("abcdefghijklmnop", k=400))
        rows += [(i, line), (i + 1, line[:355] + "".join(draw.choices("qrstuvwxyz", k=45)))]
    buckets = {r["id"]: set(r["buckets"]) for r in line_dedup._bands(spark.createDataFrame(rows, "id long, line string")).collect()}
    assert sum(len(buckets[i] & buckets[i + 1]) >= 2 for i in range(0, 2_000, 2)) >= 970


def test_chains_of_similar_lines_stay_whole(spark, monkeypatch):
    """With one hash to a band all lines of a chain meet, so the links must connect what all pairs do."""
    monkeypatch.setattr(line_dedup, "ROWS", 1)
    draw, lines = random.Random(6), []
    for _ in range(3):
        text = draw.choices("abcdefghijklmnop", k=400)
        for step in range(20):
            text[step * 30 % 400 : step * 30 % 400 + 30] = draw.choices("abcdefghijklmnop", k=30)
            lines.append("".join(text))
    sets = [{line[i : i + 8] for i in range(len(line) - 7)} for line in lines]
    alike = [[j for j in range(i // 20 * 20, i // 20 * 20 + 20) if similar(sets[i], sets[j])] for i in range(len(lines))]
    root = list(range(len(lines)))
    for _ in range(20):
        root = [min(root[j] for j in alike[i]) for i in range(len(lines))]
    links = line_dedup.similar_lines(spark.createDataFrame(list(enumerate(lines)), "id long, line string"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: r for i, r in enumerate(root) if i != r}


def test_large_groups_with_a_common_passage_take_few_comparisons(spark, monkeypatch):
    """However many lines there are around a hub, those that only share a passage with each other don't meet."""
    monkeypatch.setattr(line_dedup, "SMALL_STAR", 10)
    draw, passage = random.Random(5), "".join(random.Random(1).choices("abcdefghijklmnop", k=330))
    lines = [passage + "".join(draw.choices("qrstuvwxyz", k=70)) for _ in range(200)]
    lines += [line[:-4] + "0123" for line in lines[100:]]
    compared, similar_pairs = [], line_dedup._similar

    def count(pairs, texts):
        compared.append(pairs.distinct().count())
        return similar_pairs(pairs, texts)

    monkeypatch.setattr(line_dedup, "_similar", count)
    links = line_dedup.similar_lines(spark.createDataFrame(list(enumerate(lines)), "id long, line string"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i + 100: i for i in range(100, 200)}
    assert sum(compared) <= 10 * len(lines)


def test_line_dedup_runs_without_python(spark):
    frame = line_dedup.drop_repeated_lines(documents(spark, [prose(50, 1), prose(50, 2)]))
    assert "Python" not in frame._jdf.queryExecution().executedPlan().toString()


def test_buckets_find_nearly_all_similar_sets():
    draw, found = np.random.default_rng(4), 0
    for _ in range(200):
        both, own = draw.integers(0, 2**62, 160).astype(np.uint64), draw.integers(0, 2**62, (2, 20)).astype(np.uint64)
        least = [near_duplicates.mix((np.concatenate([both, o])[:, None] * near_duplicates._FACTORS).min(axis=0)).astype(np.uint32) for o in own]
        rows = [set() for _ in own]
        for run in range(near_duplicates.RUNS):
            for i, hashes in enumerate(least):
                bucket = near_duplicates.mix(np.full(1, run + 1, dtype=np.uint64))
                for batch in near_duplicates._onward(np.array([i]), bucket, hashes[None, :]):
                    rows[i] |= set(batch.column("bucket").to_pylist())
        found += bool(rows[0] & rows[1])
    assert found >= 198


def test_only_members_of_shared_buckets_are_kept(spark):
    buckets = {1: [10, 20, 30], 2: [10, 21, 30], 3: [11, 22, 30], 4: [12, 22, 31], 5: [13, 23, 32]}
    members = line_dedup._bucket_members(spark.createDataFrame(list(buckets.items()), "id long, buckets array<long>"))
    assert sorted(map(tuple, members.collect())) == [(1, 10), (1, 30), (2, 10), (2, 30), (3, 22), (3, 30), (4, 22)]


def test_lines_are_shuffled_once_for_their_buckets(spark):
    plan = line_dedup._bands(spark.createDataFrame([(1, "a line")], "id long, line string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.index("Generate explode") < plan.index("Exchange ")


def test_copies_of_one_line_are_compared_with_it_first(spark):
    """Edited copies are further from each other than from their origin, which meets most of them."""
    members = [(0, bucket) for bucket in range(10)] + [(i, i % 10) for i in range(-50, 0)] + [(i, i % 10) for i in range(1, 50)]
    pairs = line_dedup._pairs_with_hubs(spark.createDataFrame(members, "id long, bucket long"))
    assert sorted(map(tuple, pairs.collect())) == [(i, 0) for i in range(-50, 0)] + [(0, i) for i in range(1, 50)]


def test_lines_with_a_common_passage_make_few_pairs(spark):
    passage = " ".join(words(25, 1))
    lines = [f"{passage} {' '.join(words(20, i))}" for i in range(2, 60)] + [f"{passage} {' '.join(words(20, 2))} more"]
    texts = spark.createDataFrame([(i, line.encode()) for i, line in enumerate(lines)], "id long, line binary")
    members = spark.createDataFrame([(i, 7, i) for i in range(len(lines))], "id long, bucket long, group long")
    pairs = {tuple(r) for r in line_dedup._pairs_by_shingles(members, texts).collect()}
    assert (0, 58) in pairs and len(pairs) < 60
