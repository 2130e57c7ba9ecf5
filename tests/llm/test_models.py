"""Learnt operators: accuracy on documents they didn't learn from, and exact parts by brute force."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from corpus import documents, prose, words
from pyspark.sql import functions as F

from playmetrics.llm import language_model, quality_network, toxicity


def labels(spark, quality, toxic):
    return spark.createDataFrame([(i, q, t) for i, (q, t) in enumerate(zip(quality, toxic))], "doc_id long, quality int, toxic int")


def test_base_score_counts_every_word(spark):
    texts = [prose(30 + i, i) for i in range(40)] + ["Common common words", "", None, "never seen before"]
    scored = language_model.score_texts(documents(spark, texts), F.col("doc_id") % 4 == 3).collect()
    tokens = [(t or "").lower().split() + [None] for t in texts]
    seen = {}
    for i, row in enumerate(tokens):
        for token in row if i % 4 != 3 else []:
            seen[token] = seen.get(token, 0) + 1
    total = sum(seen.values())
    for row in scored:
        words_of = tokens[row["doc_id"]]
        base = sum(math.log10((seen.get(w, 0) + 1) / (total + len(seen) + 1)) for w in words_of)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words_of), sum(w in seen for w in words_of), total)
        assert row["base_score"] == pytest.approx(base)


def test_context_tree_matches_the_sequential_estimate(spark, monkeypatch):
    """The weight of the whole tree is the probability that coding byte by byte gives."""
    monkeypatch.setattr(language_model, "DEPTH", 2)
    text = "abracadabra abra"
    runs = language_model.count_keys(documents(spark, [text]).select("text"), language_model._runs)
    root = language_model.context_tree(runs).filter("depth = 0 and node = 1").first()
    assert (root["zeros"], root["ones"]) == (len(text) + 1, 0)

    def estimate(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weighted(context, node, depth):
        coded, zeros, ones = b"\0\0" + text.encode() + b"\0", 0, 0
        longer = set()
        for i in range(2, len(coded)):
            before, bits = coded[i - depth : i], f"1{coded[i]:08b}"
            if before == context and bits.startswith(node):
                ones, zeros = ones + (bits[len(node)] == "1"), zeros + (bits[len(node)] == "0")
                longer.add(coded[i - depth - 1 : i] if depth < 2 else b"")
        own = estimate(zeros, ones)
        if depth == 2:
            return own, 1.0
        split = sum(weighted(c, node, depth + 1)[0] for c in longer)
        total = np.logaddexp(own, split) - math.log(2)
        return total, math.exp(own - math.log(2) - total)

    for row in language_model.context_tree(runs).filter("depth < 2 and node < 16").collect():
        context = row["context"].to_bytes(row["depth"], "big") if row["depth"] else b""
        assert row["own"] == pytest.approx(weighted(context, f"{row['node']:b}", row["depth"])[1], abs=1e-6)


def test_scores_use_every_node_of_the_tree(spark, monkeypatch):
    """Few slots in the tasks' tables change nothing: each text has the probability that the whole tree gives."""
    monkeypatch.setattr(language_model, "RUN_BITS", 4)
    texts = [prose(20 + i, i) for i in range(12)] + ["Zebra 漢字", "", None]
    docs = documents(spark, texts)
    runs = language_model.count_keys(docs.filter("doc_id % 4 != 0").select("text"), language_model._runs)
    tree = {(r["depth"], r["context"], r["node"]): r for r in language_model.context_tree(runs).collect()}
    for row in language_model.score_texts(docs, F.col("doc_id") % 4 == 0).collect():
        coded, score = bytes(5) + (texts[row["doc_id"]] or "").lower().encode() + b"\0", 0
        for i in range(5, len(coded)):
            for at in range(8):
                mixed, left, last = 0, 1, 0.5
                for depth in range(6):
                    node = tree.get((depth, int.from_bytes(coded[i - depth : i], "big"), (1 << at) + (coded[i] >> 8 - at)))
                    if node:
                        last = (node["ones"] + 0.5) / (node["zeros"] + node["ones"] + 1)
                        mixed, left = mixed + left * node["own"] * last, left * (1 - node["own"])
                one = mixed + left * last
                score += math.log10(one if coded[i] >> 7 - at & 1 else 1 - one)
        assert row["score"] == pytest.approx(score)


def test_runs_lie_with_those_whose_contexts_end_alike(spark):
    """So a task can weigh their part of the tree alone; each run counts once, however many tasks have seen it."""
    counts = [(int.from_bytes(run.encode(), "big"), n, n) for run, n in [("ab the", 2), ("xy the", 3), ("ab the", 4), ("ab thy", 1), ("ab tin", 5)]]
    frame = spark.createDataFrame(counts, "key long, n long, trained long").repartition(5)
    groups = [sorted((r["key"].to_bytes(6, "big").decode(), r["n"]) for r in row["runs"]) for row in language_model.group_runs(frame).collect()]
    assert sorted(groups) == [[("ab the", 6), ("ab thy", 1), ("xy the", 3)], [("ab tin", 5)]]


def test_model_prefers_text_like_its_corpus(spark):
    texts = [prose(200, i) for i in range(60)] + ["".join(random.Random(i).choices("qwxzjv kp", k=900)) for i in range(4)]
    rows = language_model.score_texts(documents(spark, texts), F.col("doc_id") >= 50).collect()
    bits = {r["doc_id"]: r["bits_per_byte"] for r in rows}
    assert max(bits[i] for i in range(50, 60)) < 3 < min(bits[i] for i in range(60, 64))


def test_model_beats_word_counts_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    scored = language_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
    model, base = scored.filter("held_out").agg(F.avg("score"), F.avg("base_score")).first()
    assert model > base


def test_network_learns_to_tell_decorated_text(spark):
    quality = [int(i % 3 > 0) for i in range(240)]
    texts = [prose(80, i) if q else "| ".join(words(80, i)) for i, q in enumerate(quality)]
    network = quality_network.fit_network(documents(spark, texts), labels(spark, quality, quality).filter("doc_id < 160"))
    scored = quality_network.score_documents(documents(spark, texts), network, F.col("doc_id") >= 160).filter("held_out").collect()
    assert np.mean([r["predicted"] == quality[r["doc_id"]] for r in scored]) > 0.95


def test_network_gradients_match_differences():
    draw = np.random.default_rng(2)
    network = quality_network.Network(
        *(draw.normal(0, 0.5, s).astype(np.float64) for s in ((256, quality_network.CHANNELS), (quality_network.WIDTH * quality_network.CHANNELS, quality_network.FILTERS), quality_network.FILTERS, 2 * quality_network.FILTERS, 1))
    )
    (block,) = quality_network.text_blocks(pa.array(["some text", "another " * 60, ""]))
    target = np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.where(target == 1, s := network.score(block), 1 - s)))
    for array, gradient in zip(vars(network).values(), quality_network._gradients(network, block, target)):
        for at in np.argsort(-np.abs(gradient).ravel())[:3]:
            kept, step = array.flat[at], 1e-6
            array.flat[at] = kept + step
            above = loss()
            array.flat[at] = kept - step
            below, array.flat[at] = loss(), kept
            assert gradient.flat[at] == pytest.approx((above - below) / (2 * step), rel=1e-3, abs=1e-7)


def test_toxic_words_are_found_with_evidence(spark):
    # "zwomba" stands for an insult; made up, like all texts here.
    toxic = [int(i % 4 == 0) for i in range(400)]
    texts = [prose(60, i) + (f" zwomba{words(1, i)[0]} {words(1, -i)[0]} zwomba" if t else "") for i, t in enumerate(toxic)]
    index = toxicity.fit_index(documents(spark, texts), labels(spark, toxic, toxic).filter("doc_id < 300"))
    scored = toxicity.score_documents(documents(spark, texts), index, F.col("doc_id") >= 300).filter("held_out").collect()
    assert [r["predicted"] for r in scored] == [toxic[r["doc_id"]] for r in scored]
    assert all(r["evidence"] and all(toxic[i] for i in r["evidence"]) for r in scored if r["predicted"])


@pytest.mark.parametrize("light", [toxicity.LIGHT_WEIGHT, 0.5, math.inf])
def test_neighbours_equal_a_cosine_made_from_the_texts(spark, monkeypatch, light):
    """Plain dictionaries over all words give the same nearest examples, ties included."""
    for name, value in (("LIGHT_WEIGHT", light), ("TILE_WORDS", 20), ("BLOCK_EXAMPLES", 16), ("TEXTS_AT_ONCE", 32), ("POSTINGS_AT_ONCE", 500)):
        monkeypatch.setattr(toxicity, name, value)
    texts = [prose(20 + i % 50, i % 250) + " Zwomba" * (i % 3 == 0) for i in range(300)] + ["", None, "漢字 zwomba", "..."]
    toxic = [int(i % 3 == 0) for i in range(len(texts))]
    index = toxicity.fit_index(documents(spark, texts), labels(spark, toxic, toxic).filter("doc_id < 200"))
    tokens = [re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()) for text in texts]
    terms = [[w.encode() for w in t] + [w.encode()[: toxicity.STEM_BYTES] for w in t if len(w.encode()) > toxicity.STEM_BYTES] for t in tokens]
    (block,) = toxicity.text_blocks(pa.array(texts))
    similar, place = index.nearest(toxicity.count_words(block, index.words))

    hashed = lambda term: toxicity.hash_spans(np.frombuffer(term, np.uint8), np.array([0]), np.array([len(term)]))[0]
    known = dict(zip(index.words.tolist(), index.weights))
    weight = {term: known[int(hashed(term))] for term in {w for t in terms[:200] for w in t}}
    assert len(weight) == len(known)

    def vector(i):
        parts = {w: terms[i].count(w) * weight[w] for w in set(terms[i]) if w in weight} | {None: toxicity.LENGTH_WEIGHT * len(tokens[i]) ** 0.5}
        length = math.sqrt(sum(v * v for v in parts.values())) or 1
        return {w: v / length for w, v in parts.items()}

    examples = [vector(i) for i in index.ids]
    for i, words_of in enumerate(tokens):
        text = vector(i)
        every = [sum(v * example.get(w, 0) for w, v in text.items()) for example in examples]
        nearest = sorted(every, reverse=True)[: toxicity.NEIGHBOURS]
        assert similar[i] == pytest.approx(nearest, abs=2e-9)
        assert not words_of or [every[p] for p in place[i]] == pytest.approx(nearest, abs=2e-9)
        assert len(set(place[i])) == (toxicity.NEIGHBOURS if words_of else 1)


def test_tasks_get_the_index_in_few_bytes(spark):
    toxic = [int(i % 4 == 0) for i in range(300)]
    texts = [prose(60, i) for i in range(300)]
    index = toxicity.fit_index(documents(spark, texts), labels(spark, toxic, toxic))
    sent = sum(array.nbytes for array in vars(index.postings).values())
    assert sent < 0.2 * sum(array.nbytes for array in vars(index).values() if isinstance(array, np.ndarray))


def test_words_that_tell_little_are_read_for_few_examples(monkeypatch):
    """The neighbours stay the same, among many copies too, and far fewer postings are read."""
    held = np.random.default_rng(3).random((600, 400)) < 0.2
    held[100:220] = held[100]
    text, word = np.nonzero(held)
    counts = toxicity.WordCounts(text, word, 1 + word % 3, held.sum(axis=1))
    weights, labels = np.where(np.arange(400) % 20 == 0, 1.0, 1e-3), np.arange(600) % 2
    read, plain = [], toxicity.ExampleIndex._add_listed

    def counted(index, text, word, *rest):
        read[-1] += (index.first[word + 1] - index.first[word]).sum()
        return plain(index, text, word, *rest)

    monkeypatch.setattr(toxicity, "TILE_WORDS", 10)
    monkeypatch.setattr(toxicity.ExampleIndex, "_add_listed", counted)
    found = []
    for light in (0, toxicity.LIGHT_WEIGHT):
        monkeypatch.setattr(toxicity, "LIGHT_WEIGHT", light)
        read.append(0)
        index = toxicity.ExampleIndex.spread(toxicity.order_examples(counts, labels, np.arange(600), np.arange(400), weights))
        found.append(index.nearest(counts))
    assert np.array_equal(found[0][1], found[1][1]) and np.allclose(found[0][0], found[1][0], rtol=0, atol=2e-9)
    assert read[1] < read[0] / 2


def test_toxic_documents_are_found_among_held_out_ones(spark, data_root):
    docs, given = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    index = toxicity.fit_index(docs, given.filter(~held_out))
    scored = toxicity.score_documents(docs, index, held_out).filter("held_out").join(given, "doc_id")
    toxic, missed, false = scored.selectExpr("count_if(toxic = 1)", "count_if(toxic = 1 and predicted = 0)", "count_if(toxic = 0 and predicted = 1)").first()
    assert missed <= 0.07 * toxic and false <= 0.01 * toxic
