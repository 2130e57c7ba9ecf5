"""The whole pipeline over a small made-up folder."""

import corpus_pipeline
from corpus import documents, prose, words


def test_each_stage_takes_effect(spark, tmp_dir):
    item = " ".join(words(20, 900))
    clean = [prose(100 + i, i) for i in range(80)]
    poor = [" ".join(w + "###" for w in words(100, i)) for i in range(80, 110)]
    tokens = clean[2].split()
    copies = [clean[0], "\n".join(" ".join(tokens[i : i + 15]) for i in range(0, len(tokens), 15))]
    texts = clean + poor + copies + [prose(60, 500) + "\n" + item + "\n" + prose(60, 501), "", None]
    documents(spark, texts).write.parquet(f"{tmp_dir}/documents.parquet")
    rows = [(i, int(i < 80), 0) for i in range(110)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tmp_dir)
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert name == "source mixing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = set(range(80))
    assert kept["quality rules"] == everything | {110, 111, 112}
    assert kept["line dedup"] == everything | {111, 112}
    assert kept["near duplicates"] == everything | {112}
    assert kept["benchmark decontamination"] == everything
    assert kept["source mixing"] <= everything
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, tmp_dir).collect()} == kept["source mixing"]
