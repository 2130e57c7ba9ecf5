"""The corpus operators applied to a data folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import (
    conversation_trie,
    decontamination,
    html_text,
    language_model,
    lexical_search,
    line_dedup,
    near_duplicates,
    personal_data,
    quality_network,
    quality_rules,
    source_mixing,
    token_counts,
    toxicity,
)
from playmetrics.llm.labelled import id_remainder
from playmetrics.llm.storage import read_table, write_table

# Classifiers learn from all labels but those in the first of so many folds.
LABEL_FOLDS = 5

# The language model doesn't learn from this one of so many folds.
MODEL_FOLDS, HELD_OUT_FOLD = 7, 2

# The tokenizer whose tokens are counted, and the most that fit a training window.
TOKENIZER = "word_bpe_49k.json"
WINDOW_TOKENS = 2048

# Conversations come in runs of so many that may share an opening, of at most so many turns.
RUN_OF_CONVERSATIONS = 5
MOST_SHARED_TURNS = 8

# Least quality score of an accepted document.
QUALITY_ACCEPTED = 0.3


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes of every document, by source weights."""
    return source_mixing.mix_documents(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words are hit."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' verdict on every document, with the counts behind it."""
    documents = read_table(spark, folder, "documents")
    return quality_rules.judge(documents, quality_rules.fit_rules(documents, read_table(spark, folder, "labels")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the byte-level network, which learns from four fifths of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    network = quality_network.fit_network(documents, labels.filter(id_remainder(F.col("doc_id"), LABEL_FOLDS) != 0))
    held_out = id_remainder(F.col("doc_id"), LABEL_FOLDS) == 0
    return quality_network.score_documents(documents, network, held_out, accept=QUALITY_ACCEPTED)


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents it is linked to."""
    return near_duplicates.link_documents(read_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability by a language model that one seventh of them is kept out of."""
    held_out = id_remainder(F.col("doc_id"), MODEL_FOLDS) == HELD_OUT_FOLD
    return language_model.score_texts(read_table(spark, folder, "documents"), held_out)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places of the fixed kinds, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda s: s["kind"].isin(*personal_data.PATTERN_KINDS))
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"]), kind)) for kind in personal_data.PATTERN_KINDS]
    counts = [(F.size("spans") - others).cast("long").alias(f"n_{kind}") for others, kind in zip(counts, personal_data.PATTERN_KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by its nearest examples, from four fifths of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    index = toxicity.fit_index(documents, labels.filter(id_remainder(F.col("doc_id"), LABEL_FOLDS) != 0))
    return toxicity.score_documents(documents, index, id_remainder(F.col("doc_id"), LABEL_FOLDS) == 0)


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most and rarest words with each benchmark item."""
    items = read_table(spark, folder, "benchmark").withColumnRenamed("item_id", "query_id")
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), items).withColumnRenamed("query_id", "item_id")


def count_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is too long for one training window.

    The tokenizer's file is looked for in the folder that TOKENIZER_DIR names,
    unless it is given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def build_conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations after each has taken its opening from the first of its run.

    How many turns are shared follows from a checksum of the conversation's id.
    """
    turns = write_table(conversation_trie.number_turns(read_table(spark, folder, "conversations")))
    base = F.col("conv_id") - F.col("conv_id") % RUN_OF_CONVERSATIONS
    shared = id_remainder(F.col("conv_id"), MOST_SHARED_TURNS + 1)
    rebuilt = write_table(conversation_trie.share_openings(turns, base, shared, MOST_SHARED_TURNS))
    return conversation_trie.build_trie(turns.select("conv_id"), rebuilt)
