"""Ranks documents for queries by shared words, as products of dense matrix tiles.

A document's impact for a term and a term's weight are whole numbers, so a
score is one too.  Documents come in tiles, and so does the vocabulary of the
queries; the scores of a tile are the product of its impacts and the weights,
computed in doubles.  A tile of the vocabulary is kept so small that no sum can
reach 2**53, up to which doubles hold every whole number; sums over tiles are
added as integers.  The result is therefore exact, whatever the order in which
the matrix product adds.

Each task keeps the best documents of every query, equal scores by document id,
so that only those leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.llm.storage import settle, write_table
from playmetrics.llm.texts import ALPHANUMERIC, LOWER, TextBlock, find_words, hash_spans, text_blocks

TOP = 10

# Documents and terms in a tile of the matrices.
TILE_DOCUMENTS = 512
TILE_TERMS = 2048

# Queries are searched in blocks of about so many, with about so many terms in
# all; more of them take further passes over the documents.
BLOCK_QUERIES = 1_000
BLOCK_TERMS = 1_000_000

# Groups in which the best of all tasks are compared before the last comparison.
FINAL_GROUPS = 64

# Impacts are less than this, as the formula bounds them.
MOST_IMPACT = 1_000_000

# Stands for a missing document id, which follows all others.
NO_ID = np.iinfo(np.int64).max

# The same ranking in plain SQL over the tables ``documents`` and ``benchmark``.
RANK_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id
), totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes
), uses AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM wanted) GROUP BY ALL
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM uses, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id,
        CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 90 + (90 * n * docs) // terms)))) AS BIGINT) AS score
    FROM wanted JOIN weights USING (term) JOIN uses USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""


@dataclass
class Queries:
    """The terms of a block of queries: distinct term hashes, and pairs of term and query numbers by term."""

    vocabulary: np.ndarray
    term: np.ndarray
    query: np.ndarray
    count: int


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of a block, and where the terms of each text begin."""
    data = LOWER[block.data]
    words = find_words(block, ALPHANUMERIC[data])
    return hash_spans(data, words.begin, words.end), words.first


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes, first = _terms(block)
            query = batch.column("query").slice(block.first_row, block.rows).take(pa.array(np.repeat(np.arange(block.rows), np.diff(first))))
            yield pa.RecordBatch.from_arrays([query, pa.array(hashes.view(np.int64))], ["query", "term"])


def _count_terms(vocabulary: np.ndarray):
    """Task code that finds how often each document holds the terms of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, first = _terms(block)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
                text = np.searchsorted(first, known, side="right") - 1
                pairs, uses = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                text, place = np.divmod(pairs, len(vocabulary))
                cuts = pa.array(np.searchsorted(text, np.arange(block.rows + 1)).astype(np.int32))
                columns = [
                    batch.column("doc_id").slice(block.first_row, block.rows),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(cuts, pa.array(place.astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(uses)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "uses"])

    return count


class _Best:
    """The ``top`` best documents of every query so far, by falling score and rising id."""

    def __init__(self, top: int):
        self.top = top
        self.query, self.score, self.doc_id = (np.empty(0, np.int64) for _ in range(3))
        self.least = None

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Takes in a tile of scores with a row for each document and a column for each query."""
        if self.least is None:
            self.least = np.ones(scores.shape[1], np.int64)
        row, query = np.nonzero(scores >= self.least)
        if not len(row):
            return
        query = np.concatenate([self.query, query])
        score = np.concatenate([self.score, scores[row, query[len(self.query) :]]])
        doc_id = np.concatenate([self.doc_id, doc_ids[row]])
        order = np.lexsort((doc_id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, kept = order[rank < self.top], rank < self.top
        self.query, self.score, self.doc_id = query[kept], score[order], doc_id[order]
        full = rank[kept] == self.top - 1
        self.least[self.query[full]] = self.score[full]


def _ranker(queries: Queries, weights: np.ndarray, documents: int, terms: int, top: int):
    """Task code that scores documents against all queries and keeps the best."""
    # Weights aren't negative, so no partial sum is above that of a whole tile.
    width = max(1, min(TILE_TERMS, (2**53 - 1) // (MOST_IMPACT * max(int(weights.max(initial=0)), 1))))

    def weights_of(tile: int) -> np.ndarray:
        inside = slice(*np.searchsorted(queries.term, [tile * width, (tile + 1) * width]))
        values = np.zeros((width, queries.count))
        values[queries.term[inside] - tile * width, queries.query[inside]] = weights[queries.term[inside]]
        return values

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(top)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            size, lists = batch.column("size").to_numpy(), batch.column("terms")
            counts = lists.value_lengths().to_numpy()
            place, uses = lists.flatten().to_numpy(), batch.column("uses").flatten().to_numpy()
            length = 100 - 90 + (90 * size * documents) // terms
            document = np.repeat(np.arange(len(ids)), counts)
            impact = (1_000_000_000 * uses) // (1000 * uses + 8 * length[document])
            ends = np.concatenate([[0], np.cumsum(counts)])
            for start in range(0, len(ids), TILE_DOCUMENTS):
                stop = min(start + TILE_DOCUMENTS, len(ids))
                inside = slice(ends[start], ends[stop])
                tiles = place[inside] // width
                scores = np.zeros((stop - start, queries.count), np.int64)
                for tile in np.unique(tiles):
                    here = np.flatnonzero(tiles == tile) + ends[start]
                    impacts = np.zeros((stop - start, width))
                    impacts[document[here] - start, place[here] - tile * width] = impact[here]
                    scores += (impacts @ weights_of(int(tile))).astype(np.int64)
                best.add(scores, ids[start:stop])
        found = [pa.array(best.query.astype(np.int32)), pa.array(best.doc_id, mask=best.doc_id == NO_ID), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(found, ["query", "doc_id", "score"])

    return rank


def _search(texts: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """query_id, rank, doc_id, score for one block of queries (query_id, term)."""
    found = terms.toArrow()
    ids = found.column("query_id").combine_chunks().dictionary_encode("encode")
    hashes = found.column("term").to_numpy().view(np.uint64)
    vocabulary, place = np.unique(hashes, return_inverse=True)
    order = np.argsort(place, kind="stable")
    queries = Queries(vocabulary, place[order], ids.indices.to_numpy()[order].astype(np.int64), len(ids.dictionary))

    counted = write_table(texts.mapInArrow(_count_terms(vocabulary), "doc_id long, size long, terms array<int>, uses array<long>"))
    sizes = counted.agg(F.count_if(F.col("size") > 0).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * sizes["documents"] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    rank = _ranker(queries, weights, sizes["documents"], sizes["terms"], top)
    best = counted.filter("size(terms) > 0").mapInArrow(rank, "query int, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    grouped = best.withColumn("part", F.spark_partition_id() % FINAL_GROUPS)
    fewer = grouped.withColumn("rank", F.row_number().over(W.partitionBy("query", "part").orderBy(*order))).filter(F.col("rank") <= top)
    last = fewer.withColumn("rank", F.row_number().over(W.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= top)
    names = texts.sparkSession.createDataFrame(list(enumerate(ids.dictionary.to_pylist())), f"query int, query_id {terms.schema['query_id'].dataType.simpleString()}")
    return last.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """query_id, rank, doc_id, score: the ``top`` best documents with a score above 0 for each query.

    ``queries`` has the columns query_id and text.  A query is all rows with its
    id (those without one are a query, too), and its terms count once each.
    Equal scores rank by document id, documents without an id last.  Null and
    empty texts hold no terms; a query without a term found gets no rows.
    Repeated documents are ranked each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = queries.select(F.col("query_id").alias("query"), F.col("text").cast("string"))
    kind = asked.schema["query"].dataType.simpleString()
    terms = settle(asked.mapInArrow(_query_terms, f"query {kind}, term long").distinct().withColumnRenamed("query", "query_id"))
    size = terms.agg(F.count("*").alias("terms"), F.count_distinct(F.xxhash64("query_id")).alias("queries")).first()
    blocks = max(math.ceil(size["terms"] / BLOCK_TERMS), math.ceil(size["queries"] / BLOCK_QUERIES))
    if not blocks:
        return documents.sparkSession.createDataFrame([], f"query_id {kind}, rank int, doc_id long, score long")
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    found = [_search(texts, part, top) for i in range(blocks) if not (part := terms.filter(block == i)).isEmpty()]
    return reduce(DataFrame.union, found)
