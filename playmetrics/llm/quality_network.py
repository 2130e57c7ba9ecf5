"""A byte-level convolutional network that scores document quality.

Each text is read whole, in overlapping chunks of two segments.  Learnt filters
look at every run of ``WIDTH`` bytes; a chunk keeps each filter's strongest
response, and the mean and the maximum over the chunks give one probability.
The network is trained and applied with numpy alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.labelled import labelled_sample
from playmetrics.llm.texts import TextBlock, text_blocks

SEGMENT = 256
WIDTH = 5
CHANNELS = 8
FILTERS = 16

# Labelled documents that the network is trained on, and their greatest length.
TRAINING_ROWS = 4_000
TRAINING_CHARS = 50_000

_SLAB = 128


@dataclass
class Network:
    """Byte vectors, filters over ``WIDTH`` of them, and the weights of the pooled responses."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    def windows(self, data: np.ndarray) -> np.ndarray:
        """The vectors of each run of ``WIDTH`` bytes, side by side, without copying them."""
        vectors = self.vectors[data]
        step = vectors.strides[0]
        return np.lib.stride_tricks.as_strided(vectors, (len(data) - WIDTH + 1, WIDTH * CHANNELS), (step, vectors.strides[1]))

    def responses(self, data: np.ndarray, last: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response in every segment, and its place.

        Runs that reach past a text's ``last`` segment don't count.
        """
        count = len(data) // SEGMENT
        ends = np.zeros(count, dtype=bool)
        ends[last] = True
        padded = np.concatenate([data, np.zeros(WIDTH - 1, np.uint8)])
        strongest, places = [], []
        for a in range(0, count, _SLAB):
            b = min(a + _SLAB, count)
            found = (self.windows(padded[a * SEGMENT : b * SEGMENT + WIDTH - 1]) @ self.filters).reshape(b - a, SEGMENT, FILTERS)
            found[ends[a:b], 1 - WIDTH :] = -np.inf
            if where:
                places.append(found.argmax(axis=1))
            strongest.append(found.max(axis=1))
        return np.concatenate(strongest), np.concatenate(places) if where else None

    def score(self, block: TextBlock) -> np.ndarray:
        """Probability of label 1 for each text."""
        data, first = lay_out(block)
        found, _ = self.responses(data, first[1:] - 1)
        _, _, _, pooled = pool(np.maximum(found + self.bias, 0), first)
        return 1 / (1 + np.exp(-(pooled @ self.output + self.offset[0]).astype(float)))


def lay_out(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The texts in whole segments, filled up with zeros; text i has the segments ``first[i]:first[i + 1]``."""
    length = np.diff(block.starts)
    first = np.concatenate([[0], np.cumsum((length + WIDTH - 1 + SEGMENT - 1) // SEGMENT)])
    data = np.zeros(first[-1] * SEGMENT, np.uint8)
    for i in range(block.rows):
        data[first[i] * SEGMENT : first[i] * SEGMENT + length[i]] = block.data[block.starts[i] : block.starts[i + 1]]
    return data, first


def pool(active: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of two neighbouring segments, then their mean and maximum for each text.

    Returns which segment each chunk's value comes from, the chunks, their
    number in each text, and the pooled values.
    """
    index = np.arange(len(active))
    following = np.minimum(index + 1, np.repeat(first[1:] - 1, np.diff(first)))
    source = np.where(active >= active[following], index[:, None], following[:, None])
    chunks = np.take_along_axis(active, source, axis=0)
    count = np.diff(first)[:, None]
    mean = np.add.reduceat(chunks, first[:-1], axis=0) / count
    return source, chunks, count, np.concatenate([mean, np.maximum.reduceat(chunks, first[:-1], axis=0)], axis=1)


def _gradients(network: Network, block: TextBlock, labels: np.ndarray) -> list[np.ndarray]:
    """Of the log-loss, for each of the network's arrays; only strongest responses pass any on."""
    data, first = lay_out(block)
    found, place = network.responses(data, first[1:] - 1, where=True)
    active = np.maximum(found + network.bias, 0)
    source, chunks, count, pooled = pool(active, first)
    error = (1 / (1 + np.exp(-(pooled @ network.output + network.offset[0]))) - labels) / len(labels)
    text = np.repeat(np.arange(len(labels)), count[:, 0])
    onward = error[:, None] * network.output
    greatest = chunks == pooled[text, FILTERS:]
    equals = np.add.reduceat(greatest, first[:-1], axis=0, dtype=np.float32)
    to_chunks = onward[text, :FILTERS] / count[text] + onward[text, FILTERS:] * greatest / equals[text]
    to_segments = np.zeros_like(active)
    np.add.at(to_segments, (source, np.arange(FILTERS)), to_chunks)
    to_segments *= active > 0
    at = (np.arange(len(active))[:, None] * SEGMENT + place)[:, :, None] + np.arange(WIDTH)
    letters = np.concatenate([data, np.zeros(WIDTH, np.uint8)])[at]
    runs = network.vectors[letters].reshape(*letters.shape[:2], -1)
    to_vectors = np.zeros_like(network.vectors)
    back = (to_segments[:, :, None] * network.filters.T).reshape(*letters.shape, CHANNELS)
    np.add.at(to_vectors, letters.ravel(), back.reshape(-1, CHANNELS))
    return [to_vectors, np.einsum("sf,sfi->if", to_segments, runs), to_segments.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]


def train_network(texts: pa.Array, labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 5) -> Network:
    """Fits a network by Adam; without both labels it gives every text the share of label 1."""
    draw = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    network = Network(
        draw.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
        draw.normal(0, 0.3, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.zeros(2 * FILTERS, np.float32),
        np.array([np.log(share / (1 - share))], np.float32),
    )
    if len(np.unique(labels)) < 2:
        return network
    arrays = [getattr(network, f.name) for f in fields(network)]
    mean, square, step = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays], 0
    network.output[:] = draw.normal(0, 0.1, 2 * FILTERS)
    for epoch in range(epochs):
        order = draw.permutation(len(labels))
        for a in range(0, len(order), batch):
            rows, step = order[a : a + batch], step + 1
            (block,) = text_blocks(texts.take(pa.array(rows)), block_bytes=1 << 40)
            for i, gradient in enumerate(_gradients(network, block, labels[rows].astype(np.float32))):
                mean[i] += 0.1 * (gradient - mean[i])
                square[i] += 0.01 * (gradient**2 - square[i])
                scaled = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-7)
                arrays[i] -= rate * (1 - epoch / epochs) * scaled
    return network


def fit_network(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> Network:
    """Trains on at most ``rows`` documents with a quality label, of at most ``chars`` characters each."""
    sample = labelled_sample(documents, labels, "quality", rows).filter(F.length("text") <= chars)
    table = sample.orderBy("doc_id", "text").select("text", "label").toArrow()
    return train_network(table.column("text").combine_chunks(), table.column("label").to_numpy().astype(float))


def score_documents(documents: DataFrame, network: Network, held_out: Column, accept: float = 0.5) -> DataFrame:
    """doc_id, held_out, score, predicted for every row; null counts as an empty text."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                score = network.score(block)
                kept = batch.slice(block.first_row, block.rows)
                columns = [kept.column("doc_id"), kept.column("held_out"), pa.array(score), pa.array((score >= accept).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(scores, "doc_id long, held_out boolean, score double, predicted int")
