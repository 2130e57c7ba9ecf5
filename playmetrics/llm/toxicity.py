"""Scores toxicity by the nearest labelled examples under TF-IDF cosine.

Every word of a text counts, by its rarity among all documents and by how
strongly the labelled examples that hold it lean to one label; so does the
beginning of a longer word, which stands for its stem.  The examples
are kept in an inverted index, in blocks.  The posting lists of most words are
short and read whole.  Those of the most frequent words would be the long ones;
they are tiles with the greatest impact of each block.  The product of a text
with these maxima bounds its similarity to a whole block, so blocks that can't
hold one of its nearest examples are skipped, and the result is still exact.
Most words tell almost nothing about the label.  What such words can add is
bounded too, and worked out only for examples that may be among the nearest.
The neighbours vote with their similarity; votes are calibrated on the examples
themselves, each of them left out of its own vote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.llm.labelled import labelled_sample
from playmetrics.llm.storage import settle
from playmetrics.llm.texts import ALPHANUMERIC, LOWER, TextBlock, find_words, hash_spans, text_blocks

# Labelled documents in the index at most, and bytes of their texts together; the longest are left out first.
TRAINING_ROWS = 20_000
TRAINING_BYTES = 128 << 20

# A word whose chi-squared statistic against the label is this high has half of its weight.
HALF_EVIDENCE = 30.0

# Weight of a text's length beside its words.
LENGTH_WEIGHT = 0.6

# The beginning of so many bytes of a longer word counts as a word too.
STEM_BYTES = 6

NEIGHBOURS = 15
BLOCK_EXAMPLES = 128

# Words whose posting lists are tiles, and texts that are compared at a time.
TILE_WORDS = 256
TEXTS_AT_ONCE = 256

# Postings that are read at a time, or those of one text.
POSTINGS_AT_ONCE = 1 << 18

# Words of less weight are light: they count only for examples that are near without them.
LIGHT_WEIGHT = 0.003

# Similarities are compared to nine digits; of equal ones the earlier example is nearer.
_DIGITS = 1e9
_PLACES = 1 << 20


@dataclass
class WordCounts:
    """How often each of some texts has each known word, by text, and all words of each text."""

    text: np.ndarray
    word: np.ndarray
    count: np.ndarray
    n_words: np.ndarray


def _hash_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word and stem of the block, the text that it is in, the word before it (0: none), and the words of each text."""
    data = LOWER[block.data]
    words = find_words(block, ALPHANUMERIC[data])
    hashes, text = hash_spans(data, words.begin, words.end), words.text_of_word()
    before = np.concatenate([[np.uint64(0)], hashes[:-1]])[: len(hashes)]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    longer = np.flatnonzero(words.end - words.begin > STEM_BYTES)
    stems = hash_spans(data, words.begin[longer], words.begin[longer] + STEM_BYTES)
    return np.concatenate([hashes, stems]), np.concatenate([text, text[longer]]), np.concatenate([before, before[longer]]), np.diff(words.first)


def count_words(block: TextBlock, known: np.ndarray) -> WordCounts:
    """Counts the words whose hashes are among the sorted ``known`` ones."""
    hashes, text, _, n_words = _hash_words(block)
    if not len(known):
        return WordCounts(text[:0], text[:0], text[:0], n_words)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[place] == hashes
    pairs, count = np.unique(text[hit] * len(known) + place[hit], return_counts=True)
    return WordCounts(pairs // len(known), pairs % len(known), count, n_words)


def _once_by_text(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value once for every text that has it, and these texts."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    kept = np.ones(len(order), dtype=bool)
    kept[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[kept], text[kept]


def _texts_with(sample: DataFrame, values_of: Callable) -> DataFrame:
    """value, texts, ones: how many texts of ``sample`` have each value, and how many of these have label 1.

    ``values_of`` gives the values of a block and the text that each is in.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for block in text_blocks(batch.column("text")):
                values, text = _once_by_text(*values_of(block))
                found, place = np.unique(values, return_inverse=True)
                ones = np.bincount(place, labels[block.first_row + text], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(place, minlength=len(found))), pa.array(ones)], ["value", "texts", "ones"])

    counted = sample.select("text", "label").mapInArrow(count, "value long, texts long, ones long")
    return counted.groupBy("value").agg(F.sum("texts").alias("texts"), F.sum("ones").alias("ones"))


def weigh_evidence(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``sample`` (text, label), in order, and how much each tells about the label (0 to 1).

    The words of a much copied document follow its label too.  So a word's
    evidence is the lesser of two: by documents, and by the words that it
    follows, each counted once.  Copies add nothing to the latter.  A word and
    the one before it travel as one small number, made of their places.
    """
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    spread = max(share * (1 - share), 1e-9)
    statistic = lambda ones, n: (ones - n * share) ** 2 / (n * spread)
    found = _texts_with(sample, lambda block: _hash_words(block)[:2]).toArrow()
    words = found.column("value").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, texts, ones = words[order], found.column("texts").to_numpy()[order], found.column("ones").to_numpy()[order]
    shared, places = sample.sparkSession.sparkContext.broadcast(words), len(words) + 1

    def settings(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        hashes, text, before, _ = _hash_words(block)
        after = np.where(before == 0, 0, np.searchsorted(shared.value, before) + 1)
        return np.searchsorted(shared.value, hashes) * places + after, text

    word = F.expr(f"value div {places}").alias("word")
    by_word = _texts_with(sample, settings).groupBy(word).agg(F.sum(F.col("ones") / F.col("texts")).alias("label"), F.count("*").alias("settings")).toArrow()
    shared.destroy()
    order = np.argsort(by_word.column("word").to_numpy())
    label, n_settings = (by_word.column(c).to_numpy()[order] for c in ("label", "settings"))
    evidence = np.minimum(statistic(label, n_settings), statistic(ones, texts)) ** 2
    return words, evidence / (evidence + HALF_EVIDENCE**2)


def document_frequencies(texts: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all ``texts`` each known word occurs, and their number."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 1, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                total[:-1] += np.bincount(count_words(block, shared.value).word, minlength=len(total) - 1)
                total[-1] += block.rows
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    counted = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    found = np.zeros(len(known) + 1, dtype=np.int64)
    found[counted.column("place").to_numpy()] = counted.column("n").to_numpy()
    return found[:-1], int(found[-1])


@dataclass
class Postings:
    """What an index is made of, in few bytes, as every machine gets a copy.

    ``held`` has the number of each word's postings, which lie in order of
    words; ``frequent`` has the words for the tiles.
    """

    words: np.ndarray
    weights: np.ndarray
    held: np.ndarray
    frequent: np.ndarray
    example: np.ndarray
    count: np.ndarray
    norm: np.ndarray
    length: np.ndarray
    labels: np.ndarray
    ids: np.ndarray


def _by_example(postings: Postings, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The postings of the chosen words in order of examples: where each example's begin, their words and counts.

    Sorting one number for each is several times faster than sorting places.
    """
    kept, words = np.repeat(chosen, postings.held), np.flatnonzero(chosen)
    count, counts = postings.count[kept], int(postings.count.max(initial=0)) + 1
    example = postings.example[kept]
    first = np.concatenate([[0], np.cumsum(np.bincount(example, minlength=len(postings.labels)))])
    keys = example.astype(np.int64) * len(chosen)
    keys += np.repeat(words, postings.held[words])
    keys *= counts
    keys += count
    keys.sort()
    count = (keys % counts).astype(count.dtype)
    keys //= counts
    keys %= max(len(chosen), 1)
    return first, keys.astype(np.int32), count


@dataclass
class ExampleIndex:
    """Posting lists of the examples' words, tiles of the most frequent ones, the examples' labels and ids, and the calibration.

    The list of word w is ``first[w]:first[w + 1]`` of ``example`` and
    ``impact``; ``tile_row`` says which words are in the tiles instead (-1: none).
    The last row of the tiles is the examples' length.  ``light_most`` is the
    greatest impact of each light word in any example (0: not light).  The light
    words of example e are ``light_first[e]:light_first[e + 1]`` of ``light_word``.
    """

    words: np.ndarray
    weights: np.ndarray
    tile_row: np.ndarray
    tiles: np.ndarray
    tile_max: np.ndarray
    first: np.ndarray
    example: np.ndarray
    impact: np.ndarray
    light_most: np.ndarray
    light_first: np.ndarray
    light_word: np.ndarray
    light_count: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    postings: Postings
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def spread(cls, postings: Postings, slope: float = 1.0, offset: float = 0.0) -> ExampleIndex:
        """Works out the impacts of all postings."""
        p, examples = postings, len(postings.labels)
        held = p.held.astype(np.int64)
        is_light = (p.weights < LIGHT_WEIGHT) & (held > 0)
        is_light[p.frequent] = False
        light = _by_example(p, is_light)
        example, impact = p.example.astype(np.int32), np.repeat(p.weights, held)
        impact *= p.count
        impact /= p.norm[example]
        tile_row = np.full(len(held), -1, dtype=np.int32)
        tile_row[p.frequent] = np.arange(len(p.frequent))
        tiles, row = np.zeros((len(p.frequent) + 1, examples)), np.repeat(tile_row, held)
        tiles[row[row >= 0], example[row >= 0]] = impact[row >= 0]
        tiles[-1] = p.length
        tile_max = np.maximum.reduceat(tiles, np.arange(0, examples, BLOCK_EXAMPLES), axis=1) if examples else tiles
        first = np.concatenate([[0], np.cumsum(np.where(tile_row < 0, held, 0))])
        light_most = np.zeros(len(held))
        light_most[held > 0] = np.maximum.reduceat(impact, (np.cumsum(held) - held)[held > 0]) if len(impact) else 0
        light_most[~is_light] = 0
        lists = first, example[row < 0], impact[row < 0], light_most, *light
        return cls(p.words, p.weights, tile_row, tiles, tile_max, *lists, p.labels, p.ids, p, slope, offset)

    def nearest(self, counts: WordCounts, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and places of each text's nearest examples; of equals the earlier ones.

        Where fewer examples are similar at all, the rest have similarity 0.
        """
        rows = len(counts.n_words)
        best = np.zeros((rows, count), dtype=np.int64)
        impact, length = weigh(counts, self.weights)
        for start in range(0, rows if len(self.labels) else 0, TEXTS_AT_ONCE):
            part = slice(*np.searchsorted(counts.text, [start, start + TEXTS_AT_ONCE]))
            best[start : start + TEXTS_AT_ONCE] = self._nearest(counts.text[part] - start, counts.word[part], impact[part], length[start : start + TEXTS_AT_ONCE], count)
        best = -np.sort(-best, axis=1)
        similar = (best // _PLACES) / _DIGITS
        return similar, np.where(similar > 0, _PLACES - 1 - best % _PLACES, len(self.labels))

    def _nearest(self, text: np.ndarray, word: np.ndarray, impact: np.ndarray, length: np.ndarray, count: int) -> np.ndarray:
        """One number for each neighbour: its similarity in front of its place, counted from the end."""
        shape, row = (len(length), len(self.labels)), self.tile_row[word]
        frequent = np.zeros((len(length), len(self.tiles)))
        frequent[text[row >= 0], row[row >= 0]] = impact[row >= 0]
        frequent[:, -1] = length
        light = self.light_most[word] > 0
        similar = self._add_listed(text[~light], word[~light], impact[~light], shape)
        text, word, impact = text[light], word[light], impact[light]
        spare = np.bincount(text, impact * self.light_most[word], shape[0]) + 2 / _DIGITS
        bounds = np.maximum.reduceat(similar, np.arange(0, shape[1], BLOCK_EXAMPLES), axis=1) + frequent @ self.tile_max + spare[:, None]
        best = np.zeros((shape[0], count))
        for block in np.argsort(-bounds.max(axis=0), kind="stable"):
            rows = np.flatnonzero(bounds[:, block] >= best.min(axis=1))
            if len(rows):
                here = slice(block * BLOCK_EXAMPLES, (block + 1) * BLOCK_EXAMPLES)
                similar[rows, here] += frequent[rows] @ self.tiles[:, here]
                best[rows] = np.partition(np.hstack([best[rows], similar[rows, here]]), -count, axis=1)[:, -count:]
        least = np.maximum(best.min(axis=1) - spare, np.finfo(float).tiny)
        near, example = np.nonzero(similar >= least[:, None])
        exact = similar[near, example] + self._add_light(text, word, impact, near, example, shape[0])
        ranked = np.rint(exact * _DIGITS).astype(np.int64) * _PLACES + (_PLACES - 1 - example)
        order = np.lexsort((-ranked, near))
        rank = np.arange(len(near)) - np.searchsorted(near, near)
        nearest = np.zeros((shape[0], count), dtype=np.int64)
        nearest[near[rank < count], rank[rank < count]] = ranked[order][rank < count]
        return nearest

    def _add_light(self, text: np.ndarray, word: np.ndarray, impact: np.ndarray, near: np.ndarray, example: np.ndarray, rows: int) -> np.ndarray:
        """What light words add to the similarity of text ``near[i]`` and ``example[i]``.

        Reads the examples' words, or the words' posting lists where these are
        shorter, as with many examples that are about equally near.
        """
        added, of_word = np.zeros(len(near)), np.zeros(len(self.weights))
        size, listed = np.diff(self.light_first), np.diff(self.first)
        words, pairs = (np.searchsorted(places, np.arange(rows + 1)) for places in (text, near))
        for i in range(rows):
            part, of_text = slice(pairs[i], pairs[i + 1]), slice(words[i], words[i + 1])
            found, here = word[of_text], size[example[part]]
            if here.sum() > listed[found].sum():
                added[part] = self._add_listed(np.zeros(len(found), dtype=int), found, impact[of_text], (1, len(self.labels)))[0, example[part]]
                continue
            of_word[found] = impact[of_text] * self.weights[found]
            at = np.arange(here.sum()) + np.repeat(self.light_first[example[part]] - np.cumsum(here) + here, here)
            product = of_word[self.light_word[at]] * self.light_count[at]
            added[part] = np.bincount(np.repeat(np.arange(len(here)), here), product, len(here)) / self.postings.norm[example[part]]
            of_word[found] = 0
        return added

    def _add_listed(self, text: np.ndarray, word: np.ndarray, impact: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """What the posting lists add to the similarity of each text and example, read for a few texts at a time."""
        listed, size = np.zeros(shape), self.first[word + 1] - self.first[word]
        begin = np.searchsorted(text, np.arange(shape[0] + 1))
        read, row = np.concatenate([[0], np.cumsum(size)])[begin], 0
        while row < shape[0]:
            last = max(int(np.searchsorted(read, read[row] + POSTINGS_AT_ONCE, side="right")) - 1, row + 1)
            part = slice(begin[row], begin[last])
            here, some = size[part], listed[row:last]
            at = np.arange(here.sum()) + np.repeat(self.first[word[part]] - np.cumsum(here) + here, here)
            cell = np.repeat((text[part] - row) * shape[1], here) + self.example[at]
            some[:] = np.bincount(cell, np.repeat(impact[part], here) * self.impact[at], some.size).reshape(some.shape)
            row = last
        return listed

    def vote(self, similar: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Share of label 1 among the neighbours, by similarity, on the scale of log-odds."""
        usual = np.clip(self.labels.mean() if len(self.labels) else 0.0, 1e-3, 1 - 1e-3)
        labels = np.clip(np.append(self.labels, usual), 1e-3, 1 - 1e-3)[place]
        share = ((similar * labels).sum(axis=1) + 0.1 * usual) / (similar.sum(axis=1) + 0.1)
        return np.log(share / (1 - share))

    def score(self, counts: WordCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of label 1 for each text, with the neighbours behind it."""
        similar, place = self.nearest(counts)
        return 1 / (1 + np.exp(-self.slope * self.vote(similar, place) - self.offset)), similar, place


def weigh(counts: WordCounts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vectors of length one: the part of each counted word, and that of each text's length.

    Length grows with the root of the number of words, as chance does, so that
    a word or two in a long text weigh less than in a short one.
    """
    impact, length, norm = _measure(counts, weights)
    return impact / norm[counts.text], length / norm


def _measure(counts: WordCounts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of the vectors before they are brought to length one, and what to divide them by."""
    impact, length = counts.count * weights[counts.word], LENGTH_WEIGHT * np.sqrt(counts.n_words)
    norm = np.sqrt(np.bincount(counts.text, impact**2, len(length)) + length**2)
    norm[norm == 0] = 1
    return impact, length, norm


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def order_examples(counts: WordCounts, labels: np.ndarray, ids: np.ndarray, words: np.ndarray, weights: np.ndarray) -> Postings:
    """Postings of the examples, those with the same heaviest word next to each other."""
    impact, length, norm = _measure(counts, weights)
    impact = impact / norm[counts.text]
    heaviest, height = np.full(len(labels), -1), np.zeros(len(labels))
    np.maximum.at(height, counts.text, impact)
    top = np.flatnonzero(impact == height[counts.text])
    np.maximum.at(heaviest, counts.text[top], counts.word[top])
    order = np.lexsort((ids, -height, heaviest))
    example = np.argsort(order)[counts.text]
    held = np.bincount(counts.word, minlength=len(words))
    frequent = np.argsort(-held, kind="stable")[:TILE_WORDS]
    by_word = np.lexsort((example, counts.word))
    columns = _narrow(held), frequent, _narrow(example[by_word]), _narrow(counts.count[by_word])
    return Postings(words, weights, *columns, norm[order], (length / norm)[order], labels[order].astype(float), ids[order])


def _calibrate(postings: Postings, sample: DataFrame) -> tuple[float, float]:
    """Slope and offset that fit the chance of label 1 to the votes on the examples, each without its own."""
    shared = sample.sparkSession.sparkContext.broadcast(vars(postings))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ExampleIndex.spread(Postings(**shared.value))
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                kept = batch.slice(block.first_row, block.rows)
                similar, place = index.nearest(count_words(block, index.words), NEIGHBOURS + 1)
                own = np.append(index.ids, -1)[place] == kept.column("doc_id").to_numpy()[:, None]
                own &= similar > 0
                own[~own.any(axis=1), -1] = True
                vote = index.vote(similar[~own].reshape(block.rows, -1), place[~own].reshape(block.rows, -1))
                yield pa.RecordBatch.from_arrays([pa.array(vote), kept.column("label")], ["vote", "label"])

    found = sample.select("doc_id", "text", "label").mapInArrow(votes, "vote double, label int").toArrow()
    shared.destroy()
    labels = found.column("label").to_numpy()
    rows, weights = np.stack([found.column("vote").to_numpy(), np.ones(len(labels))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(np.clip(-rows @ weights, -30, 30)))
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.eye(2)
        weights -= np.linalg.solve(bend, rows.T @ (chance - labels) + weights - [1, 0])
    return float(weights[0]), float(weights[1])


def fit_index(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, most_bytes: int = TRAINING_BYTES) -> ExampleIndex:
    """An index of documents with a toxicity label, at most ``rows`` with ``most_bytes`` of text; rarity comes from all documents."""
    drawn = settle(labelled_sample(documents, labels, "toxic", rows))
    so_far = F.sum(F.octet_length("text")).over(W.orderBy(F.octet_length("text"), "doc_id").rowsBetween(W.unboundedPreceding, 0))
    fitting = F.broadcast(drawn.select("doc_id", so_far.alias("so_far")).filter(F.col("so_far") <= most_bytes).select("doc_id"))
    sample = settle(drawn.join(fitting, "doc_id"))
    words, evidence = weigh_evidence(sample)
    found, total = document_frequencies(documents.select(F.col("text").cast("string")), words)
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                kept, counts = batch.slice(block.first_row, block.rows), count_words(block, shared.value)
                ends = pa.array(np.searchsorted(counts.text, np.arange(block.rows + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (counts.word, counts.count)]
                yield pa.RecordBatch.from_arrays([kept.column("doc_id"), kept.column("label"), pa.array(counts.n_words), *lists], ["doc_id", "label", "n_words", "words", "counts"])

    counted = sample.select("doc_id", "label", "text").mapInArrow(count, "doc_id long, label int, n_words long, words array<int>, counts array<int>")
    examples = counted.toArrow()
    shared.destroy()
    flat = lambda name: pc.list_flatten(examples.column(name)).to_numpy()
    sizes = pc.list_value_length(examples.column("words")).to_numpy()
    counts = WordCounts(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), flat("words"), flat("counts"), examples.column("n_words").to_numpy())
    examples = examples.select(["doc_id", "label"])
    rarity = np.log((total + 1) / (found + 1)) + 1
    postings = order_examples(counts, examples.column("label").to_numpy(), examples.column("doc_id").to_numpy(), words, rarity * evidence)
    return ExampleIndex.spread(postings, *_calibrate(postings, sample))


def score_documents(documents: DataFrame, index: ExampleIndex, held_out: Column, accept: float = 0.5) -> DataFrame:
    """doc_id, held_out, score, predicted and evidence (ids of the nearest examples) for every row.

    A text without words, null and empty ones included, has no evidence and
    gets the score that the usual share of label 1 stands for.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(index.postings))

    slope, offset = index.slope, index.offset

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ExampleIndex.spread(Postings(**shared.value), slope, offset)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                score, similar, place = index.score(count_words(block, index.words))
                near = similar > 0
                ends = pa.array(np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32))
                kept = batch.slice(block.first_row, block.rows)
                columns = [
                    kept.column("doc_id"),
                    kept.column("held_out"),
                    pa.array(score),
                    pa.array((score >= accept).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, pa.array(index.ids[place[near]].astype(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted", "evidence"])

    rows = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(scores, "doc_id long, held_out boolean, score double, predicted int, evidence array<long>")
