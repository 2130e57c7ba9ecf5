"""Text columns as flat byte arrays, for vectorised work inside Spark tasks.

A block of texts is one ``uint8`` array with every text's UTF-8 bytes one
after another, plus offsets.  Words are found and hashed with a fixed number
of numpy passes per block, never with a loop over texts.  Blocks hold a few
megabytes (or one longer text), which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words that end at white space: anything but space and \x09-\x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of plain words: digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True


@dataclass
class TextBlock:
    """Consecutive rows of one text column; text i is ``data[starts[i]:starts[i + 1]]``."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """Words of a block: byte spans, and the words ``first[i]:first[i + 1]`` of text i."""

    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cuts a string column into blocks of whole texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(starts, starts[row] + block_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield TextBlock(row, flat[starts[row] : starts[last]], starts[row : last + 1] - starts[row])
        row = last


def find_words(block: TextBlock, in_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``in_word`` holds, within each text."""
    begins, ends = in_word.copy(), in_word.copy()
    if len(in_word):
        begins[1:] &= ~in_word[:-1]
        ends[:-1] &= ~in_word[1:]
        filled = np.flatnonzero(np.diff(block.starts))
        heads, tails = block.starts[filled], block.starts[filled + 1] - 1
        begins[heads] = in_word[heads]
        ends[tails] = in_word[tails]
    begin = np.flatnonzero(begins)
    return Words(begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, block.starts))


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that any bits of the result can be used."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, eight bytes at a time for all spans together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    keep = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
    length = end - begin
    hashes = mix(length.astype(np.uint64) * _STEP)
    left, at = np.arange(len(begin)), 0
    while len(left):
        rest = length[left] - at
        left, rest = left[rest > 0], rest[rest > 0]
        hashes[left] = mix(hashes[left] ^ (eight[begin[left] + at] & keep[np.minimum(rest, 8)])) + _STEP
        at += 8
    return hashes


def hash_windows(word_hashes: np.ndarray, size: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, at every word or at ``starts``."""
    count = max(len(word_hashes) - size + 1, 0) if starts is None else len(starts)
    hashes = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        hashes = mix(hashes ^ (word_hashes[i : i + count] if starts is None else word_hashes[starts + i])) + _STEP
    return hashes


def window_starts(words: Words, size: int) -> np.ndarray:
    """Which words begin a run of ``size`` words that stays within their text."""
    count = max(int(words.first[-1]) - size + 1, 0)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:count]
    return np.arange(count) + size <= ends


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``, zero for empty runs."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
