"""Counts the tokens of a subword tokenizer, merging only words that aren't tokens as a whole.

The tokenizer is asked once, before any document is read, which entries of its
vocabulary come out as one token when encoded alone.  Most words of a text are
such entries and count one without further work; the others are merged by the
tokenizer, once for each distinct word that a task meets.

Splitting a text into words by Python's regular expressions is only right where
they agree with the tokenizer about letters, numbers and lower case.  That is
checked character by character beforehand.  Texts with any other character, or
with one of the tokenizer's special strings, are encoded by the tokenizer as
they are.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.texts import text_blocks

# The splitting rule this shortcut knows, as the tokenizer's file states it and
# as Python's expressions do.
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PYTHON_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:_|[^\s\w])+"

# Code points that are compared; texts with higher ones go to the tokenizer.
CHECKED_CHARACTERS = 0x20000

# The tokenizer's model sees a word's bytes as characters: printable ones as they
# are, the others as those from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: b for b in PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}

# Texts are handled in blocks and pieces of about so many bytes or characters,
# and a task forgets merged words once they have so many characters.
BLOCK_BYTES = 1 << 20
REMEMBERED_CHARACTERS = 1 << 25


@dataclass
class Shortcut:
    """A tokenizer's file, its whole-token words and the characters that both rules treat alike."""

    tokenizer: str
    whole: list[str]
    plain: str
    special: list[str]


def _tokenizer(text: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_rules(node) -> list[str]:
    if isinstance(node, list):
        return [rule for part in node for rule in _split_rules(part)]
    if not isinstance(node, dict):
        return []
    own = [node["pattern"].get("Regex")] if node.get("type") == "Split" else []
    return own + _split_rules(node.get("pretokenizers"))


def _lengths(tokenizer, texts: list[str]) -> list[int]:
    return [len(encoding.ids) for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)]


def plain_characters(tokenizer) -> str:
    """Characters that Python lower-cases and splits off as the tokenizer does.

    Each is tried twice in a row behind a letter: letters, numbers, white space
    and all others then give different words.
    """
    split = re.compile(PYTHON_RULE)
    characters = [chr(i) for i in range(CHECKED_CHARACTERS) if not 0xD800 <= i < 0xE000]
    probes = [tokenizer.normalizer.normalize_str(f"a{c}{c}") for c in characters]
    joined = " ".join(probes)
    words = iter(tokenizer.pre_tokenizer.pre_tokenize_str(joined))
    plain, end, word = [], -1, next(words)
    for character, probe in zip(characters, probes):
        end += len(probe) + 1
        found = []
        while word and word[1][0] < end:
            found.append(joined[slice(*word[1])])
            word = next(words, None)
        if found == split.findall(f"a{character}{character}".lower()):
            plain.append(character)
    return "".join(plain)


def prepare(tokenizer_file: str) -> Shortcut:
    """Reads a tokenizer's JSON file and finds the words that are one token each.

    For a tokenizer with another splitting rule no character is plain, so that
    it encodes every text itself.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    stated, tokenizer = json.loads(text), _tokenizer(text)
    special = [token["content"] for token in stated.get("added_tokens") or []]
    if _split_rules(stated.get("pre_tokenizer")) != [SPLIT_RULE]:
        return Shortcut(text, [], "", special)
    from tokenizers.decoders import ByteLevel

    suffix, decoder = stated["model"].get("end_of_word_suffix") or "", ByteLevel()
    words = [decoder.decode([entry.removesuffix(suffix)]) for entry in stated["model"]["vocab"] if entry.endswith(suffix)]
    whole = [word for word, length in zip(words, _lengths(tokenizer, words)) if length == 1]
    return Shortcut(text, whole, plain_characters(tokenizer), special)


def _pieces(text: str) -> Iterator[str]:
    """Cuts a long text at spaces, which never lie within a word."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        end = text.rfind(" ", start + 1, start + BLOCK_BYTES)
        end = end if end > 0 else text.find(" ", start + BLOCK_BYTES)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def _counter(shortcut: Shortcut) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of each piece of a list of texts."""
    tokenizer, split = _tokenizer(shortcut.tokenizer), re.compile(PYTHON_RULE)
    plain, special = frozenset(shortcut.plain), re.compile("|".join(map(re.escape, shortcut.special)) or "(?!)")
    known, remembered = dict.fromkeys(shortcut.whole, 1), 0

    def count(pieces: list[str]) -> list[int]:
        nonlocal known, remembered
        if remembered > REMEMBERED_CHARACTERS:
            known, remembered = dict.fromkeys(shortcut.whole, 1), 0
        by_rule = [plain.issuperset(piece) and unicodedata.is_normalized("NFC", piece) and not special.search(piece) for piece in pieces]
        words = [split.findall(piece.lower()) if simple else [] for piece, simple in zip(pieces, by_rule)]
        new = [word for word in set().union(*words) if word not in known]
        for word in new:
            known[word] = len(tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        remembered += sum(map(len, new))
        others = iter(_lengths(tokenizer, [piece for piece, simple in zip(pieces, by_rule) if not simple]))
        return [sum(map(known.__getitem__, found)) if simple else next(others) for found, simple in zip(words, by_rule)]

    return count


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens: size of each text in UTF-8 and in tokens, one row per input row.

    The counts are those of the tokenizers library without added begin or end
    tokens; special strings that stand in a text count as the library takes
    them.  Null and empty texts have none.  The file is read on Spark's driver
    and travels with the tasks; its size doesn't depend on the documents.
    """
    shortcut = prepare(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        tokens_of = _counter(shortcut)
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                data = block.data.tobytes()
                counts = []
                for begin, end in zip(block.starts[:-1], block.starts[1:]):
                    counts.append(list(_pieces(data[begin:end].decode("utf-8"))))
                if len(counts) == 1:
                    totals = [sum(tokens_of([piece])[0] for piece in counts[0])]
                else:
                    totals = tokens_of([piece for pieces in counts for piece in pieces])
                ids = batch.column("doc_id").slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(block.starts[1:] - block.starts[:-1]), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
