"""Finds personal data: exact patterns, and further spans by weak supervision.

Email addresses, IP addresses, payment cards and phone numbers are found by
fixed patterns with checks.  Other spans that may be private (long keys and
long numbers) are candidates on which several labelers vote: shapes, word
lists, the text around, checksums.  No labeler is right always, and nobody has
labelled the corpus, so expectation-maximisation estimates from their agreement
over all documents how reliable each one is.  The resulting chances train the
classifier that takes the final decision on every candidate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.storage import settle
from playmetrics.llm.texts import find_words, sum_by_text, text_blocks

#: Kinds of spans, in the order in which spans with the same start are listed.
PATTERN_KINDS = ("email", "ip", "card", "phone")
CANDIDATE_KINDS = ("secret", "number")
KINDS = PATTERN_KINDS + CANDIDATE_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]+))?")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Words that name what follows, in the corpus languages.
SECRET_NAMES = frozenset("token secret password passwd pwd apikey api_key key auth bearer credential credentials passwort contraseña clave".split())
NUMBER_NAMES = frozenset(
    """account acct card iban ssn passport licence license policy member customer konto kontonummer karte ausweis compte carte
    passeport cuenta tarjeta pasaporte dni""".split()
)
PUBLIC_NAMES = frozenset("commit sha md5 sha1 sha256 checksum digest revision isbn issn doi arxiv rfc version issue ticket page figure".split())

SECRET_LENGTH = 16
_SECRET = re.compile(rf"[A-Za-z0-9_+/-]{{{SECRET_LENGTH},}}")
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9]){8,}")
_HEX_LENGTHS = frozenset([32, 40, 64])
_WORD_BEFORE = re.compile(r"([^\W\d]+)[\s\"'=:#.]*\Z")

# Votes of a labeler.
YES, NO, SILENT = "y", "n", "-"
LABELERS = ("shape", "named", "public", "assigned", "surprise", "checksum", "digits")

# Least chance of a span that is reported.
REPORTED = 0.5

_PRIVATE_BYTES = np.zeros(256, dtype=bool)
_PRIVATE_BYTES[[ord("@"), *range(ord("0"), ord("9") + 1)]] = True
_SECRET_BYTES = np.array([bool(re.match("[A-Za-z0-9_+/-]", chr(byte))) for byte in range(256)])


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """start, kind (its place in ``KINDS``), end of all that the fixed patterns find, in order.

    Matches of a kind are leftmost and don't overlap; one that fails its check
    is dropped and not tried again in part.
    """
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", at + 1)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _votes(kind: int, value: str, before: str) -> str:
    """What each of the ``LABELERS`` says about a candidate."""
    is_secret, word = KINDS[kind] == "secret", _WORD_BEFORE.search(before)
    name, digits = word[1].lower() if word else "", _digits(value)
    share = [n / len(value) for n in Counter(value).values()]
    surprise = -sum(p * math.log2(p) for p in share)
    known_shape = len(value) in _HEX_LENGTHS if is_secret else 12 <= len(digits) <= 19
    return "".join(
        [
            YES if known_shape else SILENT,
            YES if name in (SECRET_NAMES if is_secret else NUMBER_NAMES) else SILENT,
            NO if name in PUBLIC_NAMES else SILENT,
            YES if re.search(r"[=:]\s*[\"']?\Z", before) else SILENT if is_secret else NO,
            YES if surprise >= (3 if is_secret else 2.2) else NO,
            SILENT if is_secret else YES if luhn(digits) else NO,
            SILENT if not is_secret else YES if len(digits) >= 3 else NO,
        ]
    )


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """start, kind, end and traits of spans that may be private and that no pattern has taken.

    Traits are the votes, then the length class and the kinds of characters.
    """
    found, covered = [], [(start, end) for start, _, end in taken]
    for kind, pattern in ((4, _SECRET), (5, _NUMBER)):
        for match in pattern.finditer(text):
            start, end, value = match.start(), match.end(), match[0]
            if any(start < e and s < end for s, e in covered):
                continue
            digits, letters = len(_digits(value)), sum(map(str.isalpha, value))
            if kind == 4 and letters < 3:
                continue
            traits = f"{_votes(kind, value, text[max(start - 40, 0) : start])}{min(len(value) // 8, 9)}{4 * digits // len(value)}"
            found.append((start, kind, end, traits))
            covered.append((start, end))
    return sorted(found)


_FOUND = "array<struct<start:int,kind:int,end:int,traits:string>>"
_FOUND_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("traits", pa.string())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans of each text; only texts with a digit, an at sign or a long key are read one by one."""
    for batch in batches:
        spans = []
        for block in text_blocks(batch.column("text")):
            keys = find_words(block, _SECRET_BYTES[block.data])
            private = sum_by_text(_PRIVATE_BYTES[block.data], block.starts) + sum_by_text(keys.end - keys.begin >= SECRET_LENGTH, keys.first) > 0
            for i, wanted in enumerate(private):
                found = []
                if wanted:
                    text = block.data[block.starts[i] : block.starts[i + 1]].tobytes().decode("utf-8", "replace")
                    fixed = pattern_spans(text)
                    found = [(*span, None) for span in fixed] + candidates(text, fixed)
                spans.append([dict(zip(("start", "kind", "end", "traits"), span)) for span in found])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _FOUND_TYPE)], ["doc_id", "found"])


def estimate_truth(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that candidates with each pattern of votes are private.

    Expectation-maximisation for labelers that err independently: from the
    chances follow each labeler's habits for private and other spans, from
    these the chances.  It starts from the majority of the votes.
    """
    cast = np.array([[[vote == kind for kind in (YES, NO, SILENT)] for vote in row] for row in votes], dtype=float)
    balance = cast[:, :, 0].sum(axis=1) - cast[:, :, 1].sum(axis=1)
    chance = 1 / (1 + np.exp(-balance))
    for _ in range(rounds):
        logs = []
        for weight in (counts * chance, counts * (1 - chance)):
            habits = (np.einsum("p,plv->lv", weight, cast) + 0.5) / (weight.sum() + 1.5)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", cast, np.log(habits)))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return chance


def _features(kind: int, traits: str) -> np.ndarray:
    """Which of all possible trait values a candidate has."""
    places = [{YES: 0, NO: 1, SILENT: 2}.get(trait, 0) + 3 * i for i, trait in enumerate(traits[: len(LABELERS)])]
    first = 3 * len(LABELERS)
    places += [first + int(traits[-2]), first + 10 + int(traits[-1]), first + 15 + (kind == 5)]
    row = np.zeros(first + 17)
    row[places] = 1
    return row


def train_classifier(kinds: np.ndarray, traits: list[str], counts: np.ndarray, chances: np.ndarray) -> Callable[[int, str], float]:
    """Logistic regression on the candidates' traits, towards the estimated chances."""
    rows = np.stack([_features(k, t) for k, t in zip(kinds, traits)])
    weights, share = np.zeros(rows.shape[1]), counts / counts.sum()
    for _ in range(30):
        score = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (share * (score - chances)) + 1e-3 * weights
        bend = (rows * (share * score * (1 - score))[:, None]).T @ rows + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return lambda kind, trait: float(1 / (1 + np.exp(-_features(kind, trait) @ weights)))


def judge_candidates(found: DataFrame) -> dict[tuple[int, str], float]:
    """The classifier's chance for every combination of kind and traits among ``found``.

    There are a few thousand combinations at most, however large the corpus.
    """
    groups = found.select(F.explode("found").alias("s")).filter("s.traits is not null").groupBy("s.kind", "s.traits").count().toPandas()
    chances = {}
    for kind, group in groups.sort_values(["kind", "traits"]).groupby("kind"):
        traits, counts = list(group["traits"]), group["count"].to_numpy(float)
        truth = estimate_truth([t[: len(LABELERS)] for t in traits], counts)
        classify = train_classifier(group["kind"].to_numpy(), traits, counts, truth)
        chances |= {(int(kind), t): classify(int(kind), t) for t in traits}
    return chances


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end) of every document, in order.

    Places are in characters, ends exclusive.  Null and empty texts have no
    spans.  Each input row gives one row.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = settle(texts.mapInArrow(_scan, f"doc_id long, found {_FOUND}"))
    private = [f"{kind}{traits}" for (kind, traits), chance in judge_candidates(found).items() if chance >= REPORTED]
    kept = F.filter("found", lambda s: s["traits"].isNull() | F.concat(s["kind"].cast("string"), s["traits"]).isin(private))
    named = F.transform(
        F.array_sort(F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.select("doc_id", named.alias("spans"))
