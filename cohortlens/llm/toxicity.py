"""Toxicity scores that see through disguised spelling.

Writers hide insults as "1d10t", "i d i o t" or "idiooot". Such spans become
a lattice of what each character may stand for, and a Viterbi search picks the
reading that a character language model of the corpus finds likeliest. The
restored words are then scored against words and word beginnings that mark
toxic texts among the labelled ones.

The language model counts letter triples over all documents; there are
``SYMBOLS ** 3`` at most, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word boundary and the letters a to z.
SYMBOLS = 27
#: What characters other than letters may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
#: Log cost of reading a character as another, of dropping a repeat, and of a separator as a space.
DISGUISE, REPEAT, SPACE = 1.0, 0.2, 4.0
#: Single characters with separators between them; words; and words in need of restoring.
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*][^\W_]){3,}(?![^\W_])")
WORD = re.compile(r"[^\s.,;:?\"'()\[\]{}<>]+")
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+€£]|.*(.)\1\1)")
#: Restored words that a worker remembers; the memory is emptied when full.
REMEMBERED = 400_000
#: Labelled toxic texts that a word or beginning must stand in to get a weight.
LEAST_TEXTS = 3


def _letter(char: str) -> int:
    """0 for a boundary, 1 to 26 for a letter with or without marks."""
    base = unicodedata.normalize("NFD", char.lower())[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 0


OF_BYTE = np.array([_letter(chr(b)) for b in range(256)], np.int32)


def _triples(text: str) -> np.ndarray:
    codes = OF_BYTE[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)]
    triples = (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]
    return triples[(codes[1:-1] > 0) | (codes[2:] > 0)]


def letter_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each letter after two others, from all ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(_triples(value.as_py() or ""), minlength=SYMBOLS ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    counts = np.full(SYMBOLS ** 3, 0.1)
    for row in (documents.select(text).mapInArrow(count, "triple long, n long")
                .groupBy("triple").agg(F.sum("n").alias("n")).collect()):
        counts[row.triple] += row.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(span: str, model: np.ndarray) -> str:
    """The likeliest plain reading of a disguised ``span``: lower-case letters and spaces."""
    best = {(0, 0): (0.0, None)}  # by the last two symbols: log probability, chain of symbols
    before = ""
    for char in span.lower():
        letter = _letter(char)
        if letter:
            options = [(letter, 0.0)]
        elif char in STANDS_FOR:
            options = [(_letter(c), DISGUISE) for c in STANDS_FOR[char]]
        else:
            options = [(None, 0.0), (0, SPACE)]
        if char == before:
            options.append((None, REPEAT))
        after: dict = {}
        for (a, b), (score, chain) in best.items():
            for symbol, cost in options:
                if symbol is None:
                    key, value, link = (a, b), score - cost, chain
                else:
                    key, link = (b, symbol), (chain, symbol)
                    value = score - cost + model[a, b, symbol]
                if key not in after or value > after[key][0]:
                    after[key] = (value, link)
        best, before = after, char
    chain = max(((score + model[a, b, 0], chain) for (a, b), (score, chain) in best.items()),
                key=lambda end: end[0])[1]
    out = []
    while chain:
        chain, symbol = chain
        out.append(chr(96 + symbol) if symbol else " ")
    return "".join(reversed(out)).strip()


def _marks(word: str) -> set[str]:
    """A plain word and its beginnings of five and six letters."""
    return {word, *(f"{word[:n]}*" for n in (5, 6) if len(word) >= n)}


class _Weights(dict):
    """The weight of each word as written, restored first where it looks disguised."""

    def __init__(self, scorer: ToxicityModel):
        super().__init__()
        self._scorer = scorer

    def __missing__(self, written: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        weights = self._scorer.weights
        weight = max((weights.get(mark, 0.0) for word in self._scorer.plain(written)
                      for mark in _marks(word)), default=0.0)
        self[written] = weight
        return weight


@dataclass
class ToxicityModel:
    letters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        self._memory = _Weights(self)

    def __reduce__(self):
        return ToxicityModel, (self.letters, self.weights, self.slope, self.offset)

    def plain(self, written: str) -> list[str]:
        """Plain words of a word as written; "!" at its end is punctuation."""
        written = written.lower().rstrip("!")
        if DISGUISED.match(written) or SPACED.fullmatch(written):
            return restore(written, self.letters).split()
        return [written]

    def words(self, text: str) -> set[str]:
        """Distinct words as written; spaced-out letters count as one word."""
        found = set(WORD.findall(text))
        found.update(x.group() for x in SPACED.finditer(text) if len({*x.group()}) > 3)
        return found

    def evidence(self, text: str) -> float:
        """Weight of the two most telling distinct words."""
        return sum(nlargest(2, map(self._memory.__getitem__, self.words(text))))

    def score(self, text: str) -> float:
        logit = self.slope * self.evidence(text) + self.offset
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(letters: np.ndarray, texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Weigh marks on every other text, and fit the score's slope and offset on the rest."""
    model, toxic = ToxicityModel(letters), labels > 0.5

    def counted(label: bool, among: set[str] | None = None) -> tuple[Counter, int]:
        counts, n = Counter(), 0
        for text in (t for t, y in zip(texts[::2], toxic[::2], strict=True) if y == label):
            marks = {m for w in model.words(text) for p in model.plain(w) for m in _marks(p)}
            counts.update(marks if among is None else marks & among)
            n += 1
        return counts, n

    bad, n_bad = counted(True)
    known = {mark for mark, n in bad.items() if n >= LEAST_TEXTS}
    good, n_good = counted(False, known)
    odds = {m: math.log((bad[m] + 1) / (n_bad + 1)) - math.log((good[m] + 1) / (n_good + 1))
            for m in known}
    model.weights = {m: w for m, w in odds.items() if w > 0}
    model._memory.clear()
    evidence, y = np.array([model.evidence(t) for t in texts[1::2]]), toxic[1::2].astype(float)
    scale = evidence.max(initial=0) or 1.0
    a, b = 0.0, 0.0
    for _ in range(3000):  # one-dimensional logistic regression
        p = 1 / (1 + np.exp(-np.clip(a * evidence / scale + b, -30, 30)))
        a -= 2 * np.mean((p - y) * evidence / scale) if len(y) else 0
        b -= 2 * np.mean(p - y) if len(y) else 0
    model.slope, model.offset = float(a / scale), float(b)
    return model


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Probability that a text is toxic, from all its words; NULL texts score as empty ones."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return score(text)
