"""Toxicity from a weighted lexicon, learned from labelled documents.

Texts are folded first: look-alike letters of other alphabets and digits that
stand for letters become plain letters, and everything between words a space.
The lexicon holds word beginnings, whole words and phrases that are exempt; one
Aho-Corasick automaton finds all of them in a single pass over the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOK_ALIKES = dict(zip("авеіјкмнорстухѕԁοαερικνυτ", "abeijkmhopctyxsdoaepikvut")) | dict(
    zip("013457@$", "oieastas"))


class _Folding(dict):
    """A translation table for lower-case text that fills itself."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = LOOK_ALIKES.get(char) or (char if char.isalnum() else " ")
        return self[code]


_FOLDING = _Folding()


def folded(text: str) -> str:
    """The words of a text with plain letters, one space before and after each."""
    return f" {' '.join(text.lower().translate(_FOLDING).split())} "


@dataclass
class Lexicon:
    """Word beginnings (with the space before them) with weights, exempt phrases, and the scale."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 1.0
    offset: float = 0.0

    def matcher(self):
        """A function from a text to its weight per word: matches outside exempt phrases."""
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(folded(phrase), (len(folded(phrase)), None))
        for term, weight in self.weights.items():
            automaton.add_word(term, (len(term), weight))
        if len(automaton):
            automaton.make_automaton()

        def density(text: str) -> float:
            plain = folded(text)
            found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(plain)] \
                if len(automaton) else []
            exempt = [(start, end) for start, end, weight in found if weight is None]
            best: dict[int, float] = {}
            for start, end, weight in found:
                if weight and not any(s <= start and end <= e for s, e in exempt):
                    best[start] = max(best.get(start, 0.0), weight)
            # Long texts need more to be as toxic, but one insult in a long text still counts.
            return sum(best.values()) / math.log2(4 + plain.count(" ") / 64)

        return density

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * density + self.offset, -30), 30)))


def _terms(text: str) -> set[str]:
    """The word beginnings of three to eight letters and whole words of a folded text."""
    words = set(text.split())
    return {f" {w[:n]}" for w in words for n in range(3, min(len(w), 8) + 1)} | {f" {w} " for w in words}


def _distinct(texts: list[str]) -> list[str]:
    """The texts without near copies, which would make all their words look telling."""
    seen: set[tuple[int, int]] = set()
    kept = []
    seeds = np.random.default_rng(1).integers(1, 1 << 62, 8).astype(np.uint64) | np.uint64(1)
    for text in texts:
        words = text.split()
        hashes = np.array([hash(x) for x in zip(words, words[1:], words[2:])] or [hash(text)], np.int64)
        lowest = (hashes.view(np.uint64)[:, None] * seeds).min(axis=0).tolist()
        marks = set(enumerate(lowest))
        if not marks & seen:
            kept.append(text)
        seen |= marks
    return kept


def harmless_phrases(weights: dict[str, float], bad: list[str], good: list[str]) -> list[str]:
    """Two-word phrases around listed terms that clean texts use and toxic ones never do.

    ``bad`` and ``good`` are folded texts; a phrase needs two clean ones.
    """
    def phrases(text: str) -> set[str]:
        words = text.split()
        listed = [any(f" {w} "[:n] in weights for n in range(4, len(w) + 3)) for w in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], listed, listed[1:]) if x or y}

    counts = Counter(phrase for text in good for phrase in phrases(text))
    known = {phrase for text in bad for phrase in phrases(text)}
    return sorted(phrase for phrase, n in counts.items() if n > 1 and phrase not in known)


def learn(toxic: list[str], clean: list[str], exceptions: tuple[str, ...] = (),
          min_share: float = 0.01, min_ratio: float = 20.0) -> Lexicon:
    """A lexicon of what is ``min_ratio`` times as frequent in toxic texts as in clean ones.

    A term needs ``min_share`` of the toxic texts, and at least five.  Of terms
    that begin with each other the shortest that is telling stands for all.
    Phrases from :func:`harmless_phrases` are exempt, beside the given ones.
    Without examples of both kinds the lexicon is empty and scores are low.
    """
    bad, good = _distinct([folded(t) for t in toxic]), _distinct([folded(t) for t in clean])
    if not bad or not good:
        return Lexicon({}, list(exceptions), offset=-5.0)
    counts = Counter(term for text in bad for term in _terms(text))
    least = max(5, min_share * len(bad))
    counts = {term: n for term, n in counts.items() if n >= least}
    others = Counter(term for text in good for term in counts.keys() & _terms(text))
    weights: dict[str, float] = {}
    for term in sorted(counts, key=lambda t: (len(t), t)):
        ratio = (counts[term] / len(bad)) / ((others[term] + 0.5) / len(good))
        if ratio >= min_ratio and not any(term[:n] in weights for n in range(3, len(term))):
            weights[term] = math.log(ratio)
    lexicon = Lexicon(weights, [*exceptions, *harmless_phrases(weights, bad, good)])
    density = lexicon.matcher()
    x = np.array([density(t) for t in bad + good])
    y = np.array([1.0] * len(bad) + [0.0] * len(good))
    lexicon.slope, lexicon.offset = _logistic(x, y)
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve; a little ridge keeps separable data finite."""
    columns, fit = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ fit, -30, 30)))
        gradient = columns.T @ (p - y) + 0.01 * fit
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + 0.01 * np.eye(2)
        fit -= np.linalg.solve(curve, gradient)
    return float(fit[0]), float(fit[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_docs: int = 4000,
                  exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn from up to ``sample_docs`` toxic and as many clean documents.

    ``labels`` has ``doc_id`` and ``toxic`` for the rows that may be learned
    from.  Those with the lowest hash of their id are used, so runs agree.  The
    texts are gathered in one task, which returns only the lexicon.
    """
    ship_package(docs.sparkSession)
    chosen = [labels.where(F.col("toxic") == value).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs) for value in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"toxic": [], "text": []}), *frames]).sort_values("doc_id") \
            if (frames := list(frames)) else pd.DataFrame({"toxic": [], "text": []})
        texts = rows["text"].fillna("")
        found = learn(list(texts[rows["toxic"] == 1]), list(texts[rows["toxic"] == 0]), exceptions)
        yield pd.DataFrame({"weights": [list(found.weights.items())], "exceptions": [found.exceptions],
                            "slope": found.slope, "offset": found.offset})

    found = sample.repartition(1).mapInPandas(
        run, "weights array<struct<term: string, weight: double>>, exceptions array<string>, slope double, "
             "offset double").first()
    if found is None:
        return Lexicon({}, list(exceptions), offset=-5.0)
    return Lexicon(dict(map(tuple, found.weights)), list(found.exceptions), found.slope, found.offset)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; a null or empty text has the score of no match."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        density = lexicon.matcher()
        for batch in batches:
            scores = [lexicon.score(density(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, score double")
