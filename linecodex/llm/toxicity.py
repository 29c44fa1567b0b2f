"""Score texts for toxicity with weak supervision.

Many weak voters look at a text: entries of a mined lexicon (words, and beginnings of words,
that occur far more often in texts marked toxic) and patterns of shouting and abuse. None is
reliable alone. A generative label model estimates by expectation maximisation how often each
voter fires on toxic and on other texts, taking the human mark as one more fallible voter.
Voters that fire together beyond what the class explains, such as a word and its beginning,
share one say: each counts for one over the sum of its correlations. The model's posterior
labels then train a linear classifier over all lexicon entries and patterns, which scores
every text.

Defined cases: a NULL or empty text has no feature and gets the classifier's base score; rows
without a mark are not learned from; without any toxic or any other text to learn from, every
score is 0; equal texts get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .text import in_parts

#: Marked documents that are learned from, at most about so many, picked by a hash of their ids;
#: the lexicon is mined from all of them, the label model and classifier take a part.
MAX_MARKED, MAX_TEXTS = 100_000, 16_000
#: Entries of the lexicon that vote in the label model.
MAX_VOTERS = 400
#: A lexicon entry is in so many texts at least, and its share of toxic texts stands out by so many deviations.
MIN_TEXTS, MIN_DEVIATIONS = 5, 4.5
#: Texts with this score or more count as toxic.
THRESHOLD = 0.3
_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)
_CACHED_WORDS = 200_000
#: Common insults in English; a text that holds any of them gets one vote.
INSULTS = frozenset(
    "idiot idiots moron morons stupid imbecile loser losers scum trash garbage worthless pathetic disgusting "
    "clown dumb bastard bitch asshole retard freak coward vermin filth".split()
)
#: Patterns in the lower-cased text. Each begins with fixed letters, which regex search finds fast.
PHRASES = (
    re.compile(r"you(?:'re| are)? (?:an? |such an? |all )?(?:\w+ )?(?:idiot|fool|moron|loser|trash|scum)"),
    re.compile(r"ll (?:kill|hurt|find|destroy) you\b"),
    re.compile(r"(?:shut up|drop dead|go to hell|get lost)\b"),
)
SHOUTING = re.compile(r"[A-Z]{3,}(?:[^\w]+[A-Z]{3,}){3}")
PATTERNS = 3 + len(PHRASES)


def terms_of(word: str) -> list[str]:
    """Lexicon entries that a word can match: itself and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) >= n)]


class Features:
    """Finds which lexicon entries and patterns a text matches, as sorted distinct numbers."""

    def __init__(self, terms: list[str]):
        self.number = {t: i for i, t in enumerate(terms)}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> list[int]:
        text = text or ""
        lowered = text.lower()
        found: set[int] = set()
        for piece in set(lowered.split()):
            matches = self.pieces.get(piece)
            if matches is None:
                if len(self.pieces) >= _CACHED_WORDS:
                    self.pieces.clear()
                matches = self.pieces[piece] = self._matches(piece)
            if matches:
                found.update(matches)
        patterns = ["!!" in text, SHOUTING.search(text), *(p.search(lowered) for p in PHRASES)]
        found.update(len(self.number) + i for i, p in enumerate(patterns, 1) if p)
        return sorted(found)

    def _matches(self, piece: str) -> tuple[int, ...]:
        words = _WORD.findall(piece)
        found = [self.number[t] for w in words for t in terms_of(w) if t in self.number]
        return (*found, len(self.number)) if not INSULTS.isdisjoint(words) else tuple(found)


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray  # of the terms, then of the patterns
    bias: float


def _mine_terms(labelled: DataFrame) -> list[str]:
    """The lexicon: terms whose log-odds between toxic and other texts stand out most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {w for piece in set((text or "").lower().split()) for w in _WORD.findall(piece)}
                counts[toxic].update({t for w in words for t in terms_of(w)})
            for toxic, found in counts.items():
                yield pd.DataFrame({"term": list(found), "toxic": toxic, "n": list(found.values())})

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return []
    counted = labelled.mapInPandas(count, "term string, toxic int, n long").groupBy("term")
    counted = counted.agg(F.sum(F.expr("n * toxic")).alias("b"), F.sum(F.expr("n * (1 - toxic)")).alias("g"))
    # Likelihood ratio of "more often in toxic texts" against "equally often", as deviations.
    hits, others = F.expr("double(b + g)"), F.expr(f"double({bad + good} - b - g)")
    cells = [F.expr("double(b)"), F.expr("double(g)"), F.expr(f"double({bad} - b)"), F.expr(f"double({good} - g)")]
    expected = [hits * bad, hits * good, others * bad, others * good]
    gain = sum(F.when(o > 0, o * F.ln(o * (bad + good) / e)).otherwise(0.0) for o, e in zip(cells, expected))
    deviations = F.sqrt(F.greatest(2 * gain, F.lit(0.0)))
    more_often = F.expr(f"b * {good} > g * {bad}")
    best = counted.where(F.expr(f"b + g >= {MIN_TEXTS}") & more_often & (deviations > MIN_DEVIATIONS))
    return [r["term"] for r in best.orderBy(deviations.desc(), "term").collect()]


def posterior_labels(votes: np.ndarray, marks: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from 0/1 votes (texts by voters) and human marks."""
    votes = np.column_stack([votes, marks]).astype(np.float64)
    posterior = np.clip(marks.astype(np.float64), 0.05, 0.95)
    say = np.ones(votes.shape[1])
    for step in range(rounds):
        weight = np.column_stack([1 - posterior, posterior])
        size = weight.sum(axis=0)
        fires = (weight.T @ votes + 0.5) / (size[:, None] + 1)  # class by voter
        if step % 5 == 0:
            # Correlations that the class does not explain, pooled over both classes.
            joint = sum((votes * weight[:, [k]]).T @ votes - size[k] * np.outer(fires[k], fires[k]) for k in (0, 1))
            spread = np.sqrt(np.maximum(np.diag(joint), 1e-9))
            say = 1 / np.maximum(1, np.clip(joint / np.outer(spread, spread), 0, 1).sum(axis=0))
            say[-1] = 1
        for_one = np.log(fires[1] / fires[0]) * say
        for_none = np.log((1 - fires[1]) / (1 - fires[0])) * say
        score = np.log(size[1] / size[0]) + votes @ for_one + (1 - votes) @ for_none
        posterior = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return posterior


def _fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels over sparse 0/1 features, by gradient descent with
    momentum and a small penalty on large weights."""
    weights, bias = np.zeros(width), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    speed, bias_speed = np.zeros(width), 0.0
    seen = np.sqrt(np.bincount(columns, minlength=width) + 1.0)
    for _ in range(400):
        score = bias + np.bincount(rows, weights[columns], minlength=len(target))
        error = target - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        slope = np.bincount(columns, error[rows], minlength=width) / seen - 0.01 * weights
        speed, bias_speed = 0.9 * speed + slope, 0.9 * bias_speed + error.mean()
        weights, bias = weights + 0.02 * speed, bias + 0.2 * bias_speed
    return weights, bias


def _at_most(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """About ``limit`` rows, picked by a hash of their doc_id, or all if there are fewer."""
    share = min(1.0, limit / max(1, rows.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return rows.where(place < share)


def marked_texts(docs: DataFrame, marks: DataFrame, *, max_marked: int = MAX_MARKED, seed: int = 5) -> DataFrame:
    """(doc_id, text, toxic) to learn from. Only the marks travel, and their number is bounded,
    so the texts stay where they are read."""
    marks = marks.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(_at_most(marks, max_marked, seed)), "doc_id")


def fit_toxicity(labelled: DataFrame, *, max_texts: int = MAX_TEXTS, seed: int = 3) -> ToxicityModel:
    """Learn from (doc_id, text, toxic), where toxic is 1 or 0."""
    known = labelled.where("toxic IN (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    sample = _at_most(known, max_texts, seed)
    terms = _mine_terms(known)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features(terms)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "found": [features(t) for t in batch["text"]]})

    width = len(terms) + PATTERNS
    rows = sample.mapInPandas(match, "doc_id long, toxic int, found array<int>").toPandas() if terms else None
    if rows is None:
        return ToxicityModel([], np.zeros(width), -30.0)
    rows = rows.sort_values(["doc_id", "toxic"], ignore_index=True)
    of = np.repeat(np.arange(len(rows)), rows["found"].str.len().to_numpy(dtype=np.int64))
    columns = np.concatenate(rows["found"].to_numpy()).astype(np.int64)
    voters = np.r_[: min(MAX_VOTERS, len(terms)), len(terms) : width]
    votes = np.zeros((len(rows), len(voters)), np.float32)
    voting = np.isin(columns, voters)
    votes[of[voting], np.searchsorted(voters, columns[voting])] = 1
    posterior = posterior_labels(votes, rows["toxic"].to_numpy())
    weights, bias = _fit_linear(of, columns, posterior, width)
    return ToxicityModel(terms, weights, bias)


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the scores of its texts, before they are squeezed between 0 and 1.

    Batches stay in Arrow's form, so that columns that only pass through keep their exact values.
    """
    features = Features(model.terms)
    for batch in in_parts(batches):
        yield batch, np.array([model.bias + model.weights[features(t)].sum() for t in batch["text"].to_pylist()], np.float64)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``score`` (0 to 1) in place of ``text``; whole texts count."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scores(batches, model):
            score = 1 / (1 + np.exp(-np.clip(found, -30, 30)))
            yield batch.drop_columns(["text"]).append_column("score", pa.array(score))

    rows = docs.drop("score").withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(judge, StructType([f for f in rows.schema if f.name != "text"]).add("score", "double"))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the texts that count as toxic."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scores(batches, model):
            yield batch.filter(pa.array(found < np.log(THRESHOLD / (1 - THRESHOLD))))

    return docs.mapInArrow(keep, docs.schema)
