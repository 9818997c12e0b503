"""Text quality learned without hand-made labels.

Heuristic labellers each vote good, bad or nothing on every document. Expectation-maximisation over
the counts of all vote patterns estimates how each labeller votes on good and on bad text, which
gives every pattern a probability of being good. Those probabilities then train a linear scorer on
hashed word shapes, which judges documents that no labeller is sure about.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hornero.llm.tables import read_table
from hornero.session import checkpoint_dir

#: Size of the hashed feature vector; the last place tells of repeated words, the one before is 1.
FEATURES = 256
#: Faultless words added to every text, so that one odd word doesn't condemn a short one.
SPARE = 10
#: Documents that train the scorer, at most about twice this number. Votes are counted over all.
TRAIN_ROWS = 20_000
NONE, GOOD, BAD = 0, 1, 2
#: Share of a text's words with a fault up to which a labeller votes good and from which bad.
LABELLERS = {
    "repeated words": (0.05, 0.15),
    "repeated word pairs": (0.30, 0.45),
    "capital words": (0.05, 0.15),
    "runs of marks": (0.03, 0.12),
    "words without letters": (0.05, 0.15),
    "odd symbols": (0.03, 0.12),
}
#: Bytes to kinds: a for lower case and beyond ASCII, A for capitals, 0 for digits; marks stay.
_KINDS = bytes(
    ord("a") if 97 <= b <= 122 or b > 127 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)
_RUN = re.compile(rb"(.)\1+", re.DOTALL)
_MARKS = re.compile(rb"[^aA0]{2}")
_ODD = re.compile(rb"[^aA0.,;:!?'\"()-]")


@lru_cache(maxsize=100_000)
def _shape(kinds: bytes) -> int:
    """A word's hashed shape, shifted left by four bits that tell its faults."""
    shape = _RUN.sub(rb"\1\1", kinds[:64])
    lettered = b"a" in kinds or b"A" in kinds
    faults = (
        b"AA" in shape and b"a" not in shape,
        _MARKS.search(shape),
        not lettered and b"0" not in kinds,
        _ODD.search(shape),
    )
    place = xxhash.xxh64_intdigest(shape) % (FEATURES - 2)
    return place << 4 | sum(1 << bit for bit, found in enumerate(faults) if found)


def describe(text: str | None) -> tuple[np.ndarray, list[float]] | None:
    """Features of a text and the share of its words with each labeller's fault; None if blank."""
    raw = text.encode("utf-8", "surrogatepass") if text else b""
    words = raw.split()
    if not words:
        return None
    kinds = Counter(raw.translate(_KINDS).split())
    shapes = np.fromiter(map(_shape, kinds), np.int64, len(kinds))
    counts = np.fromiter(kinds.values(), float, len(kinds))
    total = len(words) + SPARE
    repeats = sum(map(eq, words, words[1:]))
    pairs = len(words) - 1 - len(set(zip(words, words[1:])))
    features = np.sqrt(np.bincount(shapes >> 4, counts, FEATURES) / total)
    features[-2:] = 1, np.sqrt(repeats / total)
    faults = [float(counts[shapes >> bit & 1 == 1].sum()) / total for bit in range(4)]
    return features, [repeats / total, pairs / total, *faults]


def vote(shares: list[float]) -> list[int]:
    return [
        GOOD if share <= good else BAD if share >= bad else NONE
        for share, (good, bad) in zip(shares, LABELLERS.values())
    ]


def estimate_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each vote pattern belongs to a good document.

    ``patterns`` holds one row of votes per distinct pattern and ``counts`` how many documents cast
    it. The model gives each labeller its own chance of every vote on good and on bad text.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    cast = np.stack([patterns == kind for kind in (NONE, GOOD, BAD)])
    for _ in range(rounds):
        before, logs = good, []
        for weight in (counts * good, counts * (1 - good)):
            chance = np.einsum("kpl,p->kl", cast, weight) + 0.1
            chance /= chance.sum(axis=0)
            logs.append(np.log(weight.sum() + 1) + np.einsum("kpl,kl->p", cast, np.log(chance)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(good - before).max() < 1e-6:
            break
    return good


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression on probable labels, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - good) + 0.05 * weights
        curve = (features.T * (chance * (1 - chance))) @ features + 0.05 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; ``score`` gives the probability that a text is good, 0 if it is blank."""

    weights: np.ndarray

    def score_text(self, text: str | None) -> float:
        found = describe(text)
        if found is None:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(found[0] @ self.weights, -30, 30))))

    def score(self, text: Column) -> Column:
        score_text = self.score_text

        @F.pandas_udf("double")
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series([score_text(text) for text in texts], dtype=float)

        return run(text)


def fit_quality(spark: SparkSession, docs: DataFrame) -> QualityModel:
    """Learn from all of ``docs`` what good text looks like.

    Every document's votes count. The scorer trains on documents chosen by a hash of their
    features, about ``TRAIN_ROWS`` of them. Blank texts cast no votes; without any other text the
    model scores everything 0.5.
    """
    checkpoint_dir(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for x in map(describe, batch["text"]) if x]
            if not found:
                continue
            yield pd.DataFrame(
                {
                    "votes": ["".join(map(str, vote(shares))) for _, shares in found],
                    "features": [features.astype(np.float32).tobytes() for features, _ in found],
                }
            )

    seen = docs.select("text").mapInPandas(run, "votes string, features binary").checkpoint()
    table = seen.groupBy("votes").count().toPandas()
    if table.empty:
        return QualityModel(np.zeros(FEATURES))
    patterns = np.array([list(map(int, votes)) for votes in table["votes"]])
    counts = table["count"].to_numpy(float)
    good = dict(zip(table["votes"], estimate_labellers(patterns, counts)))
    every = max(1, int(counts.sum()) // TRAIN_ROWS)
    sample = seen.where(F.pmod(F.xxhash64("features"), F.lit(every)) == 0)
    # Copies of one document weigh as much as one, so a large group can't fill the sample.
    train = sample.distinct().orderBy(F.xxhash64("features")).limit(2 * TRAIN_ROWS).toPandas()
    features = np.stack([np.frombuffer(x, np.float32) for x in train["features"]]).astype(float)
    return QualityModel(fit_scorer(features, train["votes"].map(good).to_numpy(float)))


def keep_good(spark: SparkSession, docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more; blank texts go."""
    model = fit_quality(spark, docs)
    return docs.where(model.score(F.col("text")) >= least)


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """Score every document: doc_id, score (chance of good text) and keep (score of at least half)."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", fit_quality(spark, docs).score(F.col("text")).alias("score"))
    return scored.withColumn("keep", F.col("score") >= least)
