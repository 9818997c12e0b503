"""The language of a text by the ranks of its most frequent letter n-grams.

A language's profile lists the n-grams that its texts use most, in order. A text is compared with
each profile by how far its own most frequent n-grams stand from their places there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hornero.llm.tables import read_table

#: N-grams of one to three letters in a profile, of a language or of a text.
PROFILE = 300
#: Bits of a code point; an n-gram is its code points side by side in one number.
_POINT = 21
#: Characters counted at a time, so that memory doesn't grow with a text's length.
BLOCK = 1 << 18
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point if it is a letter, else 0 (a gap between words)."""
    table = np.arange(0x110000, dtype=np.int64)
    table[[not chr(point).isalpha() for point in range(0x110000)]] = 0
    return table


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a lower-cased text and their counts; gaps mark where words begin and end."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(points), BLOCK):
        # Two more letters on the left, so that n-grams across a cut count once.
        block = _letters()[points[max(0, start - 2) : start + BLOCK]]
        fresh = min(start, 2)
        if start == 0:
            block, fresh = np.concatenate([[0], block]), 1
        if start + BLOCK >= len(points):
            block = np.append(block, 0)
        last, middle = block[1:], block[:-1]
        pairs = middle << _POINT | last
        triples = pairs[:-1] << _POINT | last[1:]
        grams = np.concatenate(
            [
                block[fresh:][block[fresh:] > 0],
                pairs[max(0, fresh - 1) :][((middle > 0) | (last > 0))[max(0, fresh - 1) :]],
                triples[max(0, fresh - 2) :][(middle[1:] > 0)[max(0, fresh - 2) :]],
            ]
        )
        found.append(np.unique(grams, return_counts=True))
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, places = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(places, np.concatenate([c for _, c in found])).astype(np.int64)


def rank_ngrams(grams: np.ndarray, counts: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by n-gram."""
    return grams[np.lexsort((grams, -counts))[:most]]


class Profiles:
    """Language profiles, ready to compare texts with."""

    def __init__(self, ranked: dict[str, np.ndarray]):
        self.languages = sorted(ranked)
        self.grams = np.unique(np.concatenate([*ranked.values(), np.empty(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for column, language in enumerate(self.languages):
            places = np.searchsorted(self.grams, ranked[language])
            self.ranks[places, column] = np.arange(len(places))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Nearest language and its score: 1 for equal ranks, 0 if no n-gram is shared."""
        own = rank_ngrams(*count_ngrams(text))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        places = np.searchsorted(self.grams, own)
        places[places == len(self.grams)] = 0
        places = np.where(self.grams[places] == own, places, len(self.grams))
        ranks = self.ranks[places]
        apart = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (PROFILE * len(own)))


def fit_profiles(docs: DataFrame, most: int = PROFILE) -> Profiles:
    """Profiles of all languages in ``docs`` (text, lang), counted over every whole text.

    Rows with a null text or lang teach nothing. Only the finished profiles, ``most`` n-grams for
    each language, reach the driver.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                # Joined by a gap, the texts of a batch count as one.
                grams, counts = count_ngrams("\n".join(texts))
                yield pd.DataFrame({"lang": language, "gram": grams, "n": counts})

    counted = (
        docs.select("text", "lang").dropna()
        .mapInPandas(run, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= most).orderBy("lang", "place").toPandas()
    return Profiles({lang: own["gram"].to_numpy(np.int64) for lang, own in top.groupby("lang")})


def predict_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, by its text alone.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts if no language
    was learned. Equally near languages go by name. Extra columns are not read.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(text) for text in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents, by id, teaches nothing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = fit_profiles(docs.where(~held_out))
    return predict_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
