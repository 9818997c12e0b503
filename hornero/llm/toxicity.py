"""Toxic text, judged by the clauses it is made of rather than by single words.

Words are put into classes: insults, violent words, the people addressed, negations and words that report
what others said. Small transducers then read a text's classes in turn, each aware of one thing, and
rewrite what they see: an insult becomes a directed, a denied or a reported one. Composed, they are a
single finite-state machine. What it writes is counted and weighed. Labelled texts teach which word
starts are insults and what each kind of clause weighs.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hornero.llm.tables import read_table
from hornero.session import scratch_path

#: Labelled texts to learn from, at most about this many; a hash chooses them.
LABELLED = 50_000
#: Insults and violent words known from the start, as the first letters of words.
INSULTS = "idiot moron imbecil stupid pathetic worthless disgusting scumbag loser bastard dumbass arschloch connard pendejo"
VIOLENCE = "kill murder strangle stab shoot slaughter umbringen égorger matarte"
#: Words that others are addressed or meant by, that deny, and that report.
TARGETS = "you your you're u he she they them du dich ihr euch tu te toi vous tú usted ustedes ellos"
NEGATIONS = "not no never isn't aren't don't won't without nicht kein keine nie pas jamais sans nunca ni sin"
REPORTS = "said says wrote called quoted claimed reported sagte schrieb dit disait écrit dijo escribió"

#: Classes of words: other, end of a clause, negation, report, target, insult, violence.
OTHER, END, NOT, SAID, WHO, INSULT, HURT = "o.nswIV"
#: Clauses that the machine finds, with their weights before anything is learned.
CLAUSES = {"I": 2.5, "D": 3.5, "N": 0.5, "R": 0.5, "T": 4.0, "V": 0.3}
BIAS = -4.0
#: Clauses of one kind beyond this number add nothing.
MOST = 3
#: Insults that explain why a text is toxic.
ENOUGH = 2
#: Letters by which a learned insult is known: from the first to the last of these numbers.
SHORT, LONG = 3, 12
_TOKENS = re.compile(r"[^\W_]+(?:'[^\W_]+)*|[.!?;:]")


@dataclass(frozen=True)
class Transducer:
    """Reads and writes one letter at a time: ``step(state, letter)`` gives the next state and letter."""

    step: Callable[[int, str], tuple[int, str]]

    def then(self, other: Transducer) -> Transducer:
        """A machine that passes what this one writes on to ``other``; its states are pairs."""

        def step(state: int, letter: str) -> tuple[int, str]:
            mine, theirs = divmod(state, 64)
            mine, letter = self.step(mine, letter)
            theirs, letter = other.step(theirs, letter)
            return mine * 64 + theirs, letter

        return Transducer(step)


def within(words: int, opener: str, changes: dict[str, str]) -> Transducer:
    """Rewrite letters found at most ``words`` words after ``opener`` in the same clause."""

    def step(state: int, letter: str) -> tuple[int, str]:
        if letter == END:
            return 0, letter
        changed = changes.get(letter, letter) if state else letter
        return (words if letter == opener else max(0, state - 1)), changed

    return Transducer(step)


#: "not an idiot" and "he said: idiot" first, so that neither counts as directed at someone; then
#: "you idiot", and violence with someone after it.
GRAMMAR = (
    within(3, NOT, {INSULT: "N", HURT: "N"})
    .then(within(12, SAID, {INSULT: "R", HURT: "R"}))
    .then(within(4, WHO, {INSULT: "D"}))
    .then(within(4, HURT, {WHO: "T"}))
)


def _starts(word: str) -> list[str]:
    return [word[:length] for length in range(SHORT, min(len(word), LONG) + 1)]


class Classes(dict):
    """The class of every word met so far; forgotten when there are many."""

    def __init__(self, insults: frozenset[str]):
        super().__init__()
        self.insults = insults
        self.violence = frozenset(VIOLENCE.split())
        self.exact = dict.fromkeys(".!?;:", END)
        for words, kind in ((TARGETS, WHO), (NEGATIONS, NOT), (REPORTS, SAID)):
            self.exact |= dict.fromkeys(words.split(), kind)

    def __missing__(self, word: str) -> str:
        if len(self) > 50_000:
            self.clear()
        starts = _starts(word)
        kind = self.exact.get(word) or (
            INSULT if any(start in self.insults for start in starts)
            else HURT if any(start in self.violence for start in starts)
            else OTHER
        )
        self[word] = kind
        return kind


class ClauseReader:
    """Counts the clauses of whole texts, with a table of the grammar that grows as it is used."""

    def __init__(self, insults: frozenset[str]):
        self.classes = Classes(insults)
        self.table: dict[tuple[int, str], tuple[int, str]] = {}

    def read(self, text: str | None) -> tuple[int, ...]:
        letters = "".join(map(self.classes.__getitem__, _TOKENS.findall((text or "").lower())))
        if INSULT not in letters and HURT not in letters:
            return (0,) * len(CLAUSES)
        state, written, table = 0, [], self.table
        for letter in letters:
            move = table.get((state, letter))
            if move is None:
                move = table[state, letter] = GRAMMAR.step(state, letter)
            state = move[0]
            written.append(move[1])
        found = Counter(written)
        return tuple(min(MOST, found[clause]) for clause in CLAUSES)


def _count_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other texts have words with each start, a row for each partition and start."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def rows() -> pd.DataFrame:
        starts = sorted(counts[0].keys() | counts[1].keys())
        clean, toxic = ([count[start] for start in starts] for count in counts)
        return pd.DataFrame({"start": pd.Series(starts, dtype=object), "clean": clean, "toxic": toxic})

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(_TOKENS.findall((text or "").lower()))
            counts[bool(toxic)].update({start for word in words for start in _starts(word)})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield rows()
                counts[0].clear(), counts[1].clear()
    yield rows()


def pick_starts(toxic: dict[str, int]) -> set[str]:
    """Of word starts within each other, the shortest that can't grow without losing texts."""

    def grown(start: str) -> bool:
        return any(longer.startswith(start) for longer in by_length.get((start, len(start) + 1), ()))

    by_length: dict[tuple[str, int], list[str]] = {}
    for start, count in toxic.items():
        if count >= 0.95 * toxic.get(start[:-1], float("inf")):
            by_length.setdefault((start[:-1], len(start)), []).append(start)
    whole = {start for start in toxic if not grown(start)}
    return {start for start in whole if not any(start[:length] in whole for length in range(SHORT, len(start)))}


def cover_texts(found: list[tuple[frozenset[str], int, int]], least: int) -> set[str]:
    """Starts that explain toxic texts, the one that explains most first; two insults explain a text.

    ``found`` has the starts in a text, the insults already known in it, and how many texts are like that.
    Words that only go along with insults, as in texts that share a passage, are left with nothing to explain.
    """
    chosen: set[str] = set()
    while True:
        found = [(starts, known, texts) for starts, known, texts in found if starts and known < ENOUGH]
        gains: Counter = Counter()
        for starts, _, texts in found:
            for start in starts:
                gains[start] += texts
        if not gains:
            return chosen
        start, gain = min(gains.items(), key=lambda item: (-item[1], item[0]))
        if gain < least:
            return chosen
        chosen.add(start)
        found = [(starts - {start}, known + (start in starts), texts) for starts, known, texts in found]


def learn_insults(labelled: DataFrame) -> frozenset[str]:
    """Starts of words that mark toxic texts and hardly occur elsewhere, besides those known.

    Of texts that are copies of each other one counts.
    """
    known = frozenset(INSULTS.split())
    single = labelled.dropDuplicates(["family", "toxic"]).select("text", "toxic")
    least = max(5, single.where("toxic = 1").count() // 500)
    pure = (
        single.mapInPandas(_count_starts, "start string, clean long, toxic long")
        .groupBy("start").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= least) & (F.col("toxic") >= 20 * F.col("clean")))
    )
    starts = frozenset(pick_starts({row.start: row.toxic for row in pure.select("start", "toxic").toLocalIterator()}))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            met = [
                {start for word in set(_TOKENS.findall((text or "").lower())) for start in _starts(word)}
                for text in batch["text"]
            ]
            yield pd.DataFrame({"starts": [sorted(m & starts) for m in met], "known": [len(m & known) for m in met]})

    sets = single.where("toxic = 1").mapInPandas(run, "starts array<string>, known int").groupBy("starts", "known").count()
    found = [(frozenset(row["starts"]), row["known"], row["count"]) for row in sets.toLocalIterator()]
    return known | cover_texts(found, least)


def _family(text: str | None) -> int:
    """The least hash of three words in a row, which copies of a text mostly share."""
    words = _TOKENS.findall((text or "").lower())
    return min(map(hash_triple, words, words[1:], words[2:]), default=len(words))


def hash_triple(*words: str) -> int:
    return xxhash.xxh64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")) >> 1


def fit_weights(counts: np.ndarray, toxic: np.ndarray, texts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression on clause counts; what the texts don't show stays as it was."""
    before = np.array([BIAS, *CLAUSES.values()])
    weights, columns = before.copy(), np.column_stack([np.ones(len(counts)), counts])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        slope = columns.T @ (texts * (chance - toxic)) + 0.5 * (weights - before)
        curve = (columns.T * (texts * chance * (1 - chance))) @ columns + 0.5 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Known insults and the weights of clauses; ``score`` gives the chance that a text is toxic."""

    insults: frozenset[str]
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        insults, weights = self.insults, self.weights

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            reader = ClauseReader(insults)
            for texts in batches:
                total = [weights[0] + np.dot(weights[1:], reader.read(text)) for text in texts]
                yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))), dtype=float)

        return run(text)


def fit_toxicity(spark: SparkSession, labelled: DataFrame) -> ToxicityModel:
    """Learn from ``labelled`` (text, toxic: 0 or 1) what toxic text looks like.

    Null labels don't count; null and blank texts have no clauses. Without labels the built-in insults
    and weights hold. Pass a table of bounded size: it is written once and read three times.
    """
    path = scratch_path(spark, f"labelled-{uuid.uuid4().hex}")

    def add_family(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(family=[_family(text) for text in batch["text"]])

    known = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int"))
    known.mapInPandas(add_family, "text string, toxic int, family long").write.parquet(path)
    labelled = spark.read.parquet(path)
    insults = learn_insults(labelled)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ClauseReader(insults)
        for batch in batches:
            yield pd.DataFrame({"clauses": [list(reader.read(text)) for text in batch["text"]], "toxic": batch["toxic"]})

    table = labelled.mapInPandas(run, "clauses array<int>, toxic int").groupBy("clauses", "toxic").count().toPandas()
    counts = np.array(table["clauses"].tolist(), float).reshape(len(table), len(CLAUSES))
    return ToxicityModel(insults, fit_weights(counts, table["toxic"].to_numpy(float), table["count"].to_numpy(float)))


def label_documents(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """(text, toxic) of about ``most`` labelled documents, chosen by a hash of doc_id.

    A document labelled more than once counts as toxic if any label says so.
    """
    single = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    every = single.count() // most + 1
    chosen = single.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    # The number of rows chosen has a bound, so every task can hold them.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str, least: float = 0.7) -> DataFrame:
    """Score every document, learning from two thirds of the labels.

    ``held_out`` marks the third of the ids that nothing was learned from. ``predicted`` is 1 for scores of
    ``least`` or more. Rows with a null doc_id are scored too; their ``held_out`` is false, as no label has
    their id.
    """
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity(spark, label_documents(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
