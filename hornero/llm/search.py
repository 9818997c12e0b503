"""Ranked word search: the best documents for every item of a query set, found exactly.

A document's score for an item adds, over the item's terms, the term's weight times a value that grows
with the term's frequency in the document. Both sides are put into hierarchies whose nodes hold the
largest weight or value of every term below them. The product of two nodes bounds all scores between
their members, so a pair of nodes is left out when its bound doesn't reach the weakest of the scores
that the items below already have in their lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hornero.llm.tables import read_table
from hornero.session import checkpoint_dir

#: Letters and digits, and all bytes beyond ASCII, belong to terms; A-Z are lowered.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
#: Items and their terms searched in one pass over the documents; larger query sets take several.
ITEMS, ITEM_TERMS = 1024, 50_000
#: Values (documents times terms) and documents put into one hierarchy at most.
VALUES, BATCH = 1 << 22, 512
#: Members of a node: documents and items of a leaf, and leaves of a parent.
DOC_LEAF, ITEM_LEAF, FANOUT = 8, 4, 8
#: Integers up to this are exact in a double.
_EXACT = 1 << 53
_LAST_ID = np.iinfo(np.int64).max


def split_terms(text: str | None) -> list[bytes]:
    """Terms of a whole text as UTF-8; null has none."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


@dataclass
class Tree:
    """Leaves of ``members`` (rows of a matrix) under parents, with the largest value of each column."""

    members: np.ndarray
    leaf: int
    leaves: np.ndarray
    parents: np.ndarray


def grow_tree(rows: np.ndarray, leaf: int, axes: np.ndarray) -> Tree:
    """Put rows that look alike along ``axes`` next to each other and pool them."""
    members = np.arange(len(rows))
    groups = [members]
    for axis in axes:
        along = rows @ axis
        groups = [
            half
            for group in groups
            for half in np.array_split(group[np.argsort(along[group], kind="stable")], 2 if len(group) > leaf else 1)
        ]
    members = np.concatenate(groups)
    leaves = np.maximum.reduceat(rows[members], np.arange(0, len(rows), leaf))
    return Tree(members, leaf, leaves, np.maximum.reduceat(leaves, np.arange(0, len(leaves), FANOUT)))


class Searcher:
    """Items with their terms' weights; keeps each item's best documents while batches come in."""

    def __init__(self, weights: np.ndarray, most: int):
        self.weights, self.most = weights, most
        axes = np.linalg.svd(weights - weights.mean(axis=0), full_matrices=False)[2][:8] if weights.size else weights
        self.axes = axes
        self.tree = grow_tree(weights, ITEM_LEAF, axes)
        self.scores = np.zeros((len(weights), most), weights.dtype)
        self.ids = np.full((len(weights), most), _LAST_ID)
        self.compared = 0

    def add(self, values: np.ndarray, ids: np.ndarray) -> None:
        """Score a batch of documents (rows of term values) where a bound allows a place in a list."""
        docs = grow_tree(values, DOC_LEAF, self.axes)
        items = self.tree
        weakest = self.scores[items.members, -1]
        least_leaf = np.minimum.reduceat(weakest, np.arange(0, len(weakest), items.leaf))
        least_parent = np.minimum.reduceat(least_leaf, np.arange(0, len(least_leaf), FANOUT))
        bounds = items.parents @ docs.parents.T
        # Documents with an equal score may still win by their id.
        open_parents = (bounds >= least_parent[:, None]) & (bounds > 0)
        for parent in np.flatnonzero(open_parents.any(axis=1)):
            doc_leaves = np.flatnonzero(np.repeat(open_parents[parent], FANOUT)[: len(docs.leaves)])
            leaves = slice(parent * FANOUT, (parent + 1) * FANOUT)
            bounds = items.leaves[leaves] @ docs.leaves[doc_leaves].T
            open_leaves = (bounds >= least_leaf[leaves, None]) & (bounds > 0)
            for number in np.flatnonzero(open_leaves.any(axis=1)):
                start = (parent * FANOUT + number) * items.leaf
                rows = items.members[start : start + items.leaf]
                chosen = doc_leaves[open_leaves[number]][:, None] * docs.leaf + np.arange(docs.leaf)
                picked = docs.members[chosen[chosen < len(docs.members)]]
                self._keep(rows, self.weights[rows] @ values[picked].T, ids[picked])

    def _keep(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.compared += scores.size
        for row, found in zip(rows, scores):
            good = (found >= self.scores[row, -1]) & (found > 0)
            if good.any():
                scores_now = np.concatenate([self.scores[row], found[good]])
                ids_now = np.concatenate([self.ids[row], ids[good]])
                best = np.lexsort((ids_now, -scores_now))[: self.most]
                self.scores[row], self.ids[row] = scores_now[best], ids_now[best]


def _reader(places: dict[bytes, int]) -> Callable[[str | None], tuple[int, np.ndarray]]:
    """A function that gives a text's number of terms and the places of those it has in ``places``."""

    def read(text: str | None) -> tuple[int, np.ndarray]:
        terms = split_terms(text)
        found = np.fromiter(map(places.get, terms, repeat(-1)), np.int64, len(terms))
        return len(terms), found[found >= 0]

    return read


def _count_terms(docs: DataFrame, places: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents holding each term of ``places``."""
    read, size = _reader(places), len(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, total, holding = 0, 0, np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column(0):
                length, found = read(text.as_py())
                filled, total = filled + (length > 0), total + length
                holding[np.unique(found)] += 1
        counts = np.concatenate([[filled, total], holding])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, size)), pa.array(counts)], ["place", "n"])

    counted = docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    table = counted.toPandas().set_index("place")["n"].reindex(range(-2, size), fill_value=0).to_numpy(np.int64)
    return int(table[0]), int(table[1]), table[2:]


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], most: int) -> DataFrame:
    """The best documents that each task found for each item: item_id, doc_id, score."""
    places = {term: place for place, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    n_docs, n_terms, holding = _count_terms(docs, places)
    worth = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    weights = np.zeros((len(items), len(places)), np.int64)
    for row, (_, terms) in enumerate(items):
        columns = [places[term] for term in terms]
        weights[row, columns] = worth[columns]
    # Sums of whole numbers are exact in doubles, which are much faster, unless an item is huge.
    kind = np.float64 if weights.sum(axis=1).max(initial=0) * 1_000_000 < _EXACT else np.int64
    weights = weights.astype(kind)
    read, item_ids, size = _reader(places), [item_id for item_id, _ in items], len(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, step = Searcher(weights, most), min(BATCH, VALUES // size + 1)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                values = np.zeros((batch.num_rows, size), kind)
                for row, text in enumerate(batch.column("text")):
                    length, found = read(text.as_py())
                    if len(found):
                        held, often = np.unique(found, return_counts=True)
                        norm = 10 + 90 * length * n_docs // n_terms
                        values[row, held] = 1_000_000_000 * often // (1000 * often + 8 * norm)
                searcher.add(values, batch.column("doc_id").fill_null(_LAST_ID).to_numpy(zero_copy_only=False))
        rows, ranks = np.nonzero(searcher.scores)
        ids = searcher.ids[rows, ranks]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([item_ids[row] for row in rows], pa.int64()),
                pa.array(ids, pa.int64(), mask=ids == _LAST_ID),
                pa.array(searcher.scores[rows, ranks].astype(np.int64)),
            ],
            ["item_id", "doc_id", "score"],
        )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item_id long, doc_id long, score long")


def search_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``items`` has item_id and text, ``docs`` doc_id and text. Terms are runs of letters, digits and
    characters beyond ASCII. Rows of ``items`` with the same item_id form one item; items without an
    item_id or a known term have no rows. Every row of ``docs`` is a document of its own, also if it
    repeats another; equal scores go by doc_id, nulls last. Extra columns are not read.
    """
    checkpoint_dir(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(terms=[sorted(set(split_terms(text))) for text in batch["text"]])[["item_id", "terms"]]

    rows = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    terms = rows.mapInPandas(run, "item_id long, terms array<binary>")
    merged = terms.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    block: list[tuple[int, list[bytes]]] = []
    n_terms = 0
    for item in merged.where(F.size("terms") > 0).orderBy("item_id").toLocalIterator():
        block.append((item["item_id"], [bytes(term) for term in item["terms"]]))
        n_terms += len(item["terms"])
        if len(block) == ITEMS or n_terms >= ITEM_TERMS:
            found = found.union(_search_block(docs, block, most).checkpoint())
            block, n_terms = [], 0
    if block:
        found = found.union(_search_block(docs, block, most))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return search_documents(spark, docs, items)
