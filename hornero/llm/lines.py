"""Passages repeated across documents, found by chunks of lines.

A hash rolling over the last lines decides where a chunk ends, so equal passages are cut alike. Chunks
whose digests repeat are compared with their first occurrence byte for byte, and each match is extended
line by line to the whole passage. A passage may be too short to hold a whole chunk, or parts of it may
occur earlier than the rest. Therefore the shortest run of lines that reaches the length of a passage is
looked up as well, from each line downwards and upwards. The first of equal passages stays, later ones
are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from hornero.llm.bitmap import fill_bitmap, in_bitmap
from hornero.llm.tables import read_table
from hornero.session import checkpoint_dir

#: Lines that the rolling hash covers, and one in how many of its values ends a chunk.
WINDOW, CUT = 2, 3
#: Words from which a line or a run of lines counts as a passage.
LONG_LINE = 50
#: Lines after which a chunk ends in any case; keeps chunks of repetitive text small.
MOST_LINES = 64


def cut_lines(lines: list[str]) -> list[tuple[int, int]]:
    """Chunks of ``lines`` as (first, one past last); together they cover all lines."""
    chunks, start, recent = [], 0, []
    for place, line in enumerate(lines):
        if len(line) >= LONG_LINE and len(line.split()) >= LONG_LINE:
            if start < place:
                chunks.append((start, place))
            chunks.append((place, place + 1))
            start, recent = place + 1, []
            continue
        recent = [*recent[1 - WINDOW :], xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"))]
        rolled = sum(value * 31**age for age, value in enumerate(reversed(recent)))
        if len(recent) == WINDOW and (rolled >> 7) % CUT == 0 or place + 1 - start == MOST_LINES:
            chunks.append((start, place + 1))
            start = place + 1
    if start < len(lines):
        chunks.append((start, len(lines)))
    return chunks


def passage_runs(lines: list[str]) -> set[tuple[int, int]]:
    """The shortest runs of ``lines`` with enough words for a passage, from each line and up to each line."""
    words = [len(line.split()) for line in lines]
    runs, end, held = set(), 0, 0
    for first, count in enumerate(words):
        while held < LONG_LINE and end < len(lines):
            held += words[end]
            end += 1
        if held < LONG_LINE:
            break
        if count:
            runs.add((first, end))
        held -= count
    first, held = 0, 0
    for place, count in enumerate(words):
        held += count
        while held - words[first] >= LONG_LINE:
            held -= words[first]
            first += 1
        if count and held >= LONG_LINE:
            runs.add((first, place + 1))
    return runs


def _passages(text: str | None) -> Iterator[tuple[int, int, int, int, bytes]]:
    """First line and one past the last of each run that can be a passage, the same for the lines to
    which a match can be extended, and the run's digest.

    A chunk can be extended over the next chunk on each side: if that repeats as a whole, it matches by itself.
    """
    lines = text.split("\n") if text else []
    runs = {(*run, *run) for run in passage_runs(lines)}
    # Single short lines and blank ones are no passages, but can be part of one.
    chunks = [
        (first, end)
        for first, end in cut_lines(lines)
        if (first, end, first, end) in runs or end - first > 1 and any(map(str.strip, lines[first:end]))
    ]
    lows, highs = [0, *[first for first, _ in chunks]], [*[end for _, end in chunks[1:]], len(lines)]
    runs.difference_update((*chunk, *chunk) for chunk in chunks)
    runs.update((*chunk, low, high) for chunk, low, high in zip(chunks, lows, highs))
    if runs:
        digests = [blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).digest() for line in lines]
        for run in runs:
            yield *run, blake2b(b"".join(digests[run[0] : run[1]]), digest_size=16).digest()


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc, matches) of each text with lines that seem to repeat earlier ones; doc holds doc_id and text_key.

    Earlier means a smaller doc_id, or a place further up in the same document. A match has the first
    line and one past the last of each of its runs in turn, how many lines further down they are than in the
    earlier text, and that text's lines from ``low`` on, to compare with; null if it is the same text. All
    runs' hashes are counted first; only those that occur more than once are moved with their places.
    """
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _hashes([run[-1] for text in batch["text"] for run in _passages(text)])
            yield pd.DataFrame({"hash": found.view(np.int64) if len(found) else np.empty(0, np.int64)})

    counted = texts.select("text").mapInPandas(hashes, "hash long").groupBy("hash").count()
    often = fill_bitmap(counted.where("count > 1"))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row, *run) for row, text in enumerate(batch["text"]) for run in _passages(text)]
            if found:
                rows, first, end, low, high, digests = zip(*found)
                table = batch[["doc_id", "text_key"]].iloc[list(rows)].reset_index(drop=True)
                table = table.assign(first=first, end=end, low=low, high=high, digest=digests)
                yield table[in_bitmap(often, _hashes(digests))]

    kind = docs.schema["doc_id"].dataType.simpleString()
    suspects = texts.mapInPandas(places, f"doc_id {kind}, text_key long, first int, end int, low int, high int, digest binary")
    doc = F.struct("doc_id", "text_key").alias("doc")
    suspects = suspects.select("digest", F.struct(doc, "first", "end", "low", "high").alias("place")).checkpoint()
    earliest = suspects.groupBy("digest").agg(F.min("place").alias("model"), F.count("*").alias("n")).where("n > 1")
    same = F.col("place.doc") == F.col("model.doc")
    # A run that overlaps its model, as in a line repeated many times, would take lines from it.
    overlaps = same & (F.col("place.first") < F.col("model.end"))
    # All runs of a passage are equally far from their models, so its text is fetched once.
    matches = (
        suspects.join(earliest, "digest")
        .where(~overlaps)
        .groupBy("place.doc", F.col("model.doc").alias("model"), (F.col("place.first") - F.col("model.first")).alias("shift"))
        .agg(
            F.flatten(F.collect_set(F.array("place.first", "place.end"))).alias("runs"),
            F.min("model.low").alias("low"),
            F.max("model.high").alias("high"),
        )
        .checkpoint()
    )
    wanted = fill_bitmap(matches.where("doc != model").select(F.col("model.text_key").alias("hash")).distinct())

    @F.pandas_udf("boolean")
    def is_model(keys: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(wanted, keys.to_numpy(np.int64).view(np.uint64)))

    models = texts.where(is_model("text_key")).select(doc.alias("model"), "text").dropDuplicates(["model"])
    lines = F.array_join(F.slice(F.split("text", "\n", -1), F.col("low") + 1, F.col("high") - F.col("low")), "\n")
    apart = matches.where("doc != model").join(models, "model").withColumn("lines", lines)
    within = matches.where("doc = model").withColumn("lines", F.lit(None).cast("string"))
    parts = ["doc", F.struct("runs", "shift", "low", "lines").alias("match")]
    return apart.select(parts).unionByName(within.select(parts)).groupBy("doc").agg(F.collect_list("match").alias("matches"))


def _extend(lines: list[str], model: list[str], shift: int, first: int, end: int, most: int) -> tuple[int, int]:
    """The whole passage around equal lines, up to ``most`` lines; it starts and ends with words or as given."""
    low, high = first, end
    while low > max(0, shift) and high - low < most and lines[low - 1] == model[low - 1 - shift]:
        low -= 1
    while high < min(len(lines), len(model) + shift) and high - low < most and lines[high] == model[high - shift]:
        high += 1
    while low < first and not lines[low].strip():
        low += 1
    while high > end and not lines[high - 1].strip():
        high -= 1
    return low, high


def _without(text: str | None, matches: Iterable[dict] | None) -> str | None:
    if text is None or matches is None:
        return text
    lines = text.split("\n")
    gone, last = np.zeros(len(lines), bool), 0
    for match in matches:
        within = match["lines"] is None
        model = lines if within else match["lines"].split("\n")
        # Within one text, a passage ends before its repetition starts.
        shift, most = (match["shift"], match["shift"]) if within else (match["shift"] + match["low"], len(lines))
        for first, end in np.reshape(match["runs"], (-1, 2)).tolist():
            if lines[first:end] == model[first - shift : end - shift]:
                first, end = _extend(lines, model, shift, first, end, most)
                gone[first:end] = True
    for place in np.flatnonzero(gone):
        # Empty lines between removed ones go with them.
        if last and not any(map(str.strip, lines[last:place])):
            gone[last:place] = True
        last = place + 1
    kept = [line for line, cut in zip(lines, gone) if not cut]
    return "\n".join(kept) if any(map(str.strip, kept)) else ""


def drop_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and columns stay.

    Passages are runs of lines with at least 50 words together, and chunks of several lines with the
    equal lines around them. The first occurrence stays. Null texts stay null; a text made of repeated
    passages only becomes empty. Rows that repeat a doc_id and its text count as one document.
    """
    checkpoint_dir(spark)
    cuts = repeated_passages(docs).select("doc.*", "matches").toDF("_id", "_key", "_matches")

    @F.pandas_udf("string")
    def without(texts: pd.Series, matches: pd.Series) -> pd.Series:
        return pd.Series([_without(text, found) for text, found in zip(texts, matches)], dtype=object)

    same = docs["doc_id"].eqNullSafe(cuts["_id"]) & (F.xxhash64(docs["text"]) == cuts["_key"])
    text = F.when(cuts["_matches"].isNull(), docs["text"]).otherwise(without(docs["text"], cuts["_matches"]))
    columns = [text.alias(name) if name == "text" else docs[name] for name in docs.columns]
    return docs.join(cuts, same, "left").select(columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that earlier documents hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(spark, docs)
