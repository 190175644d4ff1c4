"""Removal of passages that an earlier document already holds.

A passage is a window of `length` consecutive words. Hashing every window would move several rows per word
of the corpus, so only short anchor windows at difference-cover positions are hashed: for any two positions
there is a shift below the period that brings both onto cover positions, so two equal windows always hold an
equal anchor at the same place. Each anchor then extends as far as the windows around it reach:

* anchors whose whole surroundings are equal share all windows; all but the smallest document lose them;
* where surroundings differ, the windows of one document of each kind are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.words import BASES, SPACED, Spans, Words, mixed, words_of

#: Period -> positions such that every difference modulo the period occurs between two of them.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def _period(length: int) -> int:
    """The largest period that leaves anchors of at least a third of the window; 1 if windows are short."""
    return max((p for p in COVERS if length - p + 1 >= max(2, length // 3)), default=1)


def _settled(first: np.ndarray, second: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Rows whose two keys also stand in a row with a smaller document."""
    order = np.lexsort((doc, second, first))
    a, b, d = first[order], second[order], doc[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    least = d[np.flatnonzero(new)][np.cumsum(new) - 1] if len(d) else d
    out = np.empty(len(order), bool)
    out[order] = d > least
    return out


def _keyed(words: Words, ids: np.ndarray, at: np.ndarray, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    """One row per window, keyed by two hashes. Repeats inside the block are settled here, so that a passage in a
    large part of the corpus sends a row per block, not per document; settled rows are spread by their place.

    `second` alone tells what is equal, so it has all 64 bits. `first` only brings rows together: where two windows
    share its 40 bits by chance, the windows around them are compared and found to differ."""
    owner = words.owners()[at]
    doc, place = ids[words.row + owner], at - words.first[owner]
    settled = _settled(first, second, doc)
    spread = mixed(doc.astype(np.uint64) * np.uint64(BASES[1]) + place.astype(np.uint64))
    return pa.record_batch(
        [(np.where(settled, spread, first) >> np.uint64(24)).view(np.int64), np.where(settled, np.uint64(0), second).view(np.int64), doc, place.astype(np.int32), settled],
        ["first", "second", "doc_id", "place", "settled"],
    )


KEYED = "first long, second long, doc_id long, place int, settled boolean"


def _anchors(length: int, period: int):
    """Anchors at cover positions: their own hash, and that of all words that any window around them reaches."""
    cover, size = np.isin(np.arange(period), COVERS.get(period, (0,))), length - period + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column(1), SPACED):
                owner = words.owners()
                start, end = words.first[:-1][owner], words.first[1:][owner]
                at = np.arange(len(owner))
                keep = cover[(at - start) % period] & (at + size <= end) & (end - start >= length)
                at, start, end = at[keep], start[keep], end[keep]
                low, high = np.maximum(start, at - period + 1), np.minimum(end, at + size + period - 1)
                reach = Spans(words.hashes, BASES[1])(low, high)
                reach = mixed(reach + (at - low).astype(np.uint64) * np.uint64(BASES[0]) + (high - at).astype(np.uint64))
                yield _keyed(words, ids, at, Spans(words.hashes)(at, at + size), reach)

    return run


def _starts(places: np.ndarray, n_words: int, length: int, period: int) -> np.ndarray:
    """Starts of the windows that hold an anchor at one of the places."""
    starts = (places[:, None] - np.arange(period)).ravel()
    return np.unique(starts[(starts >= 0) & (starts <= n_words - length)])


def _windows(length: int, period: int):
    """Both hashes of each window around the anchors that a document has to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for words in words_of(batch.column(1), SPACED):
                at = [
                    words.first[k] + _starts(places[words.row + k].values.to_numpy(), words.first[k + 1] - words.first[k], length, period)
                    for k in range(len(words.first) - 1)
                ]
                at = np.concatenate(at)
                yield _keyed(words, ids, at, Spans(words.hashes)(at, at + length), Spans(words.hashes, BASES[1])(at, at + length))

    return run


def _cut(length: int, period: int):
    """Drop the covered words of each text and join the rest by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests, kept = [], [], [], []
            for text, places, starts in zip(*(batch.column(k) for k in (1, 2, 3)), strict=True):
                words = (text.as_py() or "").encode().split()
                if places.is_valid or starts.is_valid:
                    drop = np.zeros(len(words) + 1, np.int64)
                    at = [_starts(places.values.to_numpy(), len(words), length, period)] if places.is_valid else []
                    at = np.concatenate([*at, *([np.unique(starts.values.to_numpy())] if starts.is_valid else [])])
                    np.add.at(drop, at, 1)
                    np.add.at(drop, at + length, -1)
                    left = list(compress(words, np.cumsum(drop[:-1]) == 0))
                else:
                    left = words
                out = b" ".join(left)
                counts.append(len(words))
                removed.append(len(words) - len(left))
                digests.append(hashlib.sha256(out).hexdigest())
                kept.append(out)
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "text"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word inside a `length`-word window that also starts in a document with a smaller doc_id.

    docs: doc_id, text; other columns are ignored. Returns doc_id, n_words, n_removed, kept_sha256 and the kept
    text, its words joined by one space, one row per input row. Words are split at ASCII white space and compared
    unchanged; windows are judged on the input. A null or empty text has no words. A row without doc_id stays whole
    and removes nothing elsewhere. Equal rows are one document and come back as often as they came. Rows that
    share an id but not the text count as one document too: a place removed in one is removed in all.
    """
    period = _period(length)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1) - F.xxhash64("text").bitwiseAND(F.lit((1 << 40) - 1))).alias("key"), "text", F.col("doc_id").isNull().alias("loose"))
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")

    anchors = known.mapInArrow(_anchors(length, period), KEYED).repartition("first")
    same, shared = Window.partitionBy("first", "second"), Window.partitionBy("first")
    anchors = (
        anchors.withColumn("least", F.min("doc_id").over(same))
        .withColumn("smallest", F.min("doc_id").over(shared))
        .withColumn("largest", F.max("doc_id").over(shared))
        .withColumn("kinds", F.min("second").over(shared) != F.max("second").over(shared))
    )
    whole = F.col("settled") | (F.col("doc_id") > F.col("least"))
    marks = (
        anchors.select("doc_id", "place", whole.alias("whole"), (~whole & F.col("kinds") & (F.col("smallest") < F.col("largest"))).alias("open"))
        .where("whole or open")
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.collect_list(F.when(F.col("whole"), F.col("place")).otherwise(-1 - F.col("place"))).alias("marks"))
    )  # Both joins below read the same columns, so that Spark moves anchors and texts once.
    compared = (
        texts.join(marks, "key")
        .select("key", "text", F.filter("marks", lambda mark: (mark < 0) & ~F.col("loose")).alias("open"))
        .where(F.size("open") > 0)
        .select("key", "text", F.transform("open", lambda mark: -1 - mark))
        .mapInArrow(_windows(length, period), KEYED)
    )
    compared = compared.repartition("first").withColumn("least", F.min("doc_id").over(same))
    starts = compared.where(F.col("settled") | (F.col("doc_id") > F.col("least"))).groupBy(F.col("doc_id").alias("key")).agg(F.collect_list("place").alias("starts"))
    return (
        texts.join(marks, "key", "left")
        .join(starts, "key", "left")
        .select(F.when(~F.col("loose"), F.col("key")).alias("doc_id"), "text", F.when(~F.col("loose"), F.filter("marks", lambda mark: mark >= 0)).alias("places"), F.when(~F.col("loose"), F.col("starts")).alias("starts"))
        .mapInArrow(_cut(length, period), "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
    )
