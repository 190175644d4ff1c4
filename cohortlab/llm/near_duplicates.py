"""Groups of nearly equal documents by order MinHash.

A document is the sequence of its five-word shingles, each labelled with how often it occurred before. For each of
several hash functions the sketch takes the few smallest shingles and keeps them in text order, so two documents
agree on an entry only if they share those shingles in that order. Documents that agree on any entry are
candidates; an alignment within the band that the similarity leaves verifies them.

Exact copies are folded first. Within a bucket every document is compared with a few leaders, members that share
much with the rest, so large groups close at a cost in proportion to their members. Where one bucket still holds
several groups, they are compared again through other leaders, until a turn joins nothing more.

What leaders missed is then found exactly, also where a common template crowds the buckets: near copies differ in few
shingles, so the rarest one that they share comes early in both documents when shingles are sorted from rare to
frequent. All pairs of documents from different groups that meet in such a shingle are candidates, unless what they
don't share shows beforehand: in the places of that shingle, or in a checksum of all shingles, one bit each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.words import BASES, FOLDED, Spans, mixed, words_of
from cohortlab.session import checkpoint_root, release_shuffles


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words (of the whole text if it is shorter), labelled by occurrence."""
    count = max(1, len(words) - size + 1)
    at = np.arange(count)
    hashes = Spans(words)(at, np.minimum(at + size, len(words)))
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]])
    if new.all():
        return hashes
    occurrence = np.empty(count, np.uint64)
    occurrence[order] = np.arange(count) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return mixed(hashes + occurrence * np.uint64(BASES[1]))


def _entries(shingles: np.ndarray, entries: int, taken: int) -> np.ndarray:
    """One hash per entry: its `taken` smallest shingles, in text order."""
    out = np.zeros(entries, np.uint64)
    seeds = mixed(np.arange(1, entries + 1, dtype=np.uint64) * np.uint64(BASES[0]))
    step = max(1, (1 << 20) // len(shingles))
    for low in range(0, entries, step):
        seed = seeds[low : low + step, None]
        order = (shingles ^ seed) * (seed | np.uint64(1))
        order ^= order >> np.uint64(32)
        order *= np.uint64(BASES[1])
        places = np.argpartition(order, taken - 1, axis=1)[:, :taken] if len(shingles) > taken else np.tile(np.arange(len(shingles)), (len(order), 1))
        for column in np.sort(places, axis=1).T:
            out[low : low + step] = mixed(out[low : low + step] * np.uint64(BASES[0]) + shingles[column])
    return mixed(out ^ seeds)


def _sketch(size: int, entries: int, taken: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = []
            for words in words_of(batch.column(2), FOLDED):
                for low, high in zip(words.first[:-1], words.first[1:], strict=True):
                    sketches.append(_entries(_shingles(words.hashes[low:high], size), entries, taken).view(np.int64) if high > low else [])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "content", "sketch"])

    return run


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that two documents share in order, over all their shingles; 0 if that is below `least`.

    Labelled shingles are unique, so the best alignment is the longest increasing run of matched places. Places
    further apart than the band, the most insertions that `least` allows, cannot be part of one.
    """
    total = len(a) + len(b)
    band = total * (1 - least) / (1 + least) + 1e-9
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= band
    places = right[near][np.argsort(left[near])]
    if total - 2 * len(places) > band:
        return 0.0
    if (np.diff(places) > 0).all():
        shared = len(places)
    else:
        tails: list[int] = []
        for place in places.tolist():
            k = bisect_left(tails, place)
            tails[k : k + 1] = [place]
        shared = len(tails)
    similarity = shared / (total - shared)
    return similarity if similarity >= least else 0.0


def _verify(size: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[words.hashes[low:high] for words in words_of(batch.column(k), FOLDED) for low, high in zip(words.first[:-1], words.first[1:], strict=True)] for k in (2, 3)]
            keep = [aligned_similarity(_shingles(a, size), _shingles(b, size), least) for a, b in zip(*sides, strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(keep, pa.float64())], ["a", "b", "similarity"])

    return run


def _listed(size: int):
    """One row per shingle, with the number of shingles in its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, roots = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for words in words_of(batch.column(2), FOLDED):
                filled = np.flatnonzero(np.diff(words.first))
                if len(filled):
                    shingles = [_shingles(words.hashes[words.first[k] : words.first[k + 1]], size) for k in filled]
                    n = np.array([len(x) for x in shingles])
                    rows = np.repeat(words.row + filled, n)
                    yield pa.record_batch([ids[rows], roots[rows], np.repeat(n, n).astype(np.int32), np.concatenate(shingles).view(np.int64)], ["doc_id", "root", "n", "shingle"])

    return run


#: Longs of a document's marks.
MARKS = 16


def _marked(size: int):
    """Marks of each document: bit k is set if an odd number of its shingles falls on k.

    Two documents differ in at least as many shingles as their marks differ in bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.zeros((len(batch), 64 * MARKS), np.uint8)
            for words in words_of(batch.column(1), FOLDED):
                for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True), words.row):
                    if high > low:
                        marks[row] = np.bincount((_shingles(words.hashes[low:high], size) % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS) & 1
            packed = np.packbits(marks, axis=1).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(list(packed), pa.list_(pa.int64()))], ["doc_id", "marks"])

    return run


def pairs_across_groups(texts: DataFrame, size: int, least: float) -> DataFrame:
    """All pairs (a, b) of documents with different roots that can be near copies; texts: doc_id, root, text.

    Shingles are sorted from rare to frequent. What stands before the first one that two documents share is in only
    one of them, and near copies have at most `band` of all their shingles apart. So the places of that shingle add up
    to no more than that, and in one of the two it comes within that part of the document. The shingles from there on
    must also be enough for the share in either document.
    """
    band = (1 - least) / (1 + least)
    by_shingle, by_document = Window.partitionBy("shingle"), Window.partitionBy("doc_id")
    early = (
        texts.select("doc_id", "root", "text").mapInArrow(_listed(size), "doc_id long, root long, n int, shingle long")
        .withColumn("uses", F.count("*").over(by_shingle))
        .withColumn("across", F.min("root").over(by_shingle) < F.max("root").over(by_shingle))
        .where("across")  # Shingles of a single group come first in the order and are only counted.
        .withColumn("place", F.col("n") - F.count("*").over(by_document) + F.row_number().over(by_document.orderBy("uses", "shingle")) - 1)
        .where(F.col("place") <= F.col("n") * (1 - least) + 1e-6)
        .select("shingle", "doc_id", "root", "n", "place")
        .checkpoint()
    )
    # Members of a shingle's largest group meet only the others, so that a large group is not paired with itself.
    largest = early.groupBy("shingle", "root").agg(F.count("*").alias("size")).groupBy("shingle").agg(F.max_by("root", F.struct("size", "root")).alias("largest"), F.count("*").alias("roots")).where("roots > 1")
    early = early.join(largest.select("shingle", "largest"), "shingle").withColumn("large", F.col("root") == F.col("largest")).drop("largest")
    early = early.join(texts.select("doc_id", "text").mapInArrow(_marked(size), "doc_id long, marks array<long>"), "doc_id")
    first = early.where(F.col("place") <= F.col("n") * band + 1e-6).withColumn("meets", F.explode(F.when(F.col("large"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    x, y = first.alias("x"), early.alias("y")
    apart = (F.col("x.n") + F.col("y.n")) * band + 1e-6
    left_over = lambda side: (F.col("x.n") + F.col("y.n") - apart) / 2 <= F.col(f"{side}.n") - F.col(f"{side}.place")
    differ = sum(F.bit_count(F.col("x.marks")[k].bitwiseXOR(F.col("y.marks")[k])) for k in range(MARKS))
    return (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.meets") == F.col("y.large")) & (F.col("x.root") != F.col("y.root"))
               & (F.col("x.place") + F.col("y.place") <= apart) & (F.abs(F.col("x.n") - F.col("y.n")) <= apart)
               & left_over("x") & left_over("y") & (differ <= apart))
        .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def smallest_connected(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), the smallest node that it is connected to: node, root.

    Stars are drawn around each node's smallest neighbour, in turn over larger and smaller neighbours, until nothing
    changes; hubs are aggregated before rows move. Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    state = lambda edges: edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        edges = both.join(least, "node").where("near > node").select(F.col("near").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("x")).select("x.*").where("a <> b").distinct().checkpoint()
        before, now = now, state(edges)
        release_shuffles(links.sparkSession)
    return edges.toDF("node", "root")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, entries: int = 20, taken: int = 4, leaders: int = 6) -> DataFrame:
    """Give each document the smallest doc_id of its group of exact and near copies.

    docs: doc_id (integer), text; other columns are ignored. Two documents are near copies if an alignment of their
    `shingle`-word runs shares at least `similarity` of all runs; groups are closed under that. Words are runs of
    letters and digits without regard to ASCII case. Returns doc_id, group_id and n_copies (rows of the same text),
    one row per input row. Null texts and texts without any word form no groups, except that exact copies of a text
    with characters do. Rows without doc_id keep a null group and join no other row.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = (
        texts.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("content"), "text")
        .where("text <> ''")
        .mapInArrow(_sketch(shingle, entries, taken), "doc_id long, content string, sketch array<long>")
        .checkpoint()
    )
    copies = sketches.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    members = sketches.select("doc_id", "content").join(copies, "content").select("doc_id", "first", "n_copies")

    buckets = (
        sketches.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", F.posexplode("sketch").alias("entry", "bucket"))
    )
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = buckets.join(crowded, "bucket").select("doc_id", "bucket", "size").checkpoint()
    shared = buckets.groupBy("doc_id").agg(F.sum("size").alias("shared"))
    texts = texts.dropDuplicates(["doc_id"]).join(shared, "doc_id", "left_semi").checkpoint()
    links = checked = docs.sparkSession.createDataFrame([], "a long, b long")
    roots = links.toDF("node", "root")
    near_copies = lambda pairs: (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_verify(shingle, similarity), "a long, b long, similarity double")
        .where("similarity > 0")
        .select("a", "b")
        .checkpoint()
    )
    for turn in count():
        members_now = buckets.join(shared, "doc_id").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        # Each leader has its own dice, so that a large group is seen from many members close to its middle.
        dice = lambda k: F.struct((F.pmod(F.xxhash64("bucket", "doc_id", F.lit(k)), F.lit(1000)) / 5000 - 1) * F.col("shared"), "doc_id", "root")
        chosen = members_now.groupBy("bucket").agg(*(F.min(dice(turn * leaders + k)).alias(f"leader{k}") for k in range(leaders)))
        pairs = (
            members_now.join(chosen, "bucket")
            .select("doc_id", "root", F.explode(F.array_distinct(F.array(*(f"leader{k}" for k in range(leaders))))).alias("leader"))
            .where("root <> leader.root")
            .select(F.greatest("doc_id", "leader.doc_id").alias("a"), F.least("doc_id", "leader.doc_id").alias("b"))
            .distinct()
            .join(checked, ["a", "b"], "left_anti")
            .checkpoint()
        )
        found = near_copies(pairs)
        if found.isEmpty():
            break
        links, checked = links.union(found), checked.union(pairs)
        roots = smallest_connected(links)
        release_shuffles(docs.sparkSession)
    grouped = buckets.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    mixed_buckets = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = grouped.join(mixed_buckets, "bucket", "left_semi").select("doc_id", "root").distinct()
    release_shuffles(docs.sparkSession)
    pairs = pairs_across_groups(texts.join(left, "doc_id"), shingle, similarity).join(checked, ["a", "b"], "left_anti").checkpoint()
    found = near_copies(pairs)
    if not found.isEmpty():
        roots = smallest_connected(links.union(found))
    groups = (
        members.join(roots.withColumnRenamed("node", "first"), "first", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("root", "first")).alias("group_id"), F.max("n_copies").alias("n_copies"))
    )
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"))
        .join(groups, "doc_id", "left")
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"))
    )


def remove_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep the rows, with all columns, of the smallest doc_id of each group; rows without doc_id stay."""
    others = near_duplicate_groups(docs, similarity).where("doc_id <> group_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
