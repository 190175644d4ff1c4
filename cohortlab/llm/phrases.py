"""Phrases whose words occur together more often than their parts explain.

Frequent phrases are mined in two phases. First, every shard (a few megabytes of text) reports the phrases that reach its
share of the support, with their counts. What a shard doesn't report is below that share, so the reports bound the count
over all shards. The union of what may reach the support is then counted exactly. Where there are so many shards that a
share is a single occurrence, the reports are exact already. Lengths take turns: a phrase is only counted if both
phrases that are one word shorter are frequent.

Phrases travel as hashes, each made of those of the two shorter phrases inside it. So the frequent phrases of one length
find the counts of their parts in those of the length before. Only phrases that make the list are spelled out. What is
frequent goes to the tasks as one bit per hash, in a table of fixed size; a few phrases too many pass it and then miss
the support.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.words import BASES, Spans, mixed, words_of
from cohortlab.session import checkpoint_root

BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Per byte its value inside a word, with A-Z as a-z, or 0 where it ends one.
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[list(b" \t" + BREAKS)] = 0
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
#: Bits of a hash that find its place in a table: 16 MB, however large the corpus is.
PLACE_BITS = 27
#: Bytes of text that a shard has at most, but for its last document.
SHARD_BYTES = 4 << 20


class Block(NamedTuple):
    """Words of some documents: where they lie in the text, and the hashes of phrases by length.

    A phrase begins at each word; `whole[size]` tells whether it lies within one piece. Phrases without words are hashes
    of the language.
    """

    text: memoryview
    begin: np.ndarray
    end: np.ndarray
    keys: list[np.ndarray]
    whole: list[np.ndarray]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of the phrases without its last and without its first word."""
    return mixed(left * np.uint64(BASES[0]) + right)


def _names(langs: pa.Array) -> np.ndarray:
    """A hash of each language's name."""
    return np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs.to_pylist()], np.uint64)


def _blocks(batch: pa.RecordBatch, longest: int) -> Iterator[Block]:
    """The words of a batch of lang and text, with phrases of up to `longest` words."""
    langs = batch.column(0).dictionary_encode()
    texts = batch.column(1).cast(pa.large_string()).fill_null("")
    names = _names(langs.dictionary)
    data, of_row = texts.buffers()[2] or b"", langs.indices.to_numpy(zero_copy_only=False)
    for words in words_of(texts, _CODES):
        if not len(words.begin):
            continue
        low, owners = words.begin[0], words.owners()
        piece = np.cumsum(_IS_BREAK[np.frombuffer(data, np.uint8)[low : words.end[-1]]])[words.begin - low]
        next_in_piece = (owners[1:] == owners[:-1]) & (piece[1:] == piece[:-1])
        lang = names[of_row[owners + words.row]]
        keys, whole = [lang, mixed(words.hashes ^ lang)], [np.zeros(0, bool), np.ones(len(owners), bool)]
        for size in range(2, longest + 1):
            keys.append(_joined(keys[-1][:-1], keys[-1][1:]))
            whole.append(whole[-1][:-1] & next_in_piece[size - 2 :])
        yield Block(memoryview(data), words.begin, words.end, keys, whole)


def _is_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different key, and how often it occurs."""
    order = np.argsort(keys)
    ordered = keys[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order[start], np.diff(np.append(start, len(keys)))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Runs of documents of SHARD_BYTES or a little more; the last of a task may have less."""
    shard, size = [], 0
    for batch in batches:
        for row in range(0, len(batch), 64):
            shard.append(batch.slice(row, 64))
            size += pc.sum(pc.binary_length(shard[-1].column(1))).as_py() or 0
            if size >= SHARD_BYTES:
                yield shard
                shard, size = [], 0
    yield shard


def _reported(size: int, local: int, shorter: np.ndarray | None, among: np.ndarray | None):
    """Each shard's phrases of `size` words that it holds `local` times or more, with what exceeds local - 1.

    Counted are those whose two shorter phrases are in the table `shorter`, and that are in the table `among`. A phrase is
    named by its left and right shorter phrase, a word by its hash and that of its language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            found = []
            for block in (block for batch in shard for block in _blocks(batch, size)):
                chosen = block.whole[size]
                if shorter is not None:
                    known = _is_in(shorter, block.keys[size - 1])
                    chosen = chosen & known[:-1] & known[1:]
                if among is not None:
                    chosen = chosen & _is_in(among, block.keys[size])
                at = np.flatnonzero(chosen)
                left, right = (block.keys[size - 1][at], block.keys[size - 1][at + 1]) if size > 1 else (block.keys[1][at], block.keys[0][at])
                found.append((block.keys[size][at], left, right))
            keys, left, right = (np.concatenate(column) if found else np.zeros(0, np.uint64) for column in (zip(*found) if found else [()] * 3))
            at, n = _different(keys)
            at, n = at[n >= local], n[n >= local] - (local - 1)
            yield pa.record_batch([left[at].view(np.int64), right[at].view(np.int64), n], ["left", "right", "n"])

    return run


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the phrase's own hash."""
    for batch in batches:
        left, right = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
        yield pa.record_batch([_joined(left, right).view(np.int64), *batch.columns], ["phrase", *batch.schema.names])


def _table(phrases: DataFrame) -> np.ndarray:
    """One bit for each place that a phrase's hash has."""
    place = F.shiftrightunsigned("phrase", 64 - PLACE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    rows = phrases.groupBy(F.floor(place / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << PLACE_BITS - 6, np.int64)
    table[rows["word"]] = rows["bits"]
    return table.view(np.uint8)


def _spelled(longest: int, table: np.ndarray):
    """The text of each phrase in the table, once per shard, and the name and number of words of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            spelled: dict[int, str] = {}
            words: Counter[int] = Counter()
            names: dict[int, str] = {}
            for batch in shard:
                langs = batch.column(0).dictionary_encode().dictionary
                names.update(zip(_names(langs).view(np.int64).tolist(), langs.to_pylist(), strict=True))
                for block in _blocks(batch, longest):
                    at, n = _different(block.keys[0])
                    words.update(dict(zip(block.keys[0][at].view(np.int64).tolist(), n.tolist(), strict=True)))
                    for size in range(2, longest + 1):
                        at = np.flatnonzero(block.whole[size] & _is_in(table, block.keys[size]))
                        at = at[_different(block.keys[size][at])[0]]
                        for first, key in zip(at.tolist(), block.keys[size][at].view(np.int64).tolist(), strict=True):
                            if key not in spelled:
                                ends = zip(block.begin[first : first + size], block.end[first : first + size], strict=True)
                                spelled[key] = b" ".join(bytes(block.text[a:b]) for a, b in ends).lower().decode()
            rows = [*((key, text, None) for key, text in spelled.items()), *((key, names[key], n) for key, n in words.items())]
            columns = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.int64()), strict=True)], ["phrase", "text", "n"])

    return run


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")


def frequent_phrases(docs: DataFrame, longest: int = 4, support: int = 30) -> list[DataFrame]:
    """For each length up to `longest`, the phrases that occur `support` times or more in their language.

    docs: text, lang; other columns are ignored, and rows count as often as they occur. Null texts are empty, and a null
    lang is 'und'. Texts fall into pieces at . , ; : ! ? and line ends, and pieces into words at spaces and tabs; A-Z count
    as a-z. Phrases are runs of words within a piece. Each frame has phrase (a hash), left and right (the hashes of the
    phrases without its last and without its first word; for a word, of itself and its language) and n. They are
    checkpointed.
    """
    checkpoint_root(docs.sparkSession)
    rows = _rows(docs)
    sizes = rows.select(F.spark_partition_id().alias("task"), F.octet_length("text").alias("bytes")).groupBy("task").agg(F.sum("bytes").alias("bytes"))
    shards = sizes.agg(F.sum(F.floor(F.coalesce("bytes", F.lit(0)) / SHARD_BYTES) + 1)).first()[0] or 1
    local = -(-support // int(shards))
    tables: list[np.ndarray | None] = [None]
    frames: list[DataFrame] = []
    for size in range(1, longest + 1):
        total = lambda share, among: (
            rows.mapInArrow(_reported(size, share, tables[-1], among), "left long, right long, n long")
            .groupBy("left", "right").agg((F.sum("n") + int(shards) * (share - 1)).alias("n"))
            .where(F.col("n") >= support)
        )
        keyed = lambda found: found.withColumn("phrase", F.col("left")) if size == 1 else found.mapInArrow(_keyed, "phrase long, left long, right long, n long")
        among = _table(keyed(total(local, None))) if local > 1 else None
        frames.append(keyed(total(1, among)).checkpoint())
        tables.append(_table(frames[-1]))
    return frames


def collocations(docs: DataFrame, longest: int = 4, support: int = 30, top: int = 2000, contained: int = 80) -> DataFrame:
    """The `top` phrases of two words or more of each language whose words belong together most.

    A phrase that occurs a times is cut into a first and a second part, which occur l and r times; its score is
    2,000,000 * a / (l + r), rounded down, at the cut where that is lowest (of equal ones, the first). A phrase is left
    out if a longer frequent one holds it and occurs at least `contained` percent as often. docs and words are those of
    `frequent_phrases`. Returns lang, rank (from 1), phrase (its words joined by one space), a, l, r, n (all words of the
    language) and score; ties go to the more frequent phrase, then by bytes. Languages without such phrases, and empty
    tables, give no rows.
    """
    frames = frequent_phrases(docs, longest, support)
    exact = lambda column: column.cast("decimal(25,0)")
    nothing = F.array().cast("array<long>")
    known = frames[0].select("phrase", F.col("right").alias("language"), "n", nothing.alias("firsts"), nothing.alias("lasts"))
    scored = []
    for size, frame in enumerate(frames[1:], 2):
        # The first parts of a phrase are its left phrase and that one's first parts; likewise on the right.
        left = known.select(F.col("phrase").alias("left"), "language", F.array_append("firsts", F.col("n")).alias("firsts"))
        right = known.select(F.col("phrase").alias("right"), F.array_prepend("lasts", F.col("n")).alias("lasts"))
        known = frame.join(left, "left").join(right, "right").select("phrase", "language", "n", "firsts", "lasts")
        cuts = F.transform(F.sequence(F.lit(0), F.lit(size - 2)), lambda k: F.struct(
            F.call_function("div", 2_000_000 * exact(F.col("n")), exact(F.col("firsts")[k]) + exact(F.col("lasts")[k])).alias("score"),
            k.alias("cut"), F.col("firsts")[k].alias("l"), F.col("lasts")[k].alias("r")))
        kept = known.select("phrase", "language", F.col("n").alias("a"), F.array_min(cuts).alias("lowest"))
        if size < longest:
            # The most frequent phrase that holds this one is among those with one word more.
            holders = frames[size].select(F.explode(F.array("left", "right")).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
            kept = kept.join(holders, "phrase", "left").where(F.col("longer").isNull() | (100 * exact(F.col("longer")) < contained * exact(F.col("a"))))
        scored.append(kept.select("phrase", "language", "a", "lowest.l", "lowest.r", "lowest.score"))
    by_score = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"))
    # Those that tie for the last rank all stay until their texts are known.
    listed = reduce(DataFrame.union, scored).withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).checkpoint()
    texts = _rows(docs).mapInArrow(_spelled(longest, _table(listed)), "phrase long, text string, n long")
    texts = texts.groupBy("phrase", "text").agg(F.sum("n").alias("n")).checkpoint()
    languages = texts.where("n is not null").select(F.col("phrase").alias("language"), F.col("text").alias("lang"), "n")
    order = Window.partitionBy("language").orderBy("place", "text")
    return (
        listed.join(texts.where("n is null").select("phrase", "text"), "phrase")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(languages, "language")
        .select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
    )
