"""Search for benchmark text inside training documents by suffix arrays.

Each block of documents is a shard with a suffix array of its own; all suffixes of the benchmark texts are
binary-searched in it. A suffix can only match where its words are all benchmark words, so other suffixes stay out
of the array; nothing that could match is left out. The benchmark travels to the tasks in parts of bounded size,
one pass over the documents for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import FOLDED, words_of

STATE = "doc_id {id}, text string, n_words long, hits array<long>, items array<string>, longest long, longest_at long"


class Suffixes:
    """Ranks of the suffixes of a word sequence by their first 1, 2, 4, ... words, up to `depth`."""

    def __init__(self, words: np.ndarray, depth: int):
        self.levels = [np.unique(words, return_inverse=True)[1]]
        while 2 << (len(self.levels) - 1) <= depth:
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            after = np.zeros(len(last), np.int64)
            after[: len(last) - half] = last[half:] + 1
            self.levels.append(np.unique(last * (len(last) + 1) + after, return_inverse=True)[1])

    def prefixes(self, at: np.ndarray, length: int) -> np.ndarray:
        """Numbers that are equal where the first `length` words are, and sort as those words do."""
        level = length.bit_length() - 1
        ranks = self.levels[level]
        return ranks[at] * (len(ranks) + 1) + ranks[at + length - (1 << level)]

    def matched(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes a and b."""
        length, n = np.zeros(len(a), np.int64), len(self.levels[0])
        for level in range(len(self.levels) - 1, -1, -1):
            live = np.arange(len(a))
            while len(live):
                x, y = a[live] + length[live], b[live] + length[live]
                live = live[(np.maximum(x, y) < n) & (self.levels[level][np.minimum(x, n - 1)] == self.levels[level][np.minimum(y, n - 1)])]
                length[live] += 1 << level
        return length


class Benchmark:
    """The words of some benchmark items, numbered, and the windows that count as a leak."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        parts, owners = [], []
        for words in words_of(pa.array(texts, pa.string()), FOLDED):
            parts.append(words.hashes)
            owners.append(words.row + words.owners())
        words, owner = np.concatenate([*parts, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])
        self.ids, self.vocabulary = ids, np.unique(words)
        counts = np.bincount(owner, minlength=len(ids))
        ends = np.cumsum(counts)[owner] if len(owner) else owner
        lengths = np.minimum(counts[owner], window)
        at = np.arange(len(words))
        keep = at + lengths <= ends
        self.at, self.lengths, self.owner = (at + owner)[keep], lengths[keep], owner[keep]
        self.least = int(self.lengths.min()) if keep.any() else 0
        # Every item ends in a number of its own, so that no match crosses it.
        self.text = np.empty(len(words) + len(ids), np.int64)
        self.text[at + owner] = np.searchsorted(self.vocabulary, words)
        self.text[np.cumsum(counts) + np.arange(len(ids))] = len(self.vocabulary) + np.arange(len(ids))

    def occurrences(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Places in the words where a benchmark window occurs: place, window, and length of the longest match there."""
        none = np.zeros(0, np.int64)
        if not self.least or not len(hashes):
            return none, none, none
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        places = np.arange(len(hashes))
        stop = np.where(self.vocabulary[number] == hashes, len(hashes), places)
        stop = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], ends)
        starts = stop - places >= self.least
        if not starts.any():
            return none, none, none
        # The words of runs that are long enough, each run closed by a number of its own.
        runs, first = np.unique(stop[starts], return_index=True)
        begins = np.flatnonzero(starts)[first]
        sizes = runs - begins + 1
        run = np.repeat(np.arange(len(runs)), sizes)
        inner = np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run]
        source = begins[run] + inner
        closing = inner == sizes[run] - 1
        words = np.where(closing, len(self.vocabulary) + len(self.ids) + run, number[np.minimum(source, len(number) - 1)])
        suffixes = Suffixes(np.concatenate([words, self.text]), int(self.lengths.max()))
        left = sizes[run] - 1 - inner
        place, window, length = [], [], []
        for size in np.unique(self.lengths):
            train, test = np.flatnonzero(left >= size), np.flatnonzero(self.lengths == size)
            keys = suffixes.prefixes(train, int(size))
            order = np.argsort(keys, kind="stable")
            wanted, first = np.unique(suffixes.prefixes(len(words) + self.at[test], int(size)), return_index=True)
            low, high = np.searchsorted(keys[order], wanted), np.searchsorted(keys[order], wanted, "right")
            each = np.repeat(np.arange(len(wanted)), high - low)
            found = train[order[np.arange(len(each)) - (np.cumsum(high - low) - (high - low))[each] + low[each]]]
            place.append(source[found])
            window.append(test[first][each])
            length.append(suffixes.matched(found, len(words) + self.at[test[first][each]]))
        return np.concatenate(place), np.concatenate(window), np.concatenate(length)

    def same_windows(self) -> dict[int, list[int]]:
        """For each window that stands for equal ones, the items that hold it."""
        suffixes, out = Suffixes(self.text, int(self.lengths.max())) if self.least else None, {}
        for size in np.unique(self.lengths):
            test = np.flatnonzero(self.lengths == size)
            _, first, group = np.unique(suffixes.prefixes(self.at[test], int(size)), return_index=True, return_inverse=True)
            for window, owner in zip(test[first[group]].tolist(), self.owner[test].tolist(), strict=True):
                out.setdefault(window, []).append(owner)
        return out


def _scan(ids: list[str], texts: list[str | None], window: int):
    """Add the hits of some benchmark items to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(ids, texts, window)
        holders = benchmark.same_windows()
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            hits, items, longest, longest_at = (batch.column(k).to_pylist() for k in range(3, 7))
            for words in words_of(batch.column(1), FOLDED):
                counts[words.row : words.row + len(words.first) - 1] = np.diff(words.first)
                owner = words.owners()
                place, found, length = benchmark.occurrences(words.hashes, words.first[1:][owner])
                order = np.argsort(place, kind="stable")
                place, found, length = place[order], found[order], length[order]
                doc = owner[place]
                for k in np.unique(doc):
                    low, high = np.searchsorted(doc, k), np.searchsorted(doc, k, "right")
                    row, at = words.row + k, place[low:high] - words.first[k]
                    spans = np.column_stack([at, at + benchmark.lengths[found[low:high]]])
                    hits[row] = _merged(np.concatenate([np.reshape(np.array(hits[row], np.int64), (-1, 2)), spans]))
                    items[row] = sorted({*items[row], *(ids[i] for w in np.unique(found[low:high]).tolist() for i in holders[w])})
                    best = int(np.argmax(length[low:high]))
                    if length[low + best] > longest[row]:
                        longest[row], longest_at[row] = int(length[low + best]), int(at[best])
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(counts), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string())), pa.array(longest, pa.int64()), pa.array(longest_at, pa.int64())],
                ["doc_id", "text", "n_words", "hits", "items", "longest", "longest_at"],
            )

    return run


def _merged(spans: np.ndarray) -> list[int]:
    """Disjoint spans that cover the same words, flattened."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(spans) - 1]])
    return np.column_stack([spans[new, 0], reach[last]]).ravel().tolist()


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20) -> DataFrame:
    """Find every run of `window` words that a document shares with a benchmark item.

    docs: doc_id, text; benchmark: item_id, text; other columns are ignored. Words are runs of ASCII letters and
    digits (A-Z as a-z) and of all other non-ASCII characters. An item with fewer words, but some, is one window.
    Returns, one row per document row: doc_id, text, n_words, hits (start and end of each disjoint run of hit words,
    flattened), items (sorted ids, as strings, of the items that occur; an item without id is ''), longest and
    longest_at (words of the longest verbatim match, and where it starts; 0 and null if there is none). Null texts
    have no words. The benchmark is sent to the tasks in parts of at most `part_bytes`, each a pass of its own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    state = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hits"),
        F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("longest"), F.lit(None).cast("long").alias("longest_at"),
    )
    ids, texts, size, passes = [], [], 0, 0
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    for row in items.toLocalIterator():
        if texts and size + len(row["text"] or "") > part_bytes:
            state, passes = state.mapInArrow(_scan(ids, texts, window), STATE.format(id=kind)), passes + 1
            ids, texts, size = [], [], 0
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
    if texts or not passes:
        state = state.mapInArrow(_scan(ids, texts, window), STATE.format(id=kind))
    return state


def contamination_report(found: DataFrame) -> DataFrame:
    """Counts and a digest of the items, per document of `find_benchmark_text`."""
    signed = F.transform("hits", lambda x, k: F.when(k % 2 == 1, x).otherwise(-x))
    length = F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select(
        "doc_id", "n_words", length.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "longest", "longest_at",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Keep the rows, with all columns, of documents that share no window with the benchmark.

    Documents are told apart by doc_id; rows without one stay.
    """
    affected = find_benchmark_text(docs, benchmark, window).where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(affected, "doc_id", "left_anti").select(docs.columns)
