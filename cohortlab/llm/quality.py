"""Text quality scores from a generalised additive model with pairwise interactions.

A text is described by a few numbers: shares of kinds of characters, lengths, and how much of it repeats. Each number
falls into one of a few bins. Shallow trees, boosted over one number after the other in turn, learn what each bin adds
to the log-odds; then trees over the most useful pairs of numbers learn what is left. All trees of a number or a pair
add up to one lookup table, so a score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import SPACED, Spans, words_of

BINS, COARSE = 32, 8
#: Kinds of bytes, each with its characters; other ASCII signs come next and bytes of other letters last.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", "!?", ",;:'\"-()")
_KIND = np.full(256, len(KINDS), np.uint8)
_KIND[0x80:] = len(KINDS) + 1
for _place, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _place
FEATURES = len(KINDS) + 2 + 6


def _different(owners: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """For each row the number of different hashes that it owns."""
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(owners[new], minlength=rows)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; null counts as empty, and an empty text has zeros only."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out = np.zeros((len(texts), FEATURES))
    for words in words_of(texts, SPACED):
        rows = len(words.first) - 1
        bounds = offsets[words.row : words.row + rows + 1]
        size, n = np.diff(bounds), np.diff(words.first)
        kinds = np.repeat(np.arange(rows) * (len(KINDS) + 2), size) + _KIND[data[bounds[0] : bounds[-1]]]
        counts = np.bincount(kinds, minlength=rows * (len(KINDS) + 2)).reshape(rows, -1)
        owners, at = words.owners(), np.arange(len(words.hashes))
        inside = at[:-1][owners[:-1] == owners[1:]] if len(at) else at
        pairs = Spans(words.hashes)(inside, inside + 2)
        part = out[words.row : words.row + rows]
        part[:, : len(KINDS) + 2] = counts / np.maximum(size, 1)[:, None]
        part[:, len(KINDS) + 2 :] = np.column_stack([
            np.log1p(n),
            (size - counts[:, 3] - counts[:, 4]) / np.maximum(n, 1),
            _different(owners, words.hashes, rows) / np.maximum(n, 1),
            _different(owners[inside], pairs, rows) / np.maximum(n - 1, 1),
            n / (counts[:, 4] + 1) * (n > 0),
            (counts[:, 5] + counts[:, 6]) / np.maximum(n, 1),
        ])
    return out


@dataclass
class AdditiveModel:
    """Bin bounds and a table for each number, tables over coarser bins for pairs of numbers, and an offset."""

    bounds: list[np.ndarray]
    tables: np.ndarray
    offset: float = 0.0
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(bounds, column, "left") for bounds, column in zip(self.bounds, features.T, strict=True)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.offset)
        for table, column in zip(self.tables, bins.T, strict=True):
            total += table[column]
        coarse = bins * COARSE // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[:, a], coarse[:, b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(features)), -40, 40)))


def _gain(pull: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return pull**2 / (curve + 1.0)


def _step(pull: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """What a tree of this depth adds to each bin, from the bins' sums of first and second derivatives."""
    left_pull, left_curve = np.cumsum(pull), np.cumsum(curve)
    whole = left_pull[-1] / (left_curve[-1] + 1.0)
    if depth == 0 or len(pull) == 1:
        return np.full(len(pull), whole)
    gain = _gain(left_pull[:-1], left_curve[:-1]) + _gain(left_pull[-1] - left_pull[:-1], left_curve[-1] - left_curve[:-1])
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= _gain(left_pull[-1], left_curve[-1]) + 1e-9:
        return np.full(len(pull), whole)
    return np.concatenate([_step(pull[:cut], curve[:cut], depth - 1), _step(pull[cut:], curve[cut:], depth - 1)])


def _pair_step(pull: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the additions of the best tree that cuts a grid once in each direction."""
    sums = [np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (pull, curve)]
    corner = [s[1:-1, 1:-1] for s in sums]
    top, left, whole = [s[1:-1, -1:] for s in sums], [s[-1:, 1:-1] for s in sums], [s[-1, -1] for s in sums]
    quarters = [corner, [t - c for t, c in zip(top, corner)], [l - c for l, c in zip(left, corner)], [w - t - l + c for w, t, l, c in zip(whole, top, left, corner)]]
    gain = sum(_gain(*q) for q in quarters)
    a, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = [q[0][a, b] / (q[1][a, b] + 1.0) for q in quarters]
    added = np.empty_like(pull)
    added[: a + 1, : b + 1], added[: a + 1, b + 1 :], added[a + 1 :, : b + 1], added[a + 1 :, b + 1 :] = values
    return float(gain[a, b] - _gain(*whole)), added


def fit_additive_model(features: np.ndarray, labels: np.ndarray, pairs: int = 6, rounds: int = 300, rate: float = 0.1, patience: int = 20) -> AdditiveModel:
    """Fit to labels 0 and 1. A fifth of the rows only tells when to stop."""
    labels = labels.astype(float)
    bounds = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in features.T] if len(features) else [np.zeros(0)] * features.shape[1]
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(bounds, np.zeros((features.shape[1], BINS)), float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    held = np.random.default_rng(0).permutation(len(labels)) % 5 == 0
    grids = bins * COARSE // BINS

    def slopes(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.where(held, 0, labels - chance), np.where(held, 0, chance * (1 - chance))

    def boost(cells: list[np.ndarray], tables: list[np.ndarray], step) -> None:
        """Add to the tables, one after the other and round by round, until the held rows fit no better."""
        total = model.log_odds(bins)
        loss = lambda: float(np.logaddexp(0, np.where(labels[held] == 1, -1, 1) * total[held]).sum())
        best, kept, waited = loss(), [t.copy() for t in tables], 0
        for _ in range(rounds):
            for cell, table in zip(cells, tables, strict=True):
                pull, curve = (np.bincount(cell, x, table.size).reshape(table.shape) for x in slopes(total))
                added = rate * step(pull, curve)
                table += added
                total += added.reshape(-1)[cell]
            now, waited = loss(), waited + 1
            if now < best - 1e-6:
                best, kept, waited = now, [t.copy() for t in tables], 0
            elif waited >= patience:
                break
        for table, best_table in zip(tables, kept, strict=True):
            table[:] = best_table

    boost(list(bins.T), list(model.tables), _step)
    pull, curve = slopes(model.log_odds(bins))
    cell = lambda a, b: grids[:, a] * COARSE + grids[:, b]
    grid = lambda a, b, x: np.bincount(cell(a, b), x, COARSE * COARSE).reshape(COARSE, COARSE)
    ranked = sorted(combinations(range(features.shape[1]), 2), key=lambda p: -_pair_step(grid(*p, pull), grid(*p, curve))[0])
    model.pairs = ranked[:pairs]
    model.pair_tables = [np.zeros((COARSE, COARSE)) for _ in model.pairs]
    boost([cell(*p) for p in model.pairs], model.pair_tables, lambda pull, curve: _pair_step(pull, curve)[1])
    return model


def sample_labels(labels: DataFrame, target: str, size: int) -> DataFrame:
    """doc_id and label of about `size` labelled documents, chosen by a hash of doc_id; all if there are fewer."""
    labels = labels.select("doc_id", F.col(target).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    share = size / max(labels.count(), size)
    return labels.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1_000_003)) < share * 1_000_003).distinct()


def train_quality_model(docs: DataFrame, labels: DataFrame, target: str = "quality", sample: int = 20_000) -> AdditiveModel:
    """Learn from the texts of about `sample` documents that have a label 0 or 1 in the column `target` of labels.

    Only that many labels and rows of numbers leave the tasks. Texts that look the same in all numbers count once per
    label, so copies weigh no more than one text. Without any label all scores are one half; with labels of one kind
    all scores are alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))], ["label", "features"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels, target, sample)), "doc_id").select("label", "text")
    rows = chosen.mapInArrow(run, "label int, features array<double>").toPandas()
    table = np.column_stack([rows["label"], np.stack(rows["features"])]) if len(rows) else np.zeros((0, FEATURES + 1))
    table = np.unique(table, axis=0)
    return fit_additive_model(table[:, 1:], table[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel, *carried: str | Column) -> DataFrame:
    """The `carried` columns (doc_id if none is named) and score, 0 to 1 and higher for better texts, of every row.

    Null texts count as empty; these have a score too. Nothing but the text decides.
    """
    rows = docs.select(F.col("text").alias("judged"), *(carried or ("doc_id",)))
    names = rows.columns[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns[1:], pa.array(model.score(text_features(batch.column(0))))], [*names, "score"])

    schema = "".join(f"`{c}` {rows.schema[k + 1].dataType.simpleString()}, " for k, c in enumerate(names))
    return rows.mapInArrow(run, f"{schema}score double")
