"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams. The document frequencies come from all training documents; the
weights are fitted on a bounded sample of them, by follow-the-regularised-leader steps with an elastic-net penalty.
A temperature, fitted on sampled documents that the weights have not seen, calibrates the scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import BASES, mixed

BITS = 16
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


def ngram_counts(text: str, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 1 to `longest` letters and how often each occurs; other characters count as one space."""
    letters = f" {_OTHER.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    parts, rolled = [], np.zeros(len(codes), np.uint64)
    for size in range(1, longest + 1):
        rolled = rolled[: len(codes) - size + 1] * np.uint64(BASES[0]) + codes[size - 1 :] + np.uint64(1)
        parts.append(mixed(rolled) >> np.uint64(64 - BITS))
    counts = np.bincount(np.concatenate(parts).astype(np.int64), minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Languages, the inverse document frequency of each n-gram, the weights by language, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[found]
        return values / max(np.sqrt(values @ values), 1e-9)

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.weights[:, found] @ self.vector(found, counts) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = self.probabilities(*ngram_counts(text))
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def _follow_the_leader(vectors: list, targets: list[int], classes: int, epochs: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights (class, n-gram) after a number of passes; l1 keeps rarely useful ones at exactly zero."""
    pull, squares = np.zeros((classes, 1 << BITS)), np.zeros((classes, 1 << BITS))
    solve = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(vectors)):
            found, values = vectors[k]
            z, n = pull[:, found], squares[:, found]
            weights = solve(z, n)
            error = softmax(weights @ values)
            error[targets[k]] -= 1
            slope = error[:, None] * values
            more = n + slope * slope
            pull[:, found] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * weights
            squares[:, found] = more
    return solve(pull, squares)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram the number of this task's documents that hold it; n-gram -1 counts the documents."""
    holding, total = np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            holding[ngram_counts(text.as_py())[0]] += 1
            total += 1
    found = np.flatnonzero(holding)
    yield pa.record_batch([pa.array([-1, *found], pa.int32()), pa.array([total, *holding[found]], pa.int64())], ["ngram", "documents"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [ngram_counts(text.as_py()) for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.int32()))], ["lang", "found", "counts"])


def train_language_model(
    docs: DataFrame, per_language: int = 1000, epochs: int = 4, rate: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> LanguageModel:
    """Learn from text and lang of all given rows; rows where either is null, or without any letter, teach nothing.

    Weights are fitted on about `per_language` documents of each language, chosen by a hash of the text; a fifth of
    them only sets the temperature.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", F.col("lang").cast("string").alias("lang"))
    frequencies = docs.select("text").mapInArrow(_frequencies, "ngram int, documents long").groupBy("ngram").agg(F.sum("documents").alias("documents")).toPandas().set_index("ngram")["documents"]
    total, idf = int(frequencies.get(-1, 0)), np.zeros(1 << BITS)
    if not total:
        return LanguageModel([], idf, np.zeros((0, 1 << BITS)))
    held = frequencies.drop(-1)
    idf[held.index] = np.log((1 + total) / (1 + held.to_numpy())) + 1

    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")]).select("lang", "text")
    rows = sample.mapInArrow(_counted, "lang string, found array<int>, counts array<int>").toPandas().sort_values("lang", kind="stable")
    model = LanguageModel(sorted(set(rows["lang"])), idf, np.zeros((0, 1 << BITS)))
    vectors = [(found, model.vector(found, counts)) for found, counts in zip(rows["found"], rows["counts"], strict=True)]
    targets = [model.languages.index(lang) for lang in rows["lang"]]
    held_back = [k for k in range(len(vectors)) if k % 5 == 4]
    taught = [k for k in range(len(vectors)) if k % 5 != 4]
    model.weights = _follow_the_leader([vectors[k] for k in taught], [targets[k] for k in taught], len(model.languages), epochs, rate, l1, l2)
    if held_back:
        scores = np.array([model.weights[:, vectors[k][0]] @ vectors[k][1] for k in held_back])
        # One more document that could be of any language keeps a sample without errors from certainty.
        doubt = 1 / (len(held_back) + 1)
        truth = np.eye(len(model.languages))[[targets[k] for k in held_back]] * (1 - doubt) + doubt / len(model.languages)
        loss = lambda t: -(truth * np.log(softmax(scores / t) + 1e-300)).sum()
        model.temperature = float(min(np.geomspace(0.05, 20, 61), key=loss))
    return model


def predict_language(docs: DataFrame, model: LanguageModel, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `carried` columns of docs, with lang_pred and score (0 to 1, calibrated); only the text decides.

    A text that is null or has no letter is 'und' with score 0. One row per input row.
    """
    weights, idf, languages, temperature = model.weights.astype(np.float32), model.idf.astype(np.float32), model.languages, model.temperature

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(languages, idf, weights, temperature)
        for batch in batches:
            found = [own.predict(text.as_py()) for text in batch.column(0)]
            added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.record_batch([*batch.columns[1:], *added], [*carried, "lang_pred", "score"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carried)
    return docs.select(F.col("text").alias("judged"), *carried).mapInArrow(run, f"{schema}lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
