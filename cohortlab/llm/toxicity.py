"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digit substitutions become plain letters. An Aho-Corasick
automaton then finds all lexicon entries, which match at the start of a word, in one pass; entries inside an exception
phrase don't count. The sum of weights, normalised by the text's length, is turned into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import checkpoint_root

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs written for letters. As 1 stands for
#: both i and l, these count as one letter.
LOOK_ALIKES = str.maketrans("авсԁеһіјкморѕтихуαβγεικνορτυχ" + "013457@$l", "abcdehijkmopstuxyabyeiknoptux" + "oieastasi")
#: Harmless phrases that hold words often used as insults.
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bin", "pond scum", "stupidly simple")
PREFIXES = range(3, 9)


def folded(text: str) -> str:
    return text.lower().translate(LOOK_ALIKES)


@dataclass
class Lexicon:
    """Entries with their weights, exception phrases, and the line that turns a normalised sum into log-odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -3.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def strength(self, text: str | None) -> float:
        """The sum of the weights found, over the logarithm of the number of words."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in [*self.weights.items(), *((folded(x), None) for x in self.exceptions)]:
                self._automaton.add_word(entry, (len(entry), weight))
            self._automaton.make_automaton()
        if not text or not len(self._automaton):
            return 0.0
        plain = folded(text)
        best: dict[int, tuple[int, float | None]] = {}
        for end, (length, weight) in self._automaton.iter(plain):
            start = end - length + 1
            if (start == 0 or not plain[start - 1].isalpha()) and (weight is None or length > best.get(start, (0, 0))[0]):
                best[start] = (length, weight)
        if not best:
            return 0.0
        total, safe = 0.0, 0
        for start, (length, weight) in sorted(best.items()):
            if weight is None:
                safe = max(safe, start + length)
            elif start >= safe:
                total += weight
        return max(0.0, total) / math.log2(2 + text.count(" ") + text.count("\n"))

    def surroundings(self, text: str | None) -> set[str]:
        """Each word that an entry begins, once with the word before it and once with the word after it."""
        words = folded(text or "").split()
        hits = [k for k, word in enumerate(words) if any(word[:size] in self.weights for size in PREFIXES)]
        return {" ".join(words[a : a + 2]) for k in hits for a in (k - 1, k) if 0 <= a < len(words) - 1}

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-40.0, min(40.0, self.slope * self.strength(text) + self.offset))))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each beginning of a word the number of toxic and other documents that hold it; '' counts all."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = {word.strip(".,;:!?\"'()") for word in folded(text.as_py()).split()}
            (toxic if label else other).update({"", *(word[:k] for word in words for k in PREFIXES if k <= len(word))})
        entries = [*toxic, *(other.keys() - toxic.keys())]
        yield pa.record_batch([pa.array(entries, pa.string()), pa.array([toxic[e] for e in entries], pa.int64()), pa.array([other[e] for e in entries], pa.int64())], ["entry", "toxic", "other"])


def _chosen_texts(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """text and toxic of about `sample` labelled documents, by a hash of the text; copies count once for each label.

    Only ids, labels and hashes are shuffled. The documents chosen are few enough to be sent to every task.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    content = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("content"))
    texts = content.join(labels, "doc_id").groupBy("content", "toxic").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    share = sample / max(texts.count(), sample)
    chosen = texts.where(F.pmod(F.xxhash64("content", F.lit(6)), F.lit(1_000_003)) < share * 1_000_003).select("doc_id", "toxic", "content")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("content")).select("text", "toxic")


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 50_000, least_documents: int = 5, least_weight: float = 3.0) -> Lexicon:
    """Learn entries, exception phrases, weights and calibration from doc_id and text of docs, doc_id and toxic of labels.

    About `sample` different labelled texts are read, all if there are fewer. An entry is the beginning of a word; its
    weight is the log-odds of toxic against other texts that hold it. Copies of a text count once for each label they
    have, so that a text in many rows weighs no more than any other. Rows with a null in any of these columns teach
    nothing; without any toxic text the lexicon is empty.
    """
    checkpoint_root(docs.sparkSession)
    texts = _chosen_texts(docs, labels, sample)
    counts = texts.mapInArrow(_prefixes, "entry string, toxic long, other long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = counts.where((F.col("toxic") >= least_documents) | (F.col("entry") == "")).checkpoint()
    totals = counts.where("entry = ''").first()
    if totals is None or not totals["toxic"]:
        return Lexicon({})
    weight = F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1)) - F.log((F.col("other") + 0.5) / (totals["other"] + 1))
    found = counts.where(F.col("toxic") >= least_documents).withColumn("weight", weight).where((F.col("weight") >= least_weight) & (F.col("entry") != ""))
    # Of entries that stand for the same words, keep the longest; of a stem and its forms, the stem.
    longer = found.groupBy(F.expr("left(entry, length(entry) - 1)").alias("entry")).agg(F.max("toxic").alias("longer"))
    stems = found.join(longer, "entry", "left").where(F.coalesce("longer", F.lit(0)) < 0.95 * F.col("toxic"))
    stems = {r["entry"]: r["weight"] for r in stems.select("entry", "weight").collect()}
    weights = {e: w for e, w in stems.items() if not any(stems.get(e[:k], -math.inf) > w - 1 for k in range(1, len(e)))}
    lexicon = Lexicon(weights, (*EXCEPTIONS, *_harmless_phrases(texts, Lexicon(weights), least_documents)))
    _calibrate(lexicon, texts)
    return lexicon


def _harmless_phrases(texts: DataFrame, lexicon: Lexicon, least_documents: int) -> list[str]:
    """Pairs of words with an entry that at least so many harmless texts hold, and hardly any toxic one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(phrase, toxic) for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True) for phrase in lexicon.surroundings(text.as_py())]
            yield pa.record_batch([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int32())], ["phrase", "toxic"])

    phrases = texts.mapInArrow(run, "phrase string, toxic int").groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    return [r["phrase"] for r in phrases.where((F.col("n") - F.col("toxic") >= least_documents) & (F.col("toxic") <= 0.02 * F.col("n"))).collect()]


def _calibrate(lexicon: Lexicon, texts: DataFrame) -> None:
    """Fit slope and offset to the counts of labels by strength, with a light penalty on the slope."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([round(lexicon.strength(x.as_py()), 1) for x in batch.column(0)], pa.float64()), batch.column(1)], ["strength", "toxic"])

    seen = texts.mapInArrow(run, "strength double, toxic int").groupBy("strength").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    x = np.column_stack([seen["strength"], np.ones(len(seen))])
    line, penalty = np.zeros(2), np.diag([0.01, 0.001])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -40, 40)))
        slope = x.T @ (seen["toxic"] - seen["n"] * p) - penalty @ line
        curve = (x * (seen["n"].to_numpy() * p * (1 - p))[:, None]).T @ x + penalty
        line = line + np.clip(np.linalg.solve(curve, slope), -2, 2)
    lexicon.slope, lexicon.offset = float(max(line[0], 0)), float(line[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1, higher where toxic is likelier) of every text; null and empty texts have one too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([lexicon.score(x.as_py()) for x in batch.column(1)], pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
