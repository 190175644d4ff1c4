"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds, for each length, a polynomial of its first characters modulo a prime. The
difference of two entries gives any span's hash, so two spans are compared in constant time and the longest common
extension of two places is found by binary search. A fingerprint keeps the whole text's hash and samples of the
arrays read from both ends; by the same search over the samples it tells how much two texts share at their ends.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (1_220_703_131, 715_827_907)
SAMPLES = 16
_powers: dict[int, np.ndarray] = {}


def _reduced(x: np.ndarray) -> np.ndarray:
    """Values below 2**62, modulo the prime 2**31 - 1."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of the base or more, by doubling."""
    known = _powers.get(base, np.array([1], np.uint64))
    while len(known) < n:
        known = np.concatenate([known, _reduced(known * np.uint64(pow(base, len(known), PRIME)))])
    _powers[base] = known
    return known


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class PrefixHashes:
    """Prefix arrays of a text for both bases."""

    def __init__(self, codes: np.ndarray):
        self.length, self.sums = len(codes), []
        for base in BASES:
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(_reduced((codes + np.uint64(1)) * powers(base, len(codes))[: len(codes)]), out=sums[1:])
            self.sums.append(sums % np.uint64(PRIME))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of the characters from start to end; equal spans have equal hashes wherever they stand."""
        return tuple((int(s[end]) - int(s[start])) * pow(base, -start, PRIME) % PRIME for s, base in zip(self.sums, BASES, strict=True))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from the two places on are equal."""
        reach = min(self.length - start, other.length - other_start)
        return bisect_left(range(1, reach + 1), True, key=lambda n: self.span(start, start + n) != other.span(other_start, other_start + n))

    def fingerprint(self) -> str:
        """Length, hash of the whole text, and hashes of its first and of its last 1, 2, ... steps, in hexadecimal."""
        step = _step(self.length)
        whole = self.span(0, self.length)
        ends = range(step, self.length + 1, step)
        head = "".join(f"{int(self.sums[0][k]):08x}" for k in ends)
        tail = "".join(f"{self.span(self.length - k, self.length)[0]:08x}" for k in ends)
        return f"{self.length:x}-{whole[0]:08x}{whole[1]:08x}-{head}-{tail}"


def _step(length: int) -> int:
    """The distance of samples: a power of two that leaves fewer than twice SAMPLES of them."""
    return 1 << max(0, (length // SAMPLES).bit_length() - 1)


def likeness(a: str, b: str) -> float:
    """From two fingerprints, the share of the longer text that both have in common at their start and end (0 to 1)."""
    if a == b:
        return 1.0
    (n, _, *ends_a), (m, _, *ends_b) = a.split("-"), b.split("-")
    n, m = int(n, 16), int(m, 16)
    if not n or not m:
        return 0.0
    step, shared = max(_step(n), _step(m)), 0
    for x, y in zip(ends_a, ends_b, strict=True):
        sample = lambda s, length, k: s[8 * (k * step // _step(length) - 1) :][:8]
        shared += step * bisect_left(range(1, min(n, m) // step + 1), True, key=lambda k: sample(x, n, k) != sample(y, m, k))
    return min(shared, min(n, m)) / max(n, m)


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Each text beside the text of the next document by descending doc_id; the last one's next is the first.

    Ids are cut into `parts` ranges of about equal size. The first document of each range also travels, as a copy, to
    the end of the range before, so neighbours meet in one exchange of the texts and no range needs another. Rows
    without doc_id come after all others.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    cuts = sorted({int(x) for x in docs.select(F.col("key").cast("double")).approxQuantile("key", [k / parts for k in range(1, parts)], 0.2 / parts)}) if parts > 1 else []
    docs = docs.withColumn("range", F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut >= F.col("key"))))
    # Equal keys are told apart by their text, so that one row is the first of its range.
    firsts = {r["range"]: r["first"] for r in docs.groupBy("range").agg(F.max("key").alias("first")).collect()}
    ranges = sorted(firsts)
    before = {firsts[r]: ranges[k - 1] for k, r in enumerate(ranges)}
    target = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.lit(None).cast("map<long,int>")
    places = F.when(target[F.col("key")].isNotNull(), F.array(F.struct(F.col("range"), F.lit(False).alias("copy")), F.struct(target[F.col("key")].alias("range"), F.lit(True).alias("copy"))))
    placed = docs.withColumn("place", F.explode(F.coalesce(places, F.array(F.struct(F.col("range"), F.lit(False).alias("copy"))))))
    placed = placed.select("doc_id", "text", "key", "place.range", "place.copy")
    return placed.repartition(max(1, len(ranges)), "range").sortWithinPartitions("range", "copy", F.desc("key"), "text")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document and the next row of its range: both fingerprints, the edited text, and what they share."""
    held = None
    for batch in batches:
        rows = []
        for doc, text, part, copy in zip(*(batch.column(k) for k in range(4)), strict=True):
            row = (doc.as_py(), text.as_py(), part.as_py(), copy.as_py())
            print_ = PrefixHashes(characters(row[1])).fingerprint()
            if held and held[0][2] == row[2] and not held[0][3]:
                rows.append(_edited(held[0], held[1], row[1], print_))
            held = (row, print_)
        yield pa.Table.from_pylist(rows, COMPARED).combine_chunks().to_batches()[0] if rows else pa.RecordBatch.from_pylist([], COMPARED)


COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _edited(row: tuple, own: str, following: str, following_print: str) -> dict:
    text, cut = row[1], len(row[1]) // 3
    edited = text[: len(text) - cut] + following[:cut]
    changed = PrefixHashes(characters(edited)).fingerprint()
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return dict(zip(COMPARED.names, (row[0], len(text), digest, own, changed, likeness(own, changed), likeness(own, following_print)), strict=True))


def fingerprint_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint each text, and the same text with its last third replaced by the start of the next document.

    docs: doc_id (integer), text; other columns are ignored. The last floor(n / 3) characters give way to as many
    first ones of the next document by descending doc_id, or to all it has. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (see `likeness`), one row per input row. A null text
    is empty; a single document is its own next one.
    """
    return in_order(docs, parts).select("doc_id", "text", "range", "copy").mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of each text; a null text counts as empty. Equal texts have equal fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([PrefixHashes(characters(x.as_py() or "")).fingerprint() for x in batch.column(1)], pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint string")
