"""Packing of tokenised documents into training sequences of fixed length.

Documents are dealt to groups by a hash, and each group is packed in one task. A best-fit pass fills the bins; a
local search then works on the bins with room: it moves documents, and exchanges one for one or two for one, always
from the emptiest bin to fuller ones. Every step raises the sum of squared fills, so the search ends, and the
emptiest bins run dry one after another.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a task remembers; when full, it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Marks at the end of a word, which the tokenizer takes apart from letters and digits.
END_MARKS = b".,;:!?"
#: Most tasks that packing groups are dealt to.
MOST_TASKS = 10_000


def _learn(words: list[bytes], tokenizer, known: dict[bytes, bytes]) -> None:
    """Add the ids of new words to the known ones, as little-endian 32-bit numbers.

    Words of letters are one unit each to the tokenizer, so they are encoded in one call and told apart by unit.
    """
    split = {}
    for word in words:
        stem = word.rstrip(END_MARKS)
        if stem and stem != word and stem.decode()[-1].isalnum():
            split[word] = (stem, word[len(stem) :])
    new = {part for word in words for part in split.get(word, (word,)) if part not in known}
    letters = [word for word in new if word.decode().lower().isalpha()]
    if letters:
        code = tokenizer.encode(" ".join(word.decode() for word in letters), add_special_tokens=False)
        units, ids = np.array(code.word_ids), np.array(code.ids, "<u4").tobytes()
        if units[-1] + 1 == len(letters):  # Otherwise a letter has come apart into a letter and an accent.
            bounds = (4 * np.searchsorted(units, np.arange(len(letters) + 1))).tolist()
            known.update((word, ids[low:high]) for word, low, high in zip(letters, bounds[:-1], bounds[1:], strict=True))
            new.difference_update(letters)
    rest = list(new)
    for word, code in zip(rest, tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False), strict=True):
        known[word] = np.array(code.ids, "<u4").tobytes()
    for word, (stem, marks) in split.items():
        known[word] = known[stem] + known[marks]


def _tokenised(path: str, capacity: int, end_id: int):
    """Cut documents into pieces. The tokenizer never joins text across ASCII white space, so ids are looked up by word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, known, end = Tokenizer.from_file(path), {}, np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                plain = (text.as_py() or "").encode()
                # The tokenizer ignores case, except in its special tokens.
                words = (plain if b"<|" in plain else plain.lower()).split()
                if len(known) > REMEMBERED_WORDS:
                    known = {}
                new = [word for word in set(words) if word not in known]
                if new:
                    _learn(new, tokenizer, known)
                ids = b"".join([*map(known.__getitem__, words), end])
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise every text, end it with `end_id`, and cut what is longer than `capacity` into pieces of that length.

    docs: doc_id, text; other columns are ignored. Returns doc_id, piece (from 0), start (ids before it), length and
    ids_crc32 (of its little-endian 32-bit ids). A null or empty text is the end id alone. `tokenizer_path` names a
    file that every executor can open; it must ignore case and split at white space and between letters and marks.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_tokenised(tokenizer_path, capacity, end_id), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each into the bin that it fills best."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        k = bisect_left(rooms, (size, -1))
        if k < len(rooms):
            room, target = rooms.pop(k)
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        if room > size:
            insort(rooms, (room - size, target))
    return bins


def pack(lengths: np.ndarray, capacity: int, tried: int = 8) -> np.ndarray:
    """Number of the bin for each length. The search ends when none of the `tried` emptiest bins can be emptied."""
    bins = _best_fit(lengths, capacity)
    where = np.zeros(len(lengths), np.int64)
    for k, items in enumerate(bins):
        where[items] = k
    fill = np.bincount(where, lengths, len(bins)).astype(np.int64) if len(lengths) else np.zeros(0, np.int64)
    stuck: set[int] = set()
    while len(stuck) < tried:
        open_bins = [k for k in np.flatnonzero((fill > 0) & (fill < capacity)).tolist() if k not in stuck]
        if not open_bins:
            break
        source = min(open_bins, key=lambda k: fill[k])
        others = np.flatnonzero((fill[where] < capacity) & (where != source))
        while fill[source]:
            step = _step(lengths, where, fill, source, others, capacity)
            if step is None:
                stuck.add(source)
                break
            given, taken, target = step
            moved = int(lengths[given].sum() - (lengths[taken] if taken is not None else 0))
            where[given] = target
            if taken is not None:
                where[taken] = source
            fill[source] -= moved
            fill[target] += moved
            others = np.flatnonzero((fill[where] < capacity) & (where != source))
    return where


def _step(lengths, where, fill, source, others, capacity):
    """The exchange that takes most from the source bin into a bin at least as full: given items, taken item, bin."""
    own = np.flatnonzero(where == source)
    best, found = 0, None
    rooms = capacity - fill
    targets = np.flatnonzero((fill > 0) & (np.arange(len(fill)) != source) & (fill >= fill[source]))
    for item in own:
        fits = targets[rooms[targets] >= lengths[item]]
        if len(fits) and lengths[item] > best:
            best, found = int(lengths[item]), (np.array([item]), None, int(fits[np.argmin(rooms[fits])]))
    if found:
        return found
    others = others[fill[where[others]] >= fill[source]]
    if len(others):
        room, size = rooms[where[others]], lengths[others]
        for given in [*combinations(own.tolist(), 1), *combinations(own.tolist()[:64], 2)]:
            gain = int(lengths[list(given)].sum()) - size
            gain[gain > room] = 0
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, found = int(gain[k]), (np.array(given), int(others[k]), int(where[others[k]]))
    return found


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 4096) -> DataFrame:
    """Give each piece a sequence_id and its offset there; sequences hold at most `capacity` tokens without gaps.

    pieces: doc_id, piece and length, and any other columns, which stay. Pieces are packed within `groups` groups;
    each group wastes less than a sequence more than one large group would.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "packing_group")]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        rows["sequence_id"] = pack(rows["length"].to_numpy(), capacity)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        rows["sequence_id"] += rows["packing_group"].astype("int64") * (1 << 32)
        return rows[[*columns, "sequence_id", "offset"]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    dealt = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)).cast("int").alias("packing_group"))
    # A stated number of partitions keeps small rows from being merged into few tasks: packing costs time, not space.
    return dealt.repartition(min(groups, MOST_TASKS), "packing_group").groupBy("packing_group").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, group_documents: int = 8192) -> DataFrame:
    """Tokenise and pack whole documents: `token_pieces`, then `pack_pieces` in groups of about `group_documents`."""
    groups = max(1, math.ceil(docs.count() / group_documents))
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, end_id), groups, capacity)
