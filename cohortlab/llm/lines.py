"""Removal of lines that many documents share, by DataFrame functions alone.

Lines travel as hashes. They are dealt by ranges of (hash, document), so a line that fills a large part of the
corpus spreads over many tasks, and sorted by (hash, document, position), so the first occurrence in each
document streams past without being held. What comes back for a document is a bitmap of kept lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DOCUMENT = ["document", "content"]
LINE = ["line", "line_check"]


def line_key(line: Column) -> Column:
    """A line without outer white space and with A-Z in lower case; other letters keep their case."""
    line = F.btrim(line, F.lit(BLANK))
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def _named(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The text, the two columns that name a document (its id and a hash of its text), and a struct of others."""
    text = F.coalesce("text", F.lit(""))
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return docs.select(text.alias("text"), document.alias("document"), F.xxhash64(text).alias("content"), *([F.struct(*carried).alias("carried")] if carried else []))


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines stay, for each document that loses any.

    A line counts as shared if its key (see line_key) has at least `min_length` characters and occurs in at least
    `min_documents` documents. Shared lines go everywhere; with `keep_first`, the first one of the smallest
    document stays. Returns document, content, n_dropped and keep: (word, bits) for each run of 64 lines that
    loses one, bit k set if line 64 * word + k stays; runs that are not listed stay whole.
    """
    key = F.col("key")
    lines = (
        _named(docs)
        .select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("position", "key"))
        .withColumn("key", line_key(key))
        .where(F.length("key") >= min_length)
        .select(F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("line_check"), *DOCUMENT, "position")
        .repartitionByRange(*LINE, *DOCUMENT)
        .sortWithinPartitions(*LINE, *DOCUMENT, "position")
    )
    in_document = Window.partitionBy(*LINE, *DOCUMENT).orderBy("position")
    place = F.struct(*DOCUMENT, "position")
    shared = (
        lines.withColumn("nth", F.row_number().over(in_document))
        .where("nth = 1")
        .groupBy(*LINE)
        .agg(F.count("*").alias("n_documents"), F.min(place).alias("first"))
        .where(F.col("n_documents") >= min_documents)
    )
    dropped = lines.join(shared, LINE)
    if keep_first:
        dropped = dropped.where(place != F.col("first"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("position") % 64).cast("int"))
    return (
        dropped.groupBy(*DOCUMENT, F.floor(F.col("position") / 64).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("gone"))
        .groupBy(*DOCUMENT)
        .agg(
            F.sum(F.bit_count("gone")).cast("long").alias("n_dropped"),
            F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))).alias("keep"),
        )
    )


def _kept(text: Column, keep: Column) -> Column:
    """The text's lines whose bit is set. The listed runs become an array, so each line finds its bits at once."""
    bits = F.map_from_entries(keep)
    runs = F.transform(F.sequence(F.lit(0), F.element_at(keep, -1)["word"]), lambda word: F.coalesce(bits[word], F.lit(-1).cast("long")))
    packed = F.transform(F.array(F.struct(runs.alias("runs"), F.split(text, "\n").alias("lines"))), lambda x: F.array_join(
        F.filter(x["lines"], lambda _, k: F.coalesce(F.call_function("getbit", F.get(x["runs"], F.floor(k / 64).cast("int")), k % 64), F.lit(1)) == 1), "\n"))
    return packed[0]


def remove_shared_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Take the lines out of every text that `line_bitmaps` marks.

    docs: doc_id, text. Returns the `carried` columns, n_lines (before), n_dropped and the text left, one row per
    input row. A null or empty text is one empty line. A document is a distinct pair of id and text:
    equal rows count once and are treated alike, and rows without id count as many times as their texts differ.
    """
    keep = line_bitmaps(docs, min_documents, min_length, keep_first)
    return (
        _named(docs, carried)
        .join(keep, DOCUMENT, "left")
        .select(
            "carried.*",
            F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("keep").isNull(), F.col("text")).otherwise(_kept(F.col("text"), F.col("keep"))).alias("text"),
        )
    )
