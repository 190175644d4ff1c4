"""Jobs over a folder of tables: each reads what it needs and returns one result for all its rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import contamination, fingerprints, language, lines, near_duplicates, packing, passages, phrases, quality, sharding, toxicity, warc
from cohortlab.session import checkpoint_root
from cohortlab.sources.tables import Tables

#: Ranges of documents that are worked through in order: one per so many documents, up to a number of ranges that
#: still makes a short list of bounds. Larger tables have larger ranges.
RANGE_DOCUMENTS, MOST_RANGES = 1024, 1000


def tokenizer_file() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = Tables(spark, data_dir)["documents"]
    model = language.train_language_model(docs.where(~language.held_out()))
    found = language.predict_language(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(Tables(spark, data_dir)["documents"], tokenizer_file())


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines found in ten documents or more go."""
    kept = lines.remove_shared_lines(Tables(spark, data_dir)["documents"], min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 50 words that an earlier document holds go."""
    return passages.remove_repeated_passages(Tables(spark, data_dir)["documents"], length=50).drop("text")


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into web archives in the shared work folder and list the records read back from there."""
    root = checkpoint_root(spark)
    folder = f"{root if '://' in root else os.path.abspath(root)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(Tables(spark, data_dir)["pages"], folder)
    number = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of them is held out of training."""
    tables = Tables(spark, data_dir)
    docs = tables["documents"]
    scores = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, tables["labels"].where(~language.held_out())))
    return scores.select("doc_id", language.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word runs that a benchmark item holds too, and which items."""
    tables = Tables(spark, data_dir)
    return contamination.contamination_report(contamination.find_benchmark_text(tables["documents"], tables["benchmark"], window=10))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards whose row counts differ by one at most."""
    dealt = sharding.shuffle_into_shards(Tables(spark, data_dir)["documents"], shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    docs = Tables(spark, data_dir)["documents"]
    return fingerprints.fingerprint_edits(docs, parts=max(1, min(MOST_RANGES, docs.count() // RANGE_DOCUMENTS)))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of exact and near copies of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_groups(Tables(spark, data_dir)["documents"], similarity=0.8)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two to four words of each language that belong together most, of those found 30 times or more."""
    return phrases.collocations(Tables(spark, data_dir)["documents"], longest=4, support=30, top=2000)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of them is held out of training."""
    tables = Tables(spark, data_dir)
    model = quality.train_quality_model(tables["documents"], tables["labels"].where(~language.held_out()))
    scores = quality.score_quality(tables["documents"], model)
    return scores.select("doc_id", language.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
