"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left and is written before the next begins, so a run that stops
can go on from its last table:

1. language: documents whose language can't be told go;
2. lines: lines that ten documents or more share stay in the first of them only, and documents left without text go;
3. near copies: one document of each group of copies stays;
4. benchmarks: documents that hold benchmark text go;
5. packing: what is left becomes sequences of at most 4096 tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import contamination, language, lines, near_duplicates, packing
from cohortlab.llm.jobs import tokenizer_file
from cohortlab.session import work_folder
from cohortlab.sources.tables import Tables

#: The least calibrated score of a document's best language.
CERTAIN = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no known language better than the rest together."""
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = language.predict_language(whole, language.train_language_model(docs), ("document",))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= CERTAIN)).select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten documents or more share out of all texts but the first; n_chars follows.

    So a text with many copies stays whole in one of them. The copies that this empties go.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    whole = docs.select("doc_id", "text", F.struct(*others).alias("document"))
    kept = lines.remove_shared_lines(whole, min_documents=10, keep_first=True, carried=("document",))
    kept = kept.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(lines.BLANK)) != ""))
    return kept.select("document.*", "text", F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return near_duplicates.remove_near_duplicates(docs, similarity=0.8)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return contamination.remove_contaminated(docs, Tables(spark, sf_dir)["benchmark"], window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents left into training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's table stays in the work folder of this run."""
    docs, folder = Tables(spark, sf_dir)["documents"], work_folder(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
