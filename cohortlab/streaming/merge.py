"""Keep the merged event log current while source records arrive as streams.

The five source tables are read with ``readStream``; each micro-batch is
projected onto the event-log columns, de-duplicated, named from the (static)
vocabulary and appended to the log table only for keys the log does not hold
yet.  Progress lives in the stream's checkpoint, and the key check makes a
replayed batch after a failure a no-op, so a stop and restart neither loses
nor repeats rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.events import DEFAULT_EVENT_SOURCES, EVENT_COLUMNS, EVENT_KEY, name_events


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _folder_and_filter(path: str) -> tuple[str, str | None]:
    """A file stream reads a folder; a table stored as one file is its folder plus a name filter."""
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def append_new_events(batch: DataFrame, concept: DataFrame, log_path: str) -> None:
    """Append the batch's distinct events whose key is not yet in the log."""
    spark = batch.sparkSession
    fresh = batch.select(*EVENT_KEY).distinct()
    try:
        existing = spark.read.parquet(log_path).select(*EVENT_KEY)
        fresh = fresh.join(existing, _null_safe_on(fresh, existing, EVENT_KEY), "left_anti")
    except AnalysisException:
        pass
    name_events(fresh, concept).select(*EVENT_COLUMNS).write.mode("append").parquet(log_path)


def run_merge_stream(spark: SparkSession, source_paths: dict[str, str], concept: DataFrame, log_path: str,
                     checkpoint_path: str, sources=DEFAULT_EVENT_SOURCES, max_files_per_trigger: int | None = None):
    """Process every source row available now into the log table, then stop.

    Returns the finished streaming query.  Run it again (same paths) to pick
    up rows that arrived since; progress is read from ``checkpoint_path``.
    """
    streams = []
    for src in sources:
        path = source_paths[src.table]
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, pattern = _folder_and_filter(path)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        streams.append(src.project(reader.parquet(folder)))
    events = reduce(DataFrame.unionByName, streams)
    vocab = concept.select(F.col("concept_id").cast("bigint").alias("concept_id"), "concept_name",
                           "domain_id").cache()
    query = (events.writeStream
             .foreachBatch(lambda batch, _: append_new_events(batch, vocab, log_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
