"""Job for the streamed event-log merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import sqlparts as Q
from cohortlab.operators.events import DEFAULT_EVENT_SOURCES
from cohortlab.plans.workspace import Workspace
from cohortlab.sources.tables import Tables
from cohortlab.streaming.merge import run_merge_stream

#: The streamed log equals the batch merge over the same rows.
EVENTS_MERGE_STREAM_SQL = "WITH " + Q.EVENTS + " SELECT * FROM events"


def events_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five source tables into the merged event log and return the log."""
    tables = Tables(spark, data_dir)
    ws = Workspace.for_input(spark, "event_stream", data_dir)
    run_merge_stream(spark, {s.table: tables.path(s.table) for s in DEFAULT_EVENT_SOURCES}, tables["concept"],
                     ws.path("log"), ws.path("checkpoint"))
    return spark.read.parquet(ws.path("log"))
