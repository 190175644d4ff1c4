"""The streamed event log equals the batch merge, across batches, replays and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortlab.operators.events import DEFAULT_EVENT_SOURCES, merge_events
from cohortlab.streaming.merge import run_merge_stream
from tests.compare import rows_of


def test_stream_in_two_arrivals_with_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    src_root = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    tables = {s.table: spark.read.parquet(os.path.join(data_dir, f"{s.table}.parquet")) for s in DEFAULT_EVENT_SOURCES}
    concept = spark.read.parquet(os.path.join(data_dir, "concept.parquet"))
    paths = {}
    for name, df in tables.items():
        paths[name] = os.path.join(src_root, name)
        # first arrival: about half the rows, repeated rows included
        df.where(F.abs(F.hash("person_id")) % 2 == 0).write.parquet(os.path.join(paths[name], "part1"))
    log, ckpt = os.path.join(work, "log"), os.path.join(work, "ckpt")
    run_merge_stream(spark, {k: v + "/*" for k, v in paths.items()}, concept, log, ckpt)
    run_merge_stream(spark, {k: v + "/*" for k, v in paths.items()}, concept, log, ckpt)
    for name, df in tables.items():
        # second arrival: everything, so every first-arrival row arrives twice
        df.write.parquet(os.path.join(paths[name], "part2"))
    run_merge_stream(spark, {k: v + "/*" for k, v in paths.items()}, concept, log, ckpt)
    got = spark.read.parquet(log).toPandas()
    want = merge_events(concept, tables).toPandas()
    assert rows_of(got, list(want.columns)) == rows_of(want, list(want.columns))
