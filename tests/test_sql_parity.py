"""Each job with a SQL statement returns what DuckDB returns over the same tables."""

import importlib
import os

import pytest

from tests.compare import assert_same

MODULES = ["curation", "eventlog", "association", "episodes", "doses", "profile", "temporal", "modeling", "timeline", "streaming", "review"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"cohortlab.jobs.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL"):
                yield pytest.param(mod, name, id=f"{m}.{name[:-4].lower()}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,const", list(_cases()))
def test_job_matches_sql(spark, data_root, folder, mod, const):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job = getattr(mod, const[:-4].lower())
    assert_same(job(spark, data_dir), data_dir, getattr(mod, const))
