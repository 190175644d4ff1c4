"""Declared types over delimited files. All rows are made up for the tests."""

import datetime

import pytest

from cohortlab.sources.schemas import typed
from cohortlab.sources.tables import Catalog, MissingTableError, Tables
from pyspark.sql.types import StructType


def test_headers_decide_columns_and_types_decide_repairs(spark, tmp_path):
    first, second = tmp_path / "a.csv", tmp_path / "b.csv"
    first.write_text('data_partner_id,Person_ID,county,unknown\n12.0,007,"Say ""hi"", 250.0",x\n12.5,008,,y\n')
    second.write_text("location_id,zip\nL1,250.0\n")
    catalog = Catalog(spark, str(tmp_path))
    catalog.bind("location", str(first), str(second))
    rows = {tuple(r) for r in catalog.tables()["location"].select("location_id", "zip", "county", "data_partner_id").collect()}
    assert rows == {(None, None, 'Say "hi", 250.0', 12), (None, None, None, None), ("L1", "250.0", None, None)}
    assert catalog.tables()["location"].columns == ["location_id", "city", "state", "zip", "county", "data_partner_id"]


def test_each_split_has_its_own_files(spark, tmp_path):
    for name, day in (("train", "2021-01-02"), ("holdout", "no day")):
        (tmp_path / name).write_text(f"covid_index,person_id\n{day},{name}\n")
    catalog = Catalog(spark, str(tmp_path))
    for split in ("train", "holdout"):
        catalog.bind("cohort", str(tmp_path / split), split=split)
    got = [catalog.tables(s)["cohort"].select("person_id", "covid_index").first() for s in ("train", "holdout")]
    assert [tuple(r) for r in got] == [("train", datetime.date(2021, 1, 2)), ("holdout", None)]
    with pytest.raises(MissingTableError, match="cohort, person"):
        catalog.tables().require("cohort", "person")


def test_stored_types_are_brought_to_the_declared_ones(spark, tmp_path):
    spark.createDataFrame([(5.0, "p", 3)], "year_of_birth double, person_id string, extra int").write.parquet(str(tmp_path / "person.parquet"))
    person = Tables(spark, str(tmp_path))["person"]
    assert dict(person.dtypes)["year_of_birth"] == "int" and "extra" not in person.columns
    assert person.select("person_id", "year_of_birth", "location_id").first() == ("p", 5, None)
    assert typed(person.limit(0), StructType.fromDDL("a INT")).count() == 0
