"""Hand-worked cases of cohort building and reviews. All records are made up for the tests."""

import datetime

import pytest

from cohortlab.operators import review as R


def _day(n):
    return datetime.date(2021, 3, 1) + datetime.timedelta(days=n)


def test_eras_join_exposures_up_to_thirty_days_apart(spark):
    rows = [("a", "p", 1, _day(0), _day(9), None), ("b", "p", 1, _day(5), None, 3), ("c", "p", 1, _day(39), None, None), ("c", "p", 1, _day(39), None, None),
            ("d", "q", 1, _day(0), _day(9), None), ("e", "q", 1, _day(40), _day(1), None), ("f", "q", None, _day(40), None, None), ("g", "q", 1, datetime.date(1900, 1, 1), None, None)]
    frame = spark.createDataFrame(rows, "drug_exposure_id string, person_id string, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date, days_supply int")
    got = sorted((r.person_id, r.era_start, r.era_end, r.n_exposures, r.covered_days) for r in R.medication_eras(frame).collect())
    assert got == [("p", _day(0), _day(39), 3, 11), ("q", _day(0), _day(9), 1, 10), ("q", _day(40), _day(40), 1, 1)]


def test_incidence_allows_for_unequal_follow_up(spark):
    cohort = spark.createDataFrame([("a", _day(0), 5, "train"), ("b", _day(0), None, "train"), ("c", _day(0), 9, "train"), ("d", _day(0), -3, "train"), ("e", _day(0), 5, "holdout")],
                                   "person_id string, covid_index date, time_to_pasc int, split string")
    periods = spark.createDataFrame([("b", _day(5)), ("b", None)], "person_id string, observation_period_end_date date")
    doses = spark.createDataFrame([("a", _day(0)), ("c", _day(3))], "person_id string, vax_date date")
    rows = R.outcome_incidence(cohort, periods, doses).orderBy("day").collect()
    assert [tuple(r)[:4] for r in rows] == [(0, 5, 3, 1), (0, 9, 1, 1)]
    assert [r.incidence for r in rows] == pytest.approx([1 / 3, 1])
