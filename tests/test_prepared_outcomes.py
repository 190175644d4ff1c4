"""How the events with outcomes are prepared, on a small made-up log."""

import datetime

from cohortlab.plans.prepare import PreparedTables


class _Unwritten:
    """A workspace that has the aligned log and gives other stages unwritten."""

    def __init__(self, aligned):
        self.aligned = aligned

    def table(self, stage, build):
        return self.aligned if stage == "aligned" else build()


class _Pipeline(dict):
    """The source tables by name."""


def test_names_of_events_are_moved_once(spark):
    day = datetime.date(2021, 6, 1)
    event = ("p", 7, "a name", "Condition", day, None, None, day, 0)
    aligned = spark.createDataFrame([event, event, ("q", *event[1:])], "person_id string, concept_id long, concept_name string, "
                                    "domain_id string, date date, duration int, value double, covid_index date, covid_days int")
    prepared = object.__new__(PreparedTables)
    prepared.ws = _Unwritten(aligned)
    prepared.pipeline = _Pipeline(
        cohort=spark.createDataFrame([("p", 30, "train"), ("none", None, "train"), ("q", None, "holdout")], "person_id string, time_to_pasc int, split string"),
        measurement=spark.createDataFrame([("p",)], "person_id string"))
    events = prepared.outcome_events
    assert sorted((r.person_id, r.concept_id, r.time_to_pasc) for r in events.collect()) == [("none", None, None), ("p", 7, 30)]
    moved = [line for line in events._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert not any("concept_name" in line for line in moved)
