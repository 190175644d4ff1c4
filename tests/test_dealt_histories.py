"""What is counted per person does not move again once histories are dealt out by person; small made-up histories."""

import datetime

from cohortlab.operators import association as A
from cohortlab.operators import events as V
from cohortlab.operators.temporal import event_window_features
from cohortlab.plans.prepare import PreparedTables

DAY = datetime.date(2021, 6, 1)


def _moves(df):
    """The keys by which rows are dealt, for each exchange of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_concepts_of_sub_cohorts_are_counted_where_persons_lie(spark):
    rows = [(f"p{k}", 30 if k % 2 else None, concept, f"name {concept}", "Condition") for k in range(8) for concept in (1, 2 + k % 3)]
    events = spark.createDataFrame(rows, "person_id string, time_to_pasc int, concept_id long, concept_name string, domain_id string")
    lists = spark.createDataFrame([(1, 1)], "list_id int, concept_id long")
    scores = A.conditional_mutual_information(events, lists)
    assert {r.concept_id: r.cmi is None for r in scores.collect()} == {1: True, 2: False, 3: False, 4: False}
    for counted in (scores, A.concept_mutual_information(events)):
        assert not [keys for keys in _moves(counted) if "concept_id" in keys and "person_id" in keys]


def test_the_lab_log_of_dealt_measurements_moves_once(spark):
    row = ("m1", "p", DAY, 7, None, 1.5)
    measurement = spark.createDataFrame([row, row, ("m2", *row[1:])], "measurement_id string, person_id string, measurement_date date, "
                                        "measurement_concept_id long, value_as_concept_id long, value_as_number double")
    cohort = spark.createDataFrame([("p", DAY)], "person_id string, covid_index date")
    labs = V.align_labs(measurement.repartition(3, "person_id"), cohort)
    assert sorted((r.measurement_id, r.covid_days) for r in labs.collect()) == [("m1", 0), ("m2", 0)]
    assert not [keys for keys in _moves(labs) if "measurement_id" in keys]


class _Written:
    """A workspace that has the given stages and gives others unwritten."""

    def __init__(self, **stages):
        self.stages = stages

    def table(self, stage, build):
        return self.stages[stage] if stage in self.stages else build()


class _Pipeline(dict):
    def split_persons(self, split):
        return self["cohort"].where(f"split = '{split}'").select("person_id")


def test_matrix_statistics_and_completeness_come_from_written_logs(spark):
    aligned = spark.createDataFrame([("p", "Visit", DAY), ("q", "Visit", DAY)], "person_id string, domain_id string, date date")
    labs = spark.createDataFrame([("p", DAY), ("p", DAY), ("r", DAY)], "person_id string, measurement_date date")
    tagged = spark.createDataFrame([("p", 1, "x1", DAY, 0), ("p", 2, "x1", DAY, 0)], "person_id string, concept_id long, feature_id string, date date, covid_days int")
    prepared = object.__new__(PreparedTables)
    prepared.tag = ""
    prepared.ws = _Written(aligned=aligned, labs_holdout=labs, tagged_holdout=tagged)
    prepared.pipeline = _Pipeline(measurement=labs, cohort=spark.createDataFrame(
        [("p", "holdout"), ("q", "train"), ("r", "holdout")], "person_id string, split string"))
    assert {r.person_id: (r.n_visit, r.n_measurement) for r in prepared.completeness("holdout").collect()} == {"p": (1, 1), "r": (0, 1)}
    stats = event_window_features(prepared.dealt_events("holdout"))
    assert [r.total for r in stats.collect()] == [1]
    assert not [keys for keys in _moves(stats) if "feature_id" in keys]
