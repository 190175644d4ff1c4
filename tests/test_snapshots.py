"""Features as of each snapshot on a small made-up history."""

import datetime
from cohortlab.operators import models as M
from cohortlab.operators.temporal import EVENT_STATS


def _history(spark):
    day = lambda n: datetime.date(2021, 1, 1) + datetime.timedelta(n)
    rows = [("p", "x1", -20), ("p", "x1", -20), ("p", "x1", 0), ("p", "x1", 9), ("p", "x2", 3), ("q", "x1", 1), ("q", None, 2)]
    tagged = spark.createDataFrame([(p, f, day(n), n) for p, f, n in rows], "person_id string, feature_id string, date date, covid_days int")
    taken = spark.createDataFrame([(p, day(n)) for p, n in (("p", -20), ("p", 0), ("p", 3), ("p", 30), ("q", 0), ("r", 0))],
                                  "person_id string, snapshot_date date")
    return tagged, taken, day


def test_two_models_score_a_table_in_one_pass(spark):
    rows = [(f"p{k}", float(k % 2), float(k % 7), k % 2) for k in range(60)]
    matrix = spark.createDataFrame(rows, "person_id string, a double, b double, pasc int")
    models = {"one": M.fit_classifier(matrix, ["a", "b"]), "two": M.fit_classifier(matrix, ["b"])}
    both = M.score_by_all(models, matrix.drop("a"), ("person_id",))
    assert both.columns == ["person_id", "one", "two"] and both._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0
    for name, model in models.items():
        alone = {r.person_id: r.probability for r in M.score(model, matrix.drop("a")).collect()}
        assert {r.person_id: r[name] for r in both.collect()} == alone
