"""Hand-worked cases on small built rows, including odd rows (nulls, repeats, ties)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import association as A
from cohortlab.operators import doses as D
from cohortlab.operators import episodes as E
from cohortlab.operators import models as M
from cohortlab.operators import profile as P
from cohortlab.operators import selection as S
from cohortlab.operators import temporal as T

INDEX = dt.date(2021, 6, 1)


def day(d):
    return INDEX + dt.timedelta(days=d)


def tagged_rows(spark, days, concepts=None):
    concepts = concepts or [1] * len(days)
    rows = [("p1", c, day(d) if d is not None else None, d, INDEX, "x001") for d, c in zip(days, concepts)]
    return spark.createDataFrame(rows, "person_id string, concept_id bigint, date date, covid_days int, "
                                       "covid_index date, feature_id string")


def test_event_windows_weights_and_deltas(spark):
    days = [-8, -7, -1, 0, 7, 8, 28, 29]
    r = T.event_window_features(tagged_rows(spark, days)).first()
    assert (r.total, r.before, r.during, r.after, r.b1w, r.a1w) == (8, 1, 4, 2, 2, 2)
    assert r.weight_sum == pytest.approx(26.692374, abs=1e-6)
    assert r.weight_max == 10
    assert (r.a1w_vs_b1w, r.after_vs_during, r.during_vs_before, r.after_vs_before) == (0, -2, 3, 1)


def test_two_concepts_one_day(spark):
    df = tagged_rows(spark, [0, 0], concepts=[1, 2])
    by_day = T.event_window_features(df).first()
    by_concept = T.event_window_features(df, by_concept=True).first()
    assert by_day.total == 1 and by_concept.total == 2
    assert by_day.weight_sum == by_concept.weight_sum == 1


def test_undated_rows_weigh_half_once(spark):
    df = tagged_rows(spark, [None, None, 3])
    r = T.event_window_features(df).first()
    assert r.weight_sum == pytest.approx(0.5 + 10 ** (3 / 28))
    assert r.total == 1


def test_lab_windows(spark):
    rows = [("p1", 10, d, v) for d, v in [(-8, 10.0), (-1, 20.0), (7, 30.0), (40, 50.0)]]
    rows.append(("p1", 10, None, 99.0))
    labs = spark.createDataFrame(rows, "person_id string, measurement_concept_id bigint, covid_days int, "
                                       "value_as_number double")
    r = T.lab_window_features(labs).first()
    assert (r.n_bc, r.n_bc7, r.n_w1, r.n_w2_4) == (2, 1, 0, 2)
    assert (r.v_bc, r.v_bc7, r.v_w1, r.v_w2_4) == (15, 20, 0, 40)
    assert (r.n_bc_minus_bc7, r.n_bc7_minus_w1, r.n_w1_minus_w2_4) == (1, 1, -2)
    assert (r.v_bc_minus_bc7, r.v_bc7_minus_w1, r.v_w1_minus_w2_4) == (-5, 20, -40)


def test_episodes_boundary(spark):
    cohort = spark.createDataFrame([("p1", INDEX, None), ("p2", INDEX, 5)],
                                   "person_id string, covid_index date, time_to_pasc int")
    evidence = spark.createDataFrame([("p1", day(d)) for d in [0, 0, 92, 185]] + [("p1", None)],
                                     "person_id string, date date")
    eps = E.assign_episodes(evidence, cohort)
    p1 = sorted((r.date, r.covid_episode, r.episode_length) for r in eps.where("person_id = 'p1'").collect())
    assert [(e, n) for _, e, n in p1] == [(1, 99), (1, 99), (2, 7)]
    p2 = eps.where("person_id = 'p2'").collect()
    assert len(p2) == 1 and p2[0].date is None and p2[0].episode_length == 7
    summary = {r.person_id: r for r in E.summarise_episodes(eps, cohort).collect()}
    assert summary["p1"].num_covid_episodes == 2
    assert summary["p1"].total_episode_length == 106 and summary["p1"].max_episode_length == 99
    assert summary["p2"].covid_1_first is None and summary["p2"].total_episode_length == 7


def test_months_to_as_of(spark):
    from cohortlab.functions.dates import months_to_as_of
    df = spark.createDataFrame([(dt.date(2023, 2, 28),), (dt.date(2023, 2, 27),)], "d date")
    got = [r[0] for r in df.select(months_to_as_of("d")).collect()]
    assert got == [1.0, 1.1]


def test_dose_rules(spark):
    same_day = spark.createDataFrame([("p", day(0), "alpha"), ("p", day(0), None), ("p", day(1), "alpha"),
                                      ("p", day(1), "beta")], "person_id string, vax_date date, vax_type string")
    resolved = {r.vax_date: r.vax_type for r in D.resolve_same_day(same_day).collect()}
    assert resolved == {day(0): "alpha", day(1): None}
    gaps = spark.createDataFrame([("p", day(d), "alpha") for d in [0, 4, 8, 13]],
                                 "person_id string, vax_date date, vax_type string")
    assert sorted(r.vax_date for r in D.drop_close_doses(gaps).collect()) == [day(0), day(13)]
    series_in = spark.createDataFrame([("p", day(0), "alpha"), ("p", day(21), "beta"), ("p", day(200), None)]
                                      + [("q", day(30 * i), "alpha") for i in range(5)],
                                      "person_id string, vax_date date, vax_type string")
    rows = {r.person_id: r for r in D.dose_series(series_in).collect()}
    assert "q" not in rows
    p = rows["p"]
    assert p.vaccine_txn == 3 and (p.date_diff_1_2, p.date_diff_2_3, p.date_diff_3_4) == (21, 179, None)
    assert (p.switch_1_2, p.switch_2_3, p.switch_3_4) == (1, 0, 0)


def test_mutual_information_cases(spark):
    persons = [("a", 5), ("b", 7), ("c", None), ("d", 0)]
    held = {1: "ab", 2: "ac", 3: "a", 4: "abcd"}
    rows = [(p, t, cid) for cid, who in held.items() for p, t in persons if p in who]
    df = spark.createDataFrame(rows, "person_id string, time_to_pasc int, concept_id bigint")
    mi = {r.concept_id: r.mutual_information for r in A.mutual_information(df).collect()}
    assert mi[1] == pytest.approx(1.0, abs=1e-7)
    assert mi[2] == pytest.approx(0.0, abs=1e-7)
    assert mi[3] == pytest.approx(0.3112781, abs=1e-7)
    assert mi[4] is None


def test_relational_division(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", 2), ("d", None)]
    events = spark.createDataFrame(rows, "person_id string, concept_id bigint")
    lists = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "list_id int, concept_id bigint")
    got = sorted((r.list_id, r.person_id) for r in A.persons_having_all(events, lists).collect())
    assert got == [(1, "a"), (2, "a"), (2, "b")]


def test_completeness_at_tau(spark):
    taus = {"Condition": 80, "Visit": 20, "Drug": 10, "Procedure": 10, "Observation": 10}
    rows = [("p", dom, day(i)) for dom, n in taus.items() for i in range(n)]
    aligned = spark.createDataFrame(rows, "person_id string, domain_id string, date date")
    labs = spark.createDataFrame([("p", day(i)) for i in range(10)] + [("p", day(0))],
                                 "person_id string, measurement_date date")
    r = P.completeness(aligned, labs).first()
    assert r.condition_score == r.measurement_score == 0.632
    assert r.completeness_score == 0.616


def test_metrics_and_auc(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "pasc int, score double")
    m = M.classification_metrics(df).first()
    assert (m.accuracy, m.gain, m.precision, m.recall) == (0.75, 0.25, 1.0, 0.5)
    assert m.f1 == pytest.approx(0.6666667) and m.mcc == pytest.approx(0.5773503)
    assert M.roc_auc(df).first().auroc == pytest.approx(0.875)


def test_auc_matches_pair_count(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "pasc int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert M.roc_auc(df, buckets=7).first().auroc == pytest.approx(want, abs=1e-12)


def test_folds_balanced_and_stable(spark):
    rows = [(f"p{i}", int(i % 3 == 0)) for i in range(203)]
    df = spark.createDataFrame(rows, "person_id string, pasc int")
    a = {r.person_id: r.fold for r in M.stratified_folds(df, 5, 0, buckets=4).collect()}
    b = {r.person_id: r.fold for r in M.stratified_folds(df.repartition(7).orderBy(F.rand(1)), 5, 0,
                                                         buckets=4).collect()}
    assert a == b
    for label in (0, 1):
        sizes = [sum(1 for p, f in a.items() if f == k and rows[int(p[1:])][1] == label) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference Murmur3 x86 32-bit, as Spark hashes UTF-8 strings (tail bytes mixed one at a time)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF

    def mix_k(k):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * c2) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    n = len(data) - len(data) % 4
    for i in range(0, n, 4):
        h = mix_h(h, mix_k(int.from_bytes(data[i:i + 4], "little")))
    for b in data[n:]:
        signed = b - 256 if b > 127 else b
        h = mix_h(h, mix_k(signed & 0xFFFFFFFF))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hash_split_is_murmur3(spark):
    ids = ["7100000000012345", "abc", "", "é-ü", "12345678901"]
    df = spark.createDataFrame([(i,) for i in ids], "person_id string")
    got = {r.person_id: r.bucket for r in M.hash_split(df).collect()}
    for i in ids:
        assert got[i] == _murmur3_32(i.encode("utf-8")) % 100


def test_select_grouped_example(spark):
    imp = spark.createDataFrame([("x001_a1w", 9.0, 1), ("x001_b1w", 8.0, 2), ("year_of_birth", 5.0, 3),
                                 ("x002_a1w", 1.0, 4)], "feature string, importance double, rank int")
    lineage = S.feature_lineage(imp.select("feature"), spark.createDataFrame(
        [("x001", "X: a"), ("x002", "X: b")], "feature_id string, feature_name string"),
        spark.createDataFrame([], "concept_id bigint, concept_name string, domain_id string"))
    got = [r.feature for r in S.select_grouped(imp, lineage, 3).orderBy("position").collect()]
    assert got == ["x001_a1w", "x002_a1w", "x001_b1w"]
