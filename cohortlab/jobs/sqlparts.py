"""Reusable SQL pieces for the DuckDB statements that state job results.

Each piece is a common table expression over the extract tables, registered
as views under their own names.  Statements are assembled from these pieces
as module constants beside the jobs they describe.
"""

from __future__ import annotations

AS_OF = "DATE '2023-03-31'"


def months_to_as_of_sql(c: str) -> str:
    """Months from ``c`` to the as-of date, half-up to 1 decimal (31-day months;
    whole months when both days are month ends or share the day of month)."""
    whole = f"((year({AS_OF}) - year({c})) * 12 + month({AS_OF}) - month({c}))"
    frac = (f"CASE WHEN day({c}) = day({AS_OF}) OR ({c} = last_day({c}) AND {AS_OF} = last_day({AS_OF})) "
            f"THEN 0 ELSE (day({AS_OF}) - day({c})) / 31.0 END")
    return f"round({whole} + {frac}, 1)"


def mi_cell_sql(pxy: str, px: str, py: str) -> str:
    return f"(CASE WHEN {pxy} > 0 THEN {pxy} * log2({pxy} / (({px}) * ({py})) + 1e-9) ELSE 0 END)"


def mi_sql(n: str = "n", ny: str = "ny", a: str = "a", b: str = "b") -> str:
    """Mutual information in bits from population and concept counts (doubles)."""
    px1, py1 = f"{a} / {n}", f"{ny} / {n}"
    px0, py0 = f"1 - {a} / {n}", f"1 - {ny} / {n}"
    cells = " + ".join([mi_cell_sql(f"{b} / {n}", px1, py1), mi_cell_sql(f"({a} - {b}) / {n}", px1, py0),
                        mi_cell_sql(f"({ny} - {b}) / {n}", px0, py1),
                        mi_cell_sql(f"({n} - {a} - {ny} + {b}) / {n}", px0, py0)])
    return (f"CASE WHEN {px1} = 0 OR {px0} = 0 OR {py1} = 0 OR {py0} = 0 THEN NULL "
            f"ELSE round({cells}, 7) END")


CURRENT_MEMBERS = """current_members AS (
  SELECT DISTINCT codeset_id, concept_id, concept_set_name FROM concept_set_members
  WHERE is_most_recent_version AND NOT archived)"""

EVENTS = """merged AS (
  SELECT DISTINCT person_id, concept_id, date, duration, value FROM (
    SELECT person_id, condition_concept_id AS concept_id, condition_start_date AS date,
           date_diff('day', condition_start_date, condition_end_date)::INT AS duration, NULL::DOUBLE AS value
    FROM condition_occurrence
    UNION ALL SELECT person_id, drug_concept_id, drug_exposure_start_date,
           date_diff('day', drug_exposure_start_date, drug_exposure_end_date)::INT, quantity::DOUBLE FROM drug_exposure
    UNION ALL SELECT person_id, observation_concept_id, observation_date, NULL::INT, value_as_number FROM observation
    UNION ALL SELECT person_id, procedure_concept_id, procedure_date, NULL::INT, quantity::DOUBLE
    FROM procedure_occurrence
    UNION ALL SELECT person_id, visit_concept_id, visit_start_date,
           date_diff('day', visit_start_date, visit_end_date)::INT, NULL::DOUBLE FROM visit_occurrence)),
events AS (
  SELECT m.person_id, m.concept_id, c.concept_name, c.domain_id, m.date, m.duration, m.value
  FROM merged m LEFT JOIN concept c ON c.concept_id = m.concept_id)"""

ALIGNED = EVENTS + """,
aligned AS (
  SELECT e.person_id, e.concept_id, e.concept_name, e.domain_id, e.date, e.duration, e.value, c.covid_index,
         date_diff('day', c.covid_index, e.date)::INT AS covid_days
  FROM events e LEFT JOIN cohort c ON c.person_id = e.person_id)"""

LABS = """labs AS (
  SELECT m.measurement_id, m.person_id, m.measurement_date,
         date_diff('day', c.covid_index, m.measurement_date)::INT AS covid_days,
         m.measurement_concept_id, m.value_as_concept_id, m.value_as_number, c.covid_index
  FROM (SELECT DISTINCT measurement_id, person_id, measurement_date, measurement_concept_id, value_as_concept_id,
               value_as_number FROM measurement) m
  LEFT JOIN cohort c ON c.person_id = m.person_id)"""

OUTCOME_EVENTS = ALIGNED + """,
outcome_events AS (
  SELECT p.person_id, p.time_to_pasc, e.concept_id, e.concept_name, e.domain_id, e.covid_days, e.date, e.covid_index
  FROM (SELECT person_id, time_to_pasc FROM cohort WHERE split = 'train') p
  LEFT JOIN (SELECT DISTINCT person_id, concept_id, concept_name, domain_id, covid_days, date, covid_index
             FROM aligned) e ON e.person_id = p.person_id)"""

CONCEPT_MI = OUTCOME_EVENTS + f""",
mi_rows AS (
  SELECT person_id, concept_id, coalesce(time_to_pasc > 0, false) AS pos FROM outcome_events
  WHERE concept_id IS NOT NULL),
mi_tot AS (
  SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE pos)::DOUBLE AS ny
  FROM (SELECT person_id, bool_or(pos) AS pos FROM mi_rows GROUP BY person_id)),
mi_cnt AS (
  SELECT concept_id, count(*) AS count_all, count(*) FILTER (WHERE pos) AS count_pos,
         count(DISTINCT person_id) AS count_all_distinct_person,
         count(DISTINCT person_id) FILTER (WHERE pos) AS count_pos_distinct_person
  FROM mi_rows GROUP BY concept_id),
mi_names AS (
  SELECT concept_id, min(concept_name) AS concept_name, min(domain_id) AS domain_id FROM outcome_events
  WHERE concept_id IS NOT NULL GROUP BY concept_id),
concept_mi AS (
  SELECT c.concept_id, m.concept_name, m.domain_id,
         {mi_sql('t.n', 't.ny', 'c.count_all_distinct_person::DOUBLE', 'c.count_pos_distinct_person::DOUBLE')}
           AS mutual_information,
         c.count_all, c.count_pos, c.count_all_distinct_person, c.count_pos_distinct_person
  FROM mi_cnt c CROSS JOIN mi_tot t LEFT JOIN mi_names m ON m.concept_id = c.concept_id)"""

SCREENING_LISTS = CURRENT_MEMBERS + """,
anchor AS (SELECT DISTINCT concept_id FROM current_members
           WHERE concept_set_name = 'Respiratory infection diagnosis narrow'),
follow AS (SELECT concept_id, row_number() OVER (ORDER BY concept_id) AS r
           FROM (SELECT DISTINCT concept_id FROM current_members WHERE concept_set_name = 'Post-infection conditions')),
lists AS (
  SELECT 1 AS list_id, concept_id FROM anchor
  UNION ALL SELECT 2, concept_id FROM anchor UNION ALL SELECT 2, concept_id FROM follow WHERE r = 1
  UNION ALL SELECT 3, concept_id FROM anchor UNION ALL SELECT 3, concept_id FROM follow WHERE r = 2
  UNION ALL SELECT 4, concept_id FROM anchor UNION ALL SELECT 4, concept_id FROM follow WHERE r = 3
  UNION ALL SELECT 5, min(concept_id) FROM concept WHERE concept_name = 'Emergency Room Visit'
            HAVING min(concept_id) IS NOT NULL)"""

HAVING_ALL = """held AS (
  SELECT l.list_id, o.person_id, count(DISTINCT o.concept_id) AS k
  FROM outcome_events o JOIN lists l ON l.concept_id = o.concept_id GROUP BY l.list_id, o.person_id),
having_all AS (
  SELECT h.list_id, h.person_id FROM held h
  JOIN (SELECT list_id, count(DISTINCT concept_id) AS k FROM lists GROUP BY list_id) s ON s.list_id = h.list_id
  WHERE h.k = s.k)"""

CONDITIONAL_MI = f"""cmi_rows AS (
  SELECT h.list_id, o.person_id, o.concept_id, coalesce(o.time_to_pasc > 0, false) AS pos
  FROM outcome_events o JOIN having_all h ON h.person_id = o.person_id WHERE o.concept_id IS NOT NULL),
cmi_tot AS (
  SELECT list_id, count(*)::DOUBLE AS n, count(*) FILTER (WHERE pos)::DOUBLE AS ny
  FROM (SELECT list_id, person_id, bool_or(pos) AS pos FROM cmi_rows GROUP BY list_id, person_id)
  GROUP BY list_id),
cmi_cnt AS (
  SELECT list_id, concept_id, count(DISTINCT person_id)::DOUBLE AS a,
         count(DISTINCT person_id) FILTER (WHERE pos)::DOUBLE AS b
  FROM cmi_rows GROUP BY list_id, concept_id),
cmi AS (
  SELECT c.list_id, c.concept_id,
         CASE WHEN l.concept_id IS NOT NULL THEN NULL ELSE {mi_sql('t.n', 't.ny', 'c.a', 'c.b')} END AS cmi
  FROM cmi_cnt c JOIN cmi_tot t ON t.list_id = c.list_id
  LEFT JOIN (SELECT DISTINCT list_id, concept_id FROM lists) l ON l.list_id = c.list_id AND l.concept_id = c.concept_id)"""

SCREENING = CONCEPT_MI + ",\n" + SCREENING_LISTS + ",\n" + HAVING_ALL + ",\n" \
    + CONDITIONAL_MI + """,
screening AS (
  SELECT m.concept_id, m.concept_name, m.domain_id, coalesce(m.mutual_information, 0) AS mutual_information,
         round((coalesce(c1, 0) + coalesce(c2, 0) + coalesce(c3, 0) + coalesce(c4, 0) + coalesce(c5, 0)) / 5, 7) AS cmi,
         coalesce(c1, 0) AS cmi1, coalesce(c2, 0) AS cmi2, coalesce(c3, 0) AS cmi3, coalesce(c4, 0) AS cmi4,
         coalesce(c5, 0) AS cmi5,
         m.count_all, m.count_pos, m.count_all_distinct_person, m.count_pos_distinct_person
  FROM concept_mi m LEFT JOIN (
    SELECT concept_id, max(cmi) FILTER (WHERE list_id = 1) AS c1, max(cmi) FILTER (WHERE list_id = 2) AS c2,
           max(cmi) FILTER (WHERE list_id = 3) AS c3, max(cmi) FILTER (WHERE list_id = 4) AS c4,
           max(cmi) FILTER (WHERE list_id = 5) AS c5
    FROM cmi GROUP BY concept_id) w ON w.concept_id = m.concept_id)"""

BUNDLES = """versions AS (
  SELECT DISTINCT codeset_id, concept_set_name, version, is_most_recent_version, archived FROM concept_set_members),
pinned AS (
  SELECT p.tag_name AS bundle_name, v.* FROM bundle_pins p JOIN versions v ON v.codeset_id = p.best_version_id),
resolved AS (
  SELECT DISTINCT bundle_name, codeset_id FROM (
    SELECT bundle_name, codeset_id FROM pinned WHERE is_most_recent_version AND NOT archived
    UNION ALL
    SELECT p.bundle_name, v.codeset_id FROM pinned p
    JOIN versions v ON v.concept_set_name = p.concept_set_name AND v.is_most_recent_version AND NOT v.archived
    WHERE NOT (p.is_most_recent_version AND NOT p.archived))),
bundles AS (
  SELECT r.bundle_name, r.codeset_id, v.concept_set_name, v.version, v.is_most_recent_version, v.archived,
         t.bundle_id
  FROM resolved r JOIN versions v ON v.codeset_id = r.codeset_id
  LEFT JOIN (SELECT tag_name, max(bundle_id) AS bundle_id FROM bundle_pins GROUP BY tag_name) t
    ON t.tag_name = r.bundle_name)"""

SET_MEMBERS = BUNDLES + """,
set_members AS (
  SELECT m.codeset_id, m.concept_id, m.concept_set_name, m.version, m.concept_name, b.bundle_name, b.bundle_id,
         n.member_count
  FROM (SELECT codeset_id, concept_id, any_value(concept_set_name) AS concept_set_name, any_value(version) AS version,
               any_value(concept_name) AS concept_name
        FROM concept_set_members WHERE is_most_recent_version AND NOT archived GROUP BY codeset_id, concept_id) m
  JOIN (SELECT codeset_id, count(DISTINCT concept_id) AS member_count FROM concept_set_members
        WHERE is_most_recent_version AND NOT archived GROUP BY codeset_id) n ON n.codeset_id = m.codeset_id
  LEFT JOIN bundles b ON b.codeset_id = m.codeset_id)"""

CUSTOM_SETS = """custom_sets AS (
  SELECT DISTINCT concept_id, concept_name, custom_set_name, custom_set_id FROM (
    SELECT concept_id, concept_name, 'post infection' AS custom_set_name, 'x001' AS custom_set_id
    FROM concept_set_members WHERE concept_set_name = 'Post-infection conditions'
    UNION ALL SELECT concept_id, concept_name, 'hospital visit', 'x002' FROM concept
    WHERE concept_name IN ('Inpatient Visit', 'Emergency Room Visit', 'Emergency Room and Inpatient Visit')
    UNION ALL SELECT concept_id, concept_name, 'surgical removal', 'x003' FROM concept
    WHERE contains(concept_name, 'ectomy')
    UNION ALL SELECT concept_id, concept_name, 'chronic', 'x004' FROM concept
    WHERE starts_with(concept_name, 'Chronic ') AND domain_id = 'Condition'
    UNION ALL SELECT concept_id, concept_name, 'virus test', 'x005' FROM concept
    WHERE regexp_matches(concept_name, 'virus.*(rna|antigen)', 'i')
    UNION ALL SELECT concept_id, concept_name, 'hospital or office visit', 'x006' FROM concept
    WHERE concept_name = 'Office Visit'))"""

FEATURE_MAP = SCREENING + ",\n" + SET_MEMBERS + ",\n" + CUSTOM_SETS + """,
features AS (
  SELECT concept_id, feature_id, min(feature_name) AS feature_name, min(feature_source) AS feature_source FROM (
    SELECT s.concept_id, 'c' || s.concept_id AS feature_id, 'C: ' || s.concept_name AS feature_name,
           'concept_id' AS feature_source
    FROM screening s WHERE s.concept_id IN (SELECT concept_id FROM current_members
                                            WHERE concept_set_name = 'Post-infection conditions')
    UNION ALL SELECT concept_id, 's' || codeset_id, 'S: ' || concept_set_name, 'codeset_id' FROM set_members
    WHERE concept_set_name IN ('Respiratory infection diagnosis broad', 'Respiratory virus vaccine products')
    UNION ALL SELECT concept_id, 's' || codeset_id,
           'A: ' || regexp_extract(concept_set_name, '^\\[TAG\\]\\s+(.*)$', 1), 'codeset_id' FROM set_members
    WHERE starts_with(concept_set_name, '[TAG] ')
    UNION ALL SELECT concept_id, bundle_id, 'B: ' || bundle_name, 'bundle_id' FROM set_members
    WHERE bundle_id IS NOT NULL
    UNION ALL SELECT concept_id, custom_set_id, 'X: ' || custom_set_name, 'custom_set_id' FROM custom_sets)
  GROUP BY concept_id, feature_id),
feature_map AS (
  SELECT s.concept_id, s.concept_name, s.domain_id, f.feature_id, f.feature_name, f.feature_source
  FROM screening s LEFT JOIN features f ON f.concept_id = s.concept_id)"""

TAGGED = FEATURE_MAP + """,
tagged AS (
  SELECT e.person_id, e.concept_id, e.date, e.covid_days, e.covid_index, f.concept_name, f.domain_id, f.feature_id,
         f.feature_name, f.feature_source, s.mutual_information, s.cmi
  FROM (SELECT DISTINCT person_id, concept_id, date, covid_days, covid_index FROM aligned) e
  LEFT JOIN feature_map f ON f.concept_id = e.concept_id
  LEFT JOIN screening s ON s.concept_id = f.concept_id)"""

POSITIVE_TESTS = """positive_tests AS (
  SELECT m.* FROM measurement m
  WHERE m.measurement_concept_id IN (SELECT concept_id FROM current_members WHERE concept_set_name = 'Respiratory virus tests')
    AND m.value_as_concept_id IN (SELECT concept_id FROM current_members WHERE concept_set_name = 'Positive test results'))"""

EVIDENCE = CURRENT_MEMBERS + ",\n" + EVENTS + ",\n" + POSITIVE_TESTS + """,
evidence AS (
  SELECT u.person_id, u.date, u.covid_test_positive, u.covid_concept_positive, u.concept_id, c.concept_name FROM (
    SELECT DISTINCT * FROM (
      SELECT person_id, measurement_date AS date, 1 AS covid_test_positive, NULL::INT AS covid_concept_positive,
             measurement_concept_id AS concept_id FROM positive_tests
      UNION ALL
      SELECT person_id, date, NULL::INT, 1, concept_id FROM events
      WHERE concept_id IN (SELECT concept_id FROM current_members
                           WHERE concept_set_name = 'Respiratory infection diagnosis broad'))) u
  LEFT JOIN concept c ON c.concept_id = u.concept_id)"""

EPISODES = EVIDENCE + """,
ev_days AS (
  SELECT DISTINCT person_id, date FROM evidence WHERE date IS NOT NULL
  AND person_id IN (SELECT person_id FROM cohort)),
ev_open AS (
  SELECT person_id, date,
         CASE WHEN lag(date) OVER w IS NULL OR date_diff('day', lag(date) OVER w, date) > 92 THEN 1 ELSE 0 END AS o
  FROM ev_days WINDOW w AS (PARTITION BY person_id ORDER BY date)),
ev_num AS (
  SELECT person_id, date, sum(o) OVER (PARTITION BY person_id ORDER BY date ROWS UNBOUNDED PRECEDING)::INT AS ep
  FROM ev_open),
episodes AS (
  SELECT person_id, date, ep AS covid_episode,
         (date_diff('day', min(date) OVER e, date) + 7)::INT AS episode_days,
         (date_diff('day', min(date) OVER e, max(date) OVER e) + 7)::INT AS episode_length
  FROM ev_num WINDOW e AS (PARTITION BY person_id, ep)
  UNION ALL
  SELECT person_id, NULL::DATE, 1, 7, 7 FROM cohort WHERE person_id NOT IN (SELECT person_id FROM ev_days))"""

EPISODE_SUMMARY = EPISODES + f""",
per_episode AS (
  SELECT person_id, covid_episode, max(episode_length) AS len, min(date) AS f, max(date) AS l
  FROM episodes GROUP BY person_id, covid_episode),
episode_summary AS (
  SELECT c.person_id, c.time_to_pasc, c.covid_index, p.num_covid_episodes, p.total_episode_length,
         p.max_episode_length, {months_to_as_of_sql('c.covid_index')} AS months_from_covid_index,
         {months_to_as_of_sql('p.covid_1_first')} AS months_from_first_covid, p.covid_1_first, p.covid_1_last
  FROM cohort c LEFT JOIN (
    SELECT person_id, max(covid_episode)::INT AS num_covid_episodes, sum(len)::BIGINT AS total_episode_length,
           max(len)::INT AS max_episode_length, min(f) FILTER (WHERE covid_episode = 1) AS covid_1_first,
           max(l) FILTER (WHERE covid_episode = 1) AS covid_1_last
    FROM per_episode GROUP BY person_id) p ON p.person_id = c.person_id)"""

DOSES = CURRENT_MEMBERS + """,
makers AS (
  SELECT concept_id, arg_min(vax_type, r) AS vax_type FROM (
    SELECT concept_id, 'alpha' AS vax_type, 0 AS r FROM current_members WHERE concept_set_name = 'Vaccine maker alpha'
    UNION ALL SELECT concept_id, 'beta', 1 FROM current_members WHERE concept_set_name = 'Vaccine maker beta'
    UNION ALL SELECT concept_id, 'gamma', 2 FROM current_members WHERE concept_set_name = 'Vaccine maker gamma'
    UNION ALL SELECT concept_id, 'delta', 3 FROM current_members WHERE concept_set_name = 'Vaccine maker delta')
  GROUP BY concept_id),
doses AS (
  SELECT DISTINCT person_id, vax_date, vax_type FROM (
    SELECT d.person_id, d.drug_exposure_start_date AS vax_date, mk.vax_type
    FROM drug_exposure d
    LEFT JOIN concept t ON t.concept_id = d.drug_type_concept_id
    LEFT JOIN makers mk ON mk.concept_id = d.drug_concept_id
    WHERE d.drug_concept_id IN (SELECT concept_id FROM current_members
                                WHERE concept_set_name = 'Respiratory virus vaccine products')
      AND d.drug_exposure_start_date > DATE '2018-12-20' AND d.drug_type_concept_id IS NOT NULL
      AND (t.concept_name IS NULL OR t.concept_name NOT IN ('Patient self-reported drug', 'Medication list entry',
                                                            'Claim record', 'Drug from order'))
    UNION ALL
    SELECT p.person_id, p.procedure_date, mk.vax_type FROM procedure_occurrence p
    JOIN makers mk ON mk.concept_id = p.procedure_concept_id
    WHERE p.procedure_date > DATE '2018-12-20')),
doses_same_day AS (
  SELECT person_id, vax_date, CASE WHEN count(DISTINCT vax_type) = 1 THEN min(vax_type) END AS vax_type
  FROM doses GROUP BY person_id, vax_date),
doses_spaced AS (
  SELECT person_id, vax_date, vax_type FROM (
    SELECT *, lag(vax_date) OVER (PARTITION BY person_id ORDER BY vax_date) AS prev FROM doses_same_day)
  WHERE prev IS NULL OR date_diff('day', prev, vax_date) >= 5),
dose_series AS (
  SELECT person_id,
         max(vax_date) FILTER (WHERE n = 1) AS vax_date_1, max(vax_type) FILTER (WHERE n = 1) AS vax_type_1,
         max(vax_date) FILTER (WHERE n = 2) AS vax_date_2, max(vax_type) FILTER (WHERE n = 2) AS vax_type_2,
         max(vax_date) FILTER (WHERE n = 3) AS vax_date_3, max(vax_type) FILTER (WHERE n = 3) AS vax_type_3,
         max(vax_date) FILTER (WHERE n = 4) AS vax_date_4, max(vax_type) FILTER (WHERE n = 4) AS vax_type_4,
         count(*)::BIGINT AS vaccine_txn
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY vax_date) AS n FROM doses_spaced)
  GROUP BY person_id HAVING count(*) <= 4),
dose_to_index AS (
  SELECT c.person_id, s.vaccine_txn,
         date_diff('day', greatest(s.vax_date_1, s.vax_date_2, s.vax_date_3, s.vax_date_4), c.covid_index)::INT
           AS vax_time_to_covid
  FROM cohort c LEFT JOIN dose_series s ON s.person_id = c.person_id
  WHERE c.person_id IN (SELECT person_id FROM person))"""

VISITS = f"""visits AS (
  SELECT c.person_id, coalesce(v.num_visits, 0)::BIGINT AS num_visits, v.max_visit_length, v.total_visit_length,
         date_diff('day', c.covid_index, v.last_end)::INT AS covid_index_to_last_visit_end,
         {months_to_as_of_sql('v.last_start')} AS months_from_last_visit,
         {months_to_as_of_sql('v.first_start')} AS months_from_first_visit
  FROM cohort c LEFT JOIN (
    SELECT person_id, count(DISTINCT visit_occurrence_id) AS num_visits, max(len)::INT AS max_visit_length,
           sum(len)::BIGINT AS total_visit_length, max(visit_end_date) AS last_end,
           max(visit_start_date) AS last_start, min(visit_start_date) AS first_start
    FROM (SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date, visit_end_date,
                 date_diff('day', visit_start_date, visit_end_date) AS len FROM visit_occurrence)
    GROUP BY person_id) v ON v.person_id = c.person_id)"""

OBSERVATION = f"""observation_periods AS (
  SELECT c.person_id, {months_to_as_of_sql('o.e')} AS months_from_observation_end,
         date_diff('day', c.covid_index, o.e)::INT AS covid_index_to_observation_end
  FROM cohort c LEFT JOIN (SELECT person_id, max(observation_period_end_date) AS e FROM observation_period
                           GROUP BY person_id) o ON o.person_id = c.person_id)"""

DEMOGRAPHICS = """demographics AS (
  SELECT person_id, coalesce(year_of_birth, 0) AS year_of_birth, coalesce(gender_concept_id, 0) AS gender_concept_id,
         coalesce(race_concept_id, 0) AS race_concept_id, coalesce(ethnicity_concept_id, 0) AS ethnicity_concept_id
  FROM person)"""

PROFILE = EPISODE_SUMMARY + ",\n" + DOSES.replace(CURRENT_MEMBERS + ",\n", "") + ",\n" + VISITS + ",\n" \
    + OBSERVATION + ",\n" + DEMOGRAPHICS + """,
profile AS (
  SELECT c.person_id, c.time_to_pasc,
         CASE WHEN c.split = 'train' THEN (c.time_to_pasc IS NOT NULL)::INT END AS pasc,
         coalesce(d.year_of_birth, 0) AS year_of_birth, coalesce(d.gender_concept_id, 0) AS gender_concept_id,
         coalesce(d.race_concept_id, 0) AS race_concept_id, coalesce(d.ethnicity_concept_id, 0) AS ethnicity_concept_id,
         coalesce(x.vaccine_txn, 0) AS vaccine_txn, coalesce(x.vax_time_to_covid, 0) AS vax_time_to_covid,
         coalesce(s.num_covid_episodes, 0) AS num_covid_episodes,
         coalesce(s.total_episode_length, 0) AS total_episode_length,
         coalesce(s.max_episode_length, 0) AS max_episode_length,
         coalesce(s.months_from_covid_index, 0) AS months_from_covid_index,
         coalesce(s.months_from_first_covid, 0) AS months_from_first_covid,
         coalesce(o.months_from_observation_end, 0) AS months_from_observation_end,
         coalesce(o.covid_index_to_observation_end, 0) AS covid_index_to_observation_end,
         coalesce(v.covid_index_to_last_visit_end, 0) AS covid_index_to_last_visit_end,
         coalesce(v.months_from_last_visit, 0) AS months_from_last_visit,
         coalesce(v.months_from_first_visit, 0) AS months_from_first_visit,
         coalesce(v.num_visits, 0) AS num_visits, coalesce(v.max_visit_length, 0) AS max_visit_length,
         coalesce(v.total_visit_length, 0) AS total_visit_length
  FROM cohort c
  LEFT JOIN demographics d ON d.person_id = c.person_id
  LEFT JOIN dose_to_index x ON x.person_id = c.person_id
  LEFT JOIN episode_summary s ON s.person_id = c.person_id
  LEFT JOIN observation_periods o ON o.person_id = c.person_id
  LEFT JOIN visits v ON v.person_id = c.person_id)"""

COMPLETENESS = ALIGNED + ",\n" + LABS + """,
counts AS (
  SELECT coalesce(e.person_id, l.person_id) AS person_id,
         coalesce(e.n_condition, 0) AS n_condition, coalesce(l.n_measurement, 0) AS n_measurement,
         coalesce(e.n_visit, 0) AS n_visit, coalesce(e.n_drug, 0) AS n_drug,
         coalesce(e.n_procedure, 0) AS n_procedure, coalesce(e.n_observation, 0) AS n_observation
  FROM (SELECT person_id,
               count(*) FILTER (WHERE date IS NOT NULL AND domain_id = 'Condition') AS n_condition,
               count(*) FILTER (WHERE date IS NOT NULL AND domain_id = 'Visit') AS n_visit,
               count(*) FILTER (WHERE date IS NOT NULL AND domain_id = 'Drug') AS n_drug,
               count(*) FILTER (WHERE date IS NOT NULL AND domain_id = 'Procedure') AS n_procedure,
               count(*) FILTER (WHERE date IS NOT NULL AND domain_id = 'Observation') AS n_observation
        FROM aligned GROUP BY person_id) e
  FULL JOIN (SELECT person_id, count(DISTINCT measurement_date) AS n_measurement FROM labs GROUP BY person_id) l
    ON l.person_id = e.person_id),
scores AS (
  SELECT *, round(1 - exp(-n_condition / 80.0), 3)::DECIMAL(12, 3) AS condition_score,
         round(1 - exp(-n_measurement / 10.0), 3)::DECIMAL(12, 3) AS measurement_score,
         round(1 - exp(-n_visit / 20.0), 3)::DECIMAL(12, 3) AS visit_score,
         round(1 - exp(-n_drug / 10.0), 3)::DECIMAL(12, 3) AS drug_score,
         round(1 - exp(-n_procedure / 10.0), 3)::DECIMAL(12, 3) AS procedure_score,
         round(1 - exp(-n_observation / 10.0), 3)::DECIMAL(12, 3) AS observation_score
  FROM counts),
completeness AS (
  SELECT person_id,
         round(0.3 * condition_score + 0.2 * measurement_score + 0.15 * visit_score + 0.125 * drug_score
               + 0.1 * procedure_score + 0.1 * observation_score, 3)::DOUBLE AS completeness_score,
         condition_score::DOUBLE AS condition_score, measurement_score::DOUBLE AS measurement_score,
         visit_score::DOUBLE AS visit_score, drug_score::DOUBLE AS drug_score,
         procedure_score::DOUBLE AS procedure_score, observation_score::DOUBLE AS observation_score,
         n_condition, n_measurement, n_visit, n_drug, n_procedure, n_observation
  FROM scores)"""
