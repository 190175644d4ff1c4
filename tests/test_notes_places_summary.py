"""Hand-worked cases for note events, postal codes and the summary of contributions. All rows are made up."""

import datetime
from cohortlab.operators.events import events_from_notes
from cohortlab.operators.profile import location_zip


def test_postal_codes_need_the_whole_text(spark):
    person = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None)], "person_id string, location_id string")
    places = spark.createDataFrame([("1", "345 area"), ("1", " 12345 "), ("2", "12345-6789")], "location_id string, zip string")
    assert {r.person_id: r.zip_id for r in location_zip(person, places).collect()} == {"a": 12345, "b": 0, "c": 0}


def test_denied_terms_are_no_events(spark):
    note = spark.createDataFrame([(1, "a", datetime.date(2021, 1, 2))] * 2, "note_id long, person_id string, note_date date")
    terms = spark.createDataFrame([(1, 10, True), (1, 11, False), (1, 12, None), (2, 13, True)], "note_id long, note_nlp_concept_id long, term_exists boolean")
    assert sorted(r.concept_id for r in events_from_notes(note, terms).collect()) == [10, 12]
