"""Declared column types of the clinical extract.

Person and record ids are text, although they are made of digits: leading zeros and long numbers stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType, StructType

SCHEMAS = {
    "concept": (
        "concept_id BIGINT, concept_name STRING, domain_id STRING, vocabulary_id STRING, "
        "concept_class_id STRING, standard_concept STRING, concept_code STRING, valid_start_date DATE, "
        "valid_end_date DATE, invalid_reason STRING"),
    "concept_set_members": (
        "codeset_id BIGINT, concept_id BIGINT, concept_set_name STRING, is_most_recent_version BOOLEAN, "
        "version INT, concept_name STRING, archived BOOLEAN"),
    "bundle_pins": (
        "tag_name STRING, concept_set_name STRING, best_version_id BIGINT, added_to_bundle_at STRING, "
        "bundle_id STRING"),
    "person": (
        "person_id STRING, year_of_birth INT, month_of_birth INT, day_of_birth INT, birth_datetime TIMESTAMP, "
        "gender_concept_id BIGINT, race_concept_id BIGINT, ethnicity_concept_id BIGINT, "
        "gender_source_value STRING, location_id STRING, data_partner_id INT, is_age_90_or_older BOOLEAN"),
    "cohort": (
        "person_id STRING, covid_index DATE, pasc_code_after_four_weeks INT, pasc_code_prior_four_weeks INT, "
        "time_to_pasc INT, split STRING"),
    "condition_occurrence": (
        "condition_occurrence_id STRING, person_id STRING, condition_concept_id BIGINT, "
        "condition_start_date DATE, condition_end_date DATE, condition_start_datetime TIMESTAMP, "
        "condition_type_concept_id BIGINT, condition_status_source_value STRING, condition_source_value STRING, "
        "condition_concept_name STRING, visit_occurrence_id STRING, data_partner_id INT"),
    "drug_exposure": (
        "drug_exposure_id STRING, person_id STRING, drug_concept_id BIGINT, drug_exposure_start_date DATE, "
        "drug_exposure_end_date DATE, drug_type_concept_id BIGINT, quantity FLOAT, days_supply INT, refills INT, "
        "sig STRING, route_source_value STRING, lot_number STRING, drug_concept_name STRING, "
        "visit_occurrence_id STRING, data_partner_id INT"),
    "procedure_occurrence": (
        "procedure_occurrence_id STRING, person_id STRING, procedure_concept_id BIGINT, procedure_date DATE, "
        "procedure_datetime TIMESTAMP, quantity INT, procedure_type_concept_id BIGINT, "
        "procedure_source_value STRING, procedure_concept_name STRING, visit_occurrence_id STRING, "
        "data_partner_id INT"),
    "observation": (
        "observation_id STRING, person_id STRING, observation_concept_id BIGINT, observation_date DATE, "
        "value_as_number DOUBLE, value_as_string STRING, value_as_concept_id BIGINT, unit_source_value STRING, "
        "observation_concept_name STRING, data_partner_id INT"),
    "measurement": (
        "measurement_id STRING, person_id STRING, measurement_concept_id BIGINT, measurement_date DATE, "
        "measurement_datetime TIMESTAMP, value_as_number DOUBLE, value_as_concept_id BIGINT, "
        "unit_source_value STRING, range_low FLOAT, range_high FLOAT, measurement_source_value STRING, "
        "measurement_concept_name STRING, data_partner_id INT"),
    "visit_occurrence": (
        "visit_occurrence_id STRING, person_id STRING, visit_concept_id BIGINT, visit_start_date DATE, "
        "visit_end_date DATE, visit_start_datetime TIMESTAMP, care_site_id STRING, visit_source_value STRING, "
        "macrovisit_id STRING, macrovisit_start_date DATE, macrovisit_end_date DATE, visit_concept_name STRING, "
        "data_partner_id INT"),
    "observation_period": (
        "observation_period_id STRING, person_id STRING, observation_period_start_date DATE, "
        "observation_period_end_date DATE, period_type_concept_id BIGINT, data_partner_id INT"),
    "location": (
        "location_id STRING, city STRING, state STRING, zip STRING, county STRING, data_partner_id INT"),
    "note": (
        "note_id BIGINT, person_id STRING, note_date DATE, note_datetime TIMESTAMP, note_title STRING, "
        "note_type_concept_id BIGINT, visit_occurrence_id STRING, data_partner_id INT"),
    "note_nlp": (
        "note_nlp_id BIGINT, note_id BIGINT, note_nlp_concept_id BIGINT, lexical_variant STRING, "
        "term_exists BOOLEAN, term_temporal STRING, nlp_date DATE, data_partner_id INT"),
}


def declared(table: str) -> StructType | None:
    """The declared columns of a table, or None if the extract has no such table."""
    return StructType.fromDDL(SCHEMAS[table]) if table in SCHEMAS else None


def typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """The schema's columns, in its order and with its types, from columns of the same names in any order and case.

    A column that ``rows`` lacks is null, one that the schema lacks is left out.  Text in an integer column may be written
    as a decimal, such as 12.0; in a text column it stays as it is.  Text that is no value of the type becomes null.
    """
    present = {name.strip().lower(): name for name in rows.columns}
    kinds = dict(rows.dtypes)

    def column(name: str, kind) -> Column:
        found = present.get(name.lower())
        if found is None:
            return F.lit(None).cast(kind).alias(name)
        value = F.col("`" + found.replace("`", "``") + "`")
        if isinstance(kind, StringType) or kinds[found] != "string":
            return value.cast(kind).alias(name)
        value = F.btrim(value)
        if isinstance(kind, (ByteType, ShortType, IntegerType, LongType)):
            value = F.regexp_replace(value, r"\.0*$", "")
        return value.try_cast(kind).alias(name)

    return rows.select(*[column(field.name, field.dataType) for field in schema])
