"""What the preparation writes for the concept model."""

import os

from cohortlab.jobs.modeling import ConceptModel


def test_concept_matrix_takes_profiles_from_one_table_and_writes_no_lab_log(spark, data_root):
    cm = ConceptModel(spark, os.path.join(data_root, "sf0.001"))
    cm.prep.ws.root, cm.ws.root = cm.prep.ws.root + "_fresh", cm.ws.root + "_fresh"
    rows = {split: cm.matrix(split).count() for split in ("train", "holdout")}
    assert cm.prep.ws.table("profiles", lambda: None).count() == sum(rows.values()) > 0
    assert not cm.prep.ws.done("labs_train") and not cm.prep.ws.done("labs_holdout")
