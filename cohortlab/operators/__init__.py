"""DataFrame operators of the cohort workflow, grouped by stage."""
