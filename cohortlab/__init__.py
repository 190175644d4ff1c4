"""cohortlab: longitudinal cohort analytics and risk prediction on Spark.

The library turns raw clinical extracts (a vocabulary, versioned code sets,
persons, a labelled cohort and event tables) into a per-person event timeline,
index-date-relative features, concept screening scores, MLlib risk models,
explanations and day-by-day risk tables.  Every operator is a function from
DataFrames to DataFrames, so each job stays distributed from input to result.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
