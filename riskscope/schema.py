"""Declared schemas of the source tables and the shared model record."""

from pyspark.sql import types as T

SUBJECTS = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("marital_status_id", T.IntegerType()),
    T.StructField("residence_id", T.IntegerType()),
    T.StructField("registered_at", T.TimestampNTZType()),
])

CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("classification", T.StringType()),
    T.StructField("theme_id", T.IntegerType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
])

REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

AREA_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("score_parent_id", T.LongType()),
    T.StructField("life_area_id", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

INTERVENTION_OPTIONS = T.StructType([
    T.StructField("option_id", T.IntegerType()),
    T.StructField("option_name", T.StringType()),
    T.StructField("is_inactive", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# The outcome export, columns in export order; birth_date is free text as exported.
OUTCOME_HISTORY = T.StructType([
    T.StructField("option_id", T.IntegerType()),
    T.StructField("parent_intervention_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("marital_status_id", T.IntegerType()),
    T.StructField("residence_id", T.IntegerType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("classification", T.StringType()),
    T.StructField("theme_id", T.IntegerType()),
    T.StructField("score_parent_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("problem_option_id", T.IntegerType()),
    T.StructField("goal_reached", T.IntegerType()),
    T.StructField("reoffended", T.StringType()),
])

SOURCE_SCHEMAS = {
    "subjects": SUBJECTS,
    "cases": CASES,
    "reports": REPORTS,
    "area_scores": AREA_SCORES,
    "intervention_options": INTERVENTION_OPTIONS,
    "outcome_history": OUTCOME_HISTORY,
}

# The eleven columns of a candidate row: option paired with a subject's case score.
CANDIDATE_COLUMNS = (
    "option_id", "subject_id", "gender", "birth_date", "marital_status_id", "residence_id",
    "case_id", "classification", "theme_id", "score_parent_id", "score",
)

# The thirteen columns shared by loaded history and what-if rows, in union order.
MODEL_COLUMNS = CANDIDATE_COLUMNS + ("goal_reached", "reoffended")

MODEL_TYPES = {
    "option_id": T.IntegerType(),
    "subject_id": T.LongType(),
    "gender": T.StringType(),
    "birth_date": T.DateType(),
    "marital_status_id": T.IntegerType(),
    "residence_id": T.IntegerType(),
    "case_id": T.LongType(),
    "classification": T.StringType(),
    "theme_id": T.IntegerType(),
    "score_parent_id": T.LongType(),
    "score": T.IntegerType(),
    "goal_reached": T.IntegerType(),
    "reoffended": T.StringType(),
    "age": T.IntegerType(),
}

# Model inputs: eight categories one-hot/nominal encoded, then two numbers, in vector order.
CATEGORICAL_INPUTS = (
    "option_id", "gender", "marital_status_id", "residence_id", "classification", "theme_id",
    "score_parent_id", "score",
)
NUMERIC_INPUTS = ("goal_reached", "age")
FEATURE_INPUTS = CATEGORICAL_INPUTS + NUMERIC_INPUTS
FEATURES_COL = "features"  # the encoded inputs as one vector

# Outcome labels: reoffended ("Ja") and did not reoffend ("Nee").
LABEL_YES = "Ja"
LABEL_NO = "Nee"
