"""Declared schemas of the input tables.

Every reader applies these instead of inferring types, so a file with a
missing or extra column fails at read time rather than deep inside a job.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


APPLICATIONS = _schema(
    ("application_id", LongType()),
    ("customer_id", LongType()),
    ("applied_at", TimestampType()),
    ("channel", StringType()),
    ("income", DoubleType()),
    ("dti", DoubleType()),
    ("bureau_score", DoubleType()),
    ("tenure", DoubleType()),
    ("amount", DoubleType()),
    ("defaulted", IntegerType()),
)

LOAN_ACCOUNTS = _schema(
    ("loan_id", LongType()),
    ("customer_id", LongType()),
    ("application_id", LongType()),
    ("opened_on", DateType()),
    ("principal", DoubleType()),
    ("product", StringType()),
    ("term_months", IntegerType()),
    ("branch", StringType()),
    ("status", StringType()),
)

REPAYMENTS = _schema(
    ("payment_id", LongType()),
    ("loan_id", LongType()),
    ("paid_on", DateType()),
    ("paid", DoubleType()),
    ("days_late", LongType()),
    ("channel", StringType()),
    ("loaded_at", TimestampType()),
    ("memo", StringType()),
)

SCORE_LOG = _schema(
    ("score_id", LongType()),
    ("application_id", LongType()),
    ("model_name", StringType()),
    ("scored_at", TimestampType()),
    ("pd", DoubleType()),
)

MACRO_SERIES = _schema(
    ("series_id", LongType()),
    ("region_code", StringType()),
    ("indicator", StringType()),
    ("period", LongType()),
    ("value", DoubleType()),
    ("revision", IntegerType()),
    ("published_at", TimestampType()),
)

READING_ARRAYS = _schema(
    ("reading_id", LongType()),
    ("station", StringType()),
    ("taken_on", DateType()),
    ("temps_f", ArrayType(DoubleType(), True)),
    ("codes", ArrayType(LongType(), True)),
    ("previous_codes", ArrayType(LongType(), True)),
)

NUMBER_REQUESTS = _schema(
    ("request_id", LongType()),
    ("submitted_at", TimestampType()),
    ("entered", StringType()),
)

TREE_NODES = _schema(
    ("node_key", LongType()),
    ("model_name", StringType()),
    ("unit", StringType()),
    ("tree_id", IntegerType()),
    ("node_id", IntegerType()),
    ("feature", StringType()),
    ("threshold", DoubleType()),
    ("left_node", IntegerType()),
    ("right_node", IntegerType()),
    ("leaf_value", DoubleType()),
    ("cover", DoubleType()),
    ("tree_weight", DoubleType()),
    ("base_margin", DoubleType()),
)

SCHEMAS = {
    "applications": APPLICATIONS,
    "loan_accounts": LOAN_ACCOUNTS,
    "repayments": REPAYMENTS,
    "score_log": SCORE_LOG,
    "macro_series": MACRO_SERIES,
    "reading_arrays": READING_ARRAYS,
    "number_requests": NUMBER_REQUESTS,
    "tree_nodes": TREE_NODES,
}

# The five applicant features, in the order models and attributions use.
FEATURES = ("income", "dti", "bureau_score", "tenure", "amount")
