"""Schemas and column groups for the loan export."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of the export, in file order.
LOAN_COLUMNS = (
    "loan_id",
    "user_id",
    "total_loan",
    "year_of_loan",
    "interest",
    "monthly_payment",
    "class",
    "sub_class",
    "work_type",
    "employer_type",
    "industry",
    "work_year",
    "house_exist",
    "house_loan_status",
    "censor_status",
    "marriage",
    "offsprings",
    "issue_date",
    "use",
    "post_code",
    "region",
    "debt_loan_ratio",
    "del_in_18month",
    "scoring_low",
    "scoring_high",
    "pub_dero_bankrup",
    "early_return",
    "early_return_amount",
    "early_return_amount_3mon",
    "recircle_b",
    "recircle_u",
    "initial_list_status",
    "earlies_credit_line",
    "earlies_credit_mon",
    "title",
    "policy_code",
    "f0",
    "f1",
    "f2",
    "f3",
    "f4",
    "f5",
    "is_default",
)
ID_COLUMNS = ("loan_id", "user_id")
AMOUNT = "total_loan"
OUTCOME = "is_default"

# Numeric and categorical inputs to the loan default model, in feature vector order.
MEASURES = (
    "total_loan",
    "year_of_loan",
    "interest",
    "monthly_payment",
    "house_exist",
    "house_loan_status",
    "marriage",
    "offsprings",
    "use",
    "region",
    "debt_loan_ratio",
    "del_in_18month",
    "scoring_low",
    "recircle_b",
    "recircle_u",
    "f0",
    "f1",
    "f2",
    "f3",
    "f4",
    "f5",
)
CATEGORIES = ("work_type", "class", "employer_type", "industry")
TENURE = "tenure"
NUMERIC_FEATURES = (*MEASURES, TENURE)
FEATURES = (*MEASURES, *CATEGORIES, TENURE)
FEATURE_SOURCES = (*MEASURES, *CATEGORIES, "work_year")

# Numeric columns excluded from the model: near-duplicates of a feature, constants, or values that are unavailable
# at prediction time (data leakage).
EXCLUDED_MEASURES = (
    "scoring_high",
    "pub_dero_bankrup",
    "early_return",
    "early_return_amount",
    "early_return_amount_3mon",
    "initial_list_status",
    "policy_code",
)

# String columns that hold categorical codes rather than free text.
CODED_COLUMNS = (
    "work_type",
    "class",
    "sub_class",
    "employer_type",
    "industry",
    "work_year",
    "censor_status",
)

LOAN_SCHEMA = StructType(
    [
        StructField(name, LongType() if name in ID_COLUMNS else StringType())
        for name in LOAN_COLUMNS
    ]
)

# Timestamps are in UTC. Reading them as TIMESTAMP_NTZ keeps results independent of the session time zone.
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("recorded_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *LOAN_SCHEMA.fields,
    ]
)

SCORE_SCHEMA = StructType(
    [
        StructField("loan_id", LongType()),
        StructField("model_name", StringType()),
        StructField("scored_at", TimestampNTZType()),
        StructField("industry", StringType()),
        StructField("score", DoubleType()),
        StructField("is_default", IntegerType()),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)
