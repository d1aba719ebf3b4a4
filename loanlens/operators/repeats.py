"""Duplicate loan detection. Reports do not deduplicate, so these checks measure the impact of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct, to_json

from loanlens.functions.text import quote_identifier
from loanlens.operators.counting import count_by
from loanlens.operators.joins import lookup_join
from loanlens.sources.workspace import materialize


def _content_columns(loans: DataFrame) -> list[str]:
    return [quote_identifier(name) for name in loans.columns if name != "loan_id"]


def find_duplicate_loans(loans: DataFrame) -> DataFrame:
    """Return loans that match one with a smaller id on all other columns, with ``first_loan_id`` and ``n_copies``.

    Only a digest of each row is shuffled, and each duplicate is joined to the smallest id in its group rather than
    to every other duplicate.
    """
    digest = sha2(to_json(struct(*_content_columns(loans))), 256).alias("digest")
    digests = materialize(
        loans.filter(col("loan_id").isNotNull()).select("loan_id", digest), "digests"
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("loan_id").alias("first_loan_id"), count("*").alias("n_copies")
    )
    duplicate_groups = materialize(
        digest_groups.filter(col("n_copies") > 1), "repeated"
    )
    duplicates = lookup_join(
        digests, duplicate_groups, ["digest"], "inner", from_files=True
    )
    return duplicates.filter(col("loan_id") != col("first_loan_id")).drop("digest")


def count_export_conflicts(loans: DataFrame) -> DataFrame:
    """Per ``column_name``, count the duplicated loan ids and those with conflicting values. Null counts as a value.

    Duplicates are found by id alone. Only the min and max hash of each column are kept per id, so the aggregation
    state has a fixed size regardless of row count or string length.
    """
    columns = _content_columns(loans)
    loans_with_id = loans.filter(col("loan_id").isNotNull())
    duplicate_ids = materialize(
        count_by(loans_with_id, "loan_id").filter(col("n") > 1).drop("n"),
        "repeated-ids",
    )
    duplicates = lookup_join(loans_with_id, duplicate_ids, ["loan_id"], "left_semi")
    hashes = duplicates.selectExpr(
        "loan_id", *[f"xxhash64({name}, {name} IS NULL) AS {name}" for name in columns]
    )
    conflicts = hashes.groupBy("loan_id").agg(
        *[expr(f"min({name}) < max({name}) AS {name}") for name in columns]
    )
    counts = conflicts.selectExpr(
        "count(*) AS n_repeated", *[f"count_if({name}) AS {name}" for name in columns]
    )
    unpivoted = counts.unpivot("n_repeated", None, "column_name", "n_conflicting")
    return unpivoted.select("column_name", "n_repeated", "n_conflicting")
