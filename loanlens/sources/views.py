"""SQL queries over loan tables using temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.loans import tenure_sql
from loanlens.functions.numbers import number_sql


def register_functions(spark: SparkSession) -> None:
    """Register the library's string parsers for use in SQL: ``loan_number(text)`` and ``loan_tenure(text)``.

    They are SQL UDFs, which Spark inlines into the query plan.
    """
    definitions = (
        ("loan_number", "DOUBLE", number_sql("text")),
        ("loan_tenure", "INT", tenure_sql("text")),
    )
    for name, return_type, body in definitions:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS {return_type} RETURN {body}"
        )


def query_views(df: DataFrame, table_name: str, views: Mapping[str, str]) -> DataFrame:
    """Register ``df`` as ``table_name``, create ``views`` in order, and return the last one.

    Each statement may reference the table and any earlier view. The views remain in the session for further queries,
    and Spark plans a chain of them as a single query.
    """
    spark = df.sparkSession
    register_functions(spark)
    df.createOrReplaceTempView(table_name)
    result = df
    for view_name, statement in views.items():
        result = spark.sql(statement)
        result.createOrReplaceTempView(view_name)
    return result
