"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables, and fits any model it
needs on its input documents. All but the last preserve the input columns. Null and empty texts have no language and
are dropped by the second stage at the latest, unless no row has a ``lang`` to train on. All five stages accept an
empty table.

Long texts are never truncated; only the last stage splits them into pieces. Duplicate rows are kept or dropped together
in the first two stages and deduplicated in the third, except those without a ``doc_id``. Extra columns pass unchanged
through the first four stages, regardless of their names, and are dropped by the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from loanlens.llm.language import filter_known_languages, fit_language_filters
from loanlens.llm.packing import split_documents, pack_pieces
from loanlens.llm.pii import SpanClassifier
from loanlens.llm.quality_classifier import QualityClassifier, filter_by_quality_score
from loanlens.llm.queries import read_table
from loanlens.llm.simhash import drop_near_duplicates
from loanlens.sources.readers import spread
from loanlens.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier rates as low quality. Keep all if there are no labels."""
    return filter_by_quality_score(
        spread(docs), QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column."""
    return filter_known_languages(docs, fit_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of SimHash fingerprints linked by a Hamming distance of up to 3."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``."""
    return (
        SpanClassifier.fit(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids``, their checksum and its position in a 2048-token sequence."""
    return pack_pieces(split_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
