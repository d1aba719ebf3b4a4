"""Predefined queries that run each operator with its standard settings on a full table from a Parquet directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from loanlens.llm.chat import compute_conversation_digests, format_conversations
from loanlens.llm.embedding_dedup import find_embedding_duplicates
from loanlens.llm.expressions import fold, text_or_empty
from loanlens.llm.language import fit_language_filters
from loanlens.llm.negatives import mine_hard_negatives
from loanlens.llm.packing import split_documents, pack_pieces
from loanlens.llm.perplexity import score_documents
from loanlens.llm.phrases import mine_phrases, top_phrases
from loanlens.llm.pieces import PieceCodec
from loanlens.llm.pii import SpanClassifier, format_spans
from loanlens.llm.pii_labelers import BASE_KINDS
from loanlens.llm.quality_classifier import QualityClassifier
from loanlens.llm.quality_rules import apply_quality_rules
from loanlens.llm.simhash import find_near_duplicate_groups
from loanlens.llm.tokens import count_tokens
from loanlens.sources.readers import spread, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations and compute digests of the turns and training text parsed back from the output."""
    return compute_conversation_digests(format_conversations(turns))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = PieceCodec(spark)
    decoded = codec.decode(codec.encode(_read_texts(spark, data_dir)))
    round_trips = col("decoded") == text_or_empty()
    return decoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    return count_tokens(_read_texts(spark, data_dir)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2048-token sequences, with a checksum of its token ids."""
    pieces = split_documents(_read_texts(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    held_out = fold(4).eqNullSafe(2)
    filters = fit_language_filters(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return filters.identify(_read_texts(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. A fifth of the documents are held out from training."""
    held_out = fold(5).eqNullSafe(0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    classifier = QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)
    return classifier.score(_read_texts(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, boilerplate line count, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source", "clean_text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by fixed patterns."""
    docs = _read_texts(spark, data_dir)
    with_spans = SpanClassifier.fit(docs).find(docs)
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return with_spans.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log probability and perplexity. A fifth are held out from training."""
    scores = score_documents(
        _read_texts(spark, data_dir), is_training=~fold(5).eqNullSafe(1)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select(
        "doc_id", (~col("is_training")).alias("held_out"), *metric_cols
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine training triples for 1% of the vectors: five positives per anchor and five hard negatives per positive."""
    return mine_hard_negatives(embeddings, is_anchor=col("vec_id") % 100 == 0)


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For 1% of the vectors, return the top same-label matches and the other-label rows that rank just below them."""
    return hard_negatives(read_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language."""
    return top_phrases(
        mine_phrases(
            spread(read_table(spark, data_dir, "documents").select("lang", "text"))
        )
    )
