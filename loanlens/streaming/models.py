"""Streaming jobs for model scoring, monitoring and incremental updates."""

import json
from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from loanlens.functions.loans import label
from loanlens.model.incremental import ReferenceModel, OutcomeSums
from loanlens.model.logistic import LinearModel
from loanlens.model.training import (
    DefaultModel,
    TrainingSet,
    cached_set,
    cached_training_set,
)
from loanlens.operators.corrections import (
    VERSION_COLUMNS,
    with_null_version_columns,
    get_latest_versions,
    compute_signed_deltas,
)
from loanlens.operators.curves import (
    STANDARD_THRESHOLD,
    confusion_counts,
    threshold_prediction,
    filter_valid_scores,
    with_accuracy,
)
from loanlens.operators.joins import null_safe_join
from loanlens.schema import (
    FEATURE_SOURCES,
    FEATURES,
    FEED_SCHEMA,
    OUTCOME,
    SCORE_SCHEMA,
)
from loanlens.sources import filesystem
from loanlens.sources.keyed_files import write_keyed
from loanlens.sources.readers import read_loans, spread, table_path
from loanlens.sources.stored import UpsertTable, VersionedFolder
from loanlens.sources.workspace import (
    materialize,
    scratch_path,
    create_small_df,
    temporary_scratch,
)
from loanlens.streaming.runner import (
    Pace,
    StoredStream,
    append_to_table,
    upsert_to_table,
    start,
    read_parquet_stream,
)
from loanlens.streaming.state import deduplicate_messages

# Drift is the typical change in a loan's log odds. Above this limit the model is refitted instead of updated incrementally.
MAX_DRIFT = 0.5

# Schema of the encoded loan versions stored by RefreshedModel.
_ROW_SCHEMA = (
    "loan_id long, recorded_at timestamp_ntz, message_id long, label int, "
    + ", ".join(f"{name} double" for name in FEATURES)
)


def follow_default_scores(
    spark: SparkSession,
    export_path: str,
    feed_path: str,
    output_path: str,
    pace: Pace = Pace(),
) -> StoredStream:
    """Append a default probability and a prediction for every message, exactly once.

    The model is loaded from ``<output_path>/model``. If none exists, the first run trains one on the
    export with a threshold of 0.5; every restart then scores with that same model.
    """
    model_path = filesystem.join(output_path, "model")
    if not DefaultModel.is_saved(spark, model_path):
        DefaultModel.train(spread(read_loans(spark, export_path)), tune=False).save(
            spark, model_path
        )
    messages = read_parquet_stream(spark, feed_path, FEED_SCHEMA, pace)
    scores = (
        DefaultModel.load(spark, model_path)
        .score(messages, ["message_id", "loan_id"])
        .drop("threshold")
    )
    return append_to_table(deduplicate_messages(scores), output_path, pace)


def follow_monthly_accuracy(
    spark: SparkSession,
    scores_path: str,
    output_path: str,
    pace: Pace = Pace(),
    threshold: float = STANDARD_THRESHOLD,
) -> StoredStream:
    """Maintain monthly confusion counts and accuracy for each rating model. Late scores are never dropped."""
    scores = filter_valid_scores(
        read_parquet_stream(spark, scores_path, SCORE_SCHEMA, pace)
    )
    predictions = scores.withColumns(
        {
            "prediction": threshold_prediction(col("score"), threshold),
            "month": trunc(col("scored_at").cast("date"), "month"),
        }
    )
    keys = ["model_name", "month"]
    return upsert_to_table(
        with_accuracy(confusion_counts(predictions, keys)), keys, output_path, pace
    )


class RefreshedModel:
    """A loan default model that is updated incrementally from the feed and persisted under one path.

    ``anchor`` stores the initial model, the encoded export and its outcome sums. ``updates`` stores the latest
    loan versions from the feed, committed together with the reference model (the anchor) and the sums after each
    batch. A batch needs one lookup of the rows it supersedes and an aggregation over the changed rows. The
    reference model is refitted on the current portfolio only when drift exceeds ``max_drift``, beyond which
    the sums are no longer accurate.
    """

    def __init__(self, spark: SparkSession, path: str, max_drift: float = MAX_DRIFT):
        self.spark = spark
        self.max_drift = max_drift
        self._anchors = VersionedFolder(spark, filesystem.join(path, "anchor"))
        schema = StructType.fromDDL(_ROW_SCHEMA)
        self._ledger = UpsertTable(
            spark, filesystem.join(path, "updates"), ["loan_id"], schema
        )

    def train_once(self, export_path: str) -> None:
        """Train the initial reference model on the export, unless a previous run already did."""
        if self._anchors.latest() is not None:
            return
        loans = spread(read_loans(self.spark, export_path))
        with cached_training_set(
            loans, keep=["loan_id"]
        ) as training_set, self._anchors.commit() as version_dir:
            anchor, sums = _fit_baseline(training_set)
            DefaultModel(training_set.encoder, anchor.linear).save(
                self.spark, filesystem.join(version_dir, "model")
            )
            export_df = with_null_version_columns(
                training_set.rows, ["label", *FEATURES]
            )
            write_keyed(export_df, ["loan_id"], filesystem.join(version_dir, "rows"))
            self._write_state(version_dir, anchor, sums)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Update the model with a micro-batch, adding its outcomes and retracting the versions they supersede."""
        if self._ledger.versions.has(batch_id):
            return
        encoder, (anchor, sums) = self._first_model.encoder, self._state()
        export_df = self.spark.read.schema(_ROW_SCHEMA).parquet(
            filesystem.join(self._anchors.latest().path, "rows")
        )
        latest_df = get_latest_versions(
            messages, [*FEATURE_SOURCES, OUTCOME]
        ).withColumn("label", label())
        with temporary_scratch(self.spark):
            encoded_df = encoder.transform(
                latest_df, ["loan_id", *VERSION_COLUMNS, "label"]
            )
            incoming_df = materialize(encoded_df.select(export_df.columns), "incoming")
            upserts_df, deltas_df = compute_signed_deltas(
                incoming_df, self._ledger, export_df
            )
            sums += anchor.summarise(deltas_df)
            if min(sums.counts) > 0 and anchor.adjust(sums).drift > self.max_drift:
                anchor, sums = self._fit_again(export_df, upserts_df)
            with self._ledger.upserting(upserts_df, batch_id) as version_dir:
                self._write_state(version_dir, anchor, sums)

    def current(self) -> DefaultModel:
        """Return the up-to-date model for scoring."""
        anchor, sums = self._state()
        adjustment = anchor.adjust(sums)
        return replace(
            self._first_model, linear=adjustment.linear, threshold=adjustment.threshold
        )

    def describe(self) -> DataFrame:
        """Return each term's initial and current coefficient, with the threshold, F1, drift and loan counts."""
        initial_model, (anchor, sums) = self._first_model.linear, self._state()
        adjustment = anchor.adjust(sums)
        counts = sums.counts
        terms = zip(
            [*FEATURES, "intercept"],
            [*initial_model.coefficients, initial_model.intercept],
            [*adjustment.linear.coefficients, adjustment.linear.intercept],
            strict=True,
        )
        metrics = (
            adjustment.threshold,
            adjustment.f1,
            adjustment.drift,
            counts.n_rows,
            counts.n_default,
        )
        schema = (
            "term string, trained_coefficient double, coefficient double, "
            "threshold double, f1 double, drift double, n_rows long, n_default long"
        )
        return create_small_df(
            self.spark, [(*term, *metrics) for term in terms], schema
        )

    def _fit_again(
        self, export_df: DataFrame, upserts_df: DataFrame
    ) -> tuple[ReferenceModel, OutcomeSums]:
        portfolio_df = export_df
        for updates_df in (self._ledger.read(), upserts_df):
            portfolio_df = null_safe_join(
                portfolio_df, updates_df.select("loan_id"), ["loan_id"], "left_anti"
            ).unionByName(updates_df)
        labelled_df = materialize(
            portfolio_df.filter(col("label").isNotNull()).select("label", *FEATURES),
            "book",
        )
        with cached_set(
            self._first_model.encoder, labelled_df, source=labelled_df
        ) as training_set:
            return _fit_baseline(training_set)

    @cached_property
    def _first_model(self) -> DefaultModel:
        version = self._anchors.latest()
        if version is None:
            raise FileNotFoundError(
                f"no model has been trained at {self._anchors.path}"
            )
        return DefaultModel.load(self.spark, filesystem.join(version.path, "model"))

    def _state(self) -> tuple[ReferenceModel, OutcomeSums]:
        """Load the current reference model and the outcome sums over the latest versions of all labelled loans."""
        version = self._ledger.versions.latest() or self._anchors.latest()
        if version is None:
            raise FileNotFoundError(
                f"no model has been trained at {self._anchors.path}"
            )
        state = json.loads(
            filesystem.read_text(
                self.spark, filesystem.join(version.path, "state.json")
            )
        )
        return ReferenceModel(
            LinearModel(**state["linear"]), state["means"]
        ), OutcomeSums.from_flat(state["sums"])

    def _write_state(
        self, version_dir: str, anchor: ReferenceModel, sums: OutcomeSums
    ) -> None:
        state = {
            "linear": asdict(anchor.linear),
            "means": anchor.means,
            "sums": sums.flat().tolist(),
        }
        filesystem.write_text(
            self.spark, filesystem.join(version_dir, "state.json"), json.dumps(state)
        )


def _fit_baseline(training_set: TrainingSet) -> tuple[ReferenceModel, OutcomeSums]:
    anchor = ReferenceModel(training_set.fit(), training_set.moments.mean().tolist())
    return anchor, anchor.summarise(training_set.rows.withColumn("sign", lit(1)))


def follow_model_refresh(
    spark: SparkSession,
    export_path: str,
    feed_path: str,
    output_path: str,
    pace: Pace = Pace(),
    max_drift: float = MAX_DRIFT,
) -> StoredStream:
    """Incrementally update the default model and its threshold as outcomes and corrections arrive.

    ``RefreshedModel(spark, output_path).current()`` returns the latest model for scoring at any time.
    """
    model = RefreshedModel(spark, output_path, max_drift)
    model.train_once(export_path)
    writer = read_parquet_stream(
        spark, feed_path, FEED_SCHEMA, pace
    ).writeStream.foreachBatch(model.apply)
    return StoredStream(start(spark, writer, output_path, pace), model.describe)


def stream_default_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed and return every message's score from a model trained on the loan records."""
    export_path = table_path(data_dir, "loan_records")
    feed_path = table_path(data_dir, "loan_feed")
    return follow_default_scores(
        spark, export_path, feed_path, scratch_path(spark, "score-stream")
    ).finish()


def stream_monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all backtest scores and return each rating model's monthly accuracy."""
    scores_path = table_path(data_dir, "backtest_scores")
    return follow_monthly_accuracy(
        spark, scores_path, scratch_path(spark, "accuracy-stream")
    ).finish()


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed and return the default model's initial and updated coefficients and its threshold."""
    export_path = table_path(data_dir, "loan_records")
    feed_path = table_path(data_dir, "loan_feed")
    return follow_model_refresh(
        spark, export_path, feed_path, scratch_path(spark, "model-stream")
    ).finish()
