"""Training set preparation and caching, and the trained model used to score loans."""

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanlens.model.features import FeatureEncoder
from loanlens.model.logistic import (
    CONVERGENCE_MAX_ITER,
    ClassMoments,
    LinearModel,
    Penalty,
    unpack_features,
    assemble_features,
    fit_logistic,
    repartition_if_needed,
)
from loanlens.operators.curves import STANDARD_THRESHOLD, Curve, threshold_prediction
from loanlens.operators.sampling import filter_labelled
from loanlens.schema import FEATURES
from loanlens.sources import filesystem
from loanlens.sources.stored import VersionedFolder

_MODEL_FILE = "model.json"
_DICTIONARY_FOLDER = "category_ranks"


class TrainingSet:
    """Labelled feature vectors, their per-class moments, and the encoder that produced them."""

    def __init__(self, encoder: FeatureEncoder, vectors_df: DataFrame):
        self.encoder = encoder
        self.vectors = vectors_df
        self.moments = ClassMoments.of(vectors_df)

    @cached_property
    def rows(self) -> DataFrame:
        """The training data with one column per feature."""
        return unpack_features(self.vectors)

    def fit(
        self,
        penalty: Penalty = Penalty(),
        max_iterations: int = CONVERGENCE_MAX_ITER,
        balanced: bool = True,
    ) -> LinearModel:
        return fit_logistic(
            self.vectors, self.moments, penalty, max_iterations, balanced
        )

    def tune_threshold(self, model: LinearModel) -> float:
        """Return the probability threshold that maximises class-weighted F1 on the training data."""
        return (
            Curve.of(self.rows.select("label", model.probability().alias("score")))
            .best_f1()
            .first()
            .threshold
        )


def cached_training_set(
    loans_df: DataFrame, keep: Sequence[str] = (), encoder: FeatureEncoder | None = None
) -> AbstractContextManager[TrainingSet]:
    """Encode the labelled loans and cache them for reuse by every fit in the ``with`` block."""
    encoder = encoder or FeatureEncoder.fit(loans_df)
    return cached_set(encoder, encode_labelled(loans_df, encoder, keep), loans_df, keep)


@contextmanager
def cached_set(
    encoder: FeatureEncoder,
    rows: DataFrame,
    source: DataFrame,
    keep: Sequence[str] = (),
) -> Iterator[TrainingSet]:
    """Cache the encoded ``rows``, at most one per ``source`` row, for the duration of the ``with`` block.

    Caching preserves lineage, so partitions on a lost executor are recomputed.
    """
    vectors_df = assemble_features(
        repartition_if_needed(rows, source), [*keep, "label"]
    ).persist()
    try:
        yield TrainingSet(encoder, vectors_df)
    finally:
        vectors_df.unpersist()


def encode_labelled(
    loans_df: DataFrame, encoder: FeatureEncoder, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, ``label`` and encoded features of the labelled loans."""
    return encoder.transform(filter_labelled(loans_df), [*keep, "label"]).drop(
        "n_filled", "n_unranked"
    )


@dataclass(frozen=True)
class DefaultModel:
    """A trained loan default model: imputation modes, category ranks, coefficients and the decision threshold."""

    encoder: FeatureEncoder
    linear: LinearModel
    threshold: float = STANDARD_THRESHOLD

    @classmethod
    def train(
        cls, loans_df: DataFrame, penalty: Penalty = Penalty(), tune: bool = True
    ) -> "DefaultModel":
        """Fit to convergence. If ``tune`` is set, the threshold maximises class-weighted F1; otherwise it is 0.5."""
        with cached_training_set(loans_df) as training_set:
            model = training_set.fit(penalty)
            return cls(
                training_set.encoder,
                model,
                training_set.tune_threshold(model) if tune else STANDARD_THRESHOLD,
            )

    def score(
        self, loans_df: DataFrame, keep: Sequence[str] = ("loan_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``probability``, ``threshold`` and ``prediction`` per row. Supports streaming."""
        scored_df = self.encoder.transform(loans_df, keep).select(
            *keep, self.linear.probability().alias("probability")
        )
        return scored_df.withColumns(
            {
                "threshold": lit(self.threshold),
                "prediction": threshold_prediction(col("probability"), self.threshold),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically save the model as the latest version at ``path``."""
        payload = {
            "features": FEATURES,
            "modes": self.encoder.modes,
            "n_ranked": self.encoder.n_ranked,
            "short_lists": self.encoder.short_lists,
            "linear": asdict(self.linear),
            "threshold": self.threshold,
        }
        with VersionedFolder(spark, path).commit() as folder:
            if self.encoder.dictionary is not None:
                self.encoder.dictionary.write.parquet(
                    filesystem.join(folder, _DICTIONARY_FOLDER)
                )
            filesystem.write_text(
                spark,
                filesystem.join(folder, _MODEL_FILE),
                json.dumps(payload, indent=1),
            )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return VersionedFolder(spark, path).latest() is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultModel":
        """Load the latest model version saved at ``path``."""
        version = VersionedFolder(spark, path).latest()
        if version is None:
            raise FileNotFoundError(f"no model is saved at {path}")
        payload = json.loads(
            filesystem.read_text(spark, filesystem.join(version.path, _MODEL_FILE))
        )
        if tuple(payload["features"]) != FEATURES:
            raise ValueError(f"the model at {path} was trained on other features")
        dictionary_path = filesystem.join(version.path, _DICTIONARY_FOLDER)
        dictionary_df = (
            spark.read.parquet(dictionary_path)
            if filesystem.exists(spark, dictionary_path)
            else None
        )
        encoder = FeatureEncoder(
            payload["modes"], payload["n_ranked"], payload["short_lists"], dictionary_df
        )
        return cls(encoder, LinearModel(**payload["linear"]), payload["threshold"])
