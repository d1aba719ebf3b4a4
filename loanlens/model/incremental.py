"""Incremental updates to the loan default model from additive statistics over the loan book.

Every labelled loan contributes its gradient and Hessian at the *reference model*, the result of the last full training.
Contributions are additive, so new outcomes can be added and corrected ones retracted exactly, in any order. One
Newton step on the sums then closely approximates retraining on the full current loan book.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from loanlens.model.logistic import LinearModel, Penalty
from loanlens.model.newton import (
    unstandardise_coefficients,
    compute_gradient_and_hessian,
    newton_step,
    probabilities,
    standardise,
)
from loanlens.operators.sampling import ClassCounts
from loanlens.schema import FEATURES

# Loans are also binned by the reference model's probability. The histogram is used to select a new threshold.
_NUM_BINS = 256
_NUM_PARAMS = len(FEATURES) + 1
_SHAPES = (
    (2, _NUM_PARAMS),
    (2, _NUM_PARAMS, _NUM_PARAMS),
    (2, _NUM_BINS),
    (_NUM_BINS, _NUM_PARAMS),
)
_MERGE_GROUPS = 64


@dataclass(frozen=True)
class OutcomeSums:
    """Fixed-size additive statistics for a set of labelled loans. The first three fields are per class."""

    gradient: np.ndarray
    curvature: np.ndarray
    band_counts: np.ndarray
    band_features: np.ndarray

    @classmethod
    def from_flat(cls, values: np.ndarray | list[float] | None = None) -> "OutcomeSums":
        """Rebuild the sums from the output of :meth:`flat`, or return all zeros if ``values`` is omitted."""
        ends = np.cumsum([np.prod(shape) for shape in _SHAPES])
        values = np.zeros(ends[-1]) if values is None else np.asarray(values, float)
        return cls(
            *[
                part.reshape(shape)
                for part, shape in zip(
                    np.split(values, ends[:-1]), _SHAPES, strict=True
                )
            ]
        )

    def flat(self) -> np.ndarray:
        return np.concatenate(
            [getattr(self, field.name).ravel() for field in fields(self)]
        )

    def __add__(self, other: "OutcomeSums") -> "OutcomeSums":
        return OutcomeSums.from_flat(self.flat() + other.flat())

    @property
    def counts(self) -> ClassCounts:
        n_good, n_default = np.rint(self.band_counts).sum(axis=1)
        return ClassCounts(int(n_default), int(n_good))


@dataclass(frozen=True)
class ReferenceModel:
    """The trained model around which the loss is Taylor-expanded, with the feature means of its training set."""

    linear: LinearModel
    means: list[float]
    penalty: Penalty = Penalty()

    def _scales(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array(self.means), np.array(self.linear.deviations)

    def _parameters(self) -> np.ndarray:
        return np.array(
            [
                self.linear.intercept + np.dot(self.linear.coefficients, self.means),
                *self.linear.scaled,
            ]
        )

    def summarise(self, df: DataFrame) -> OutcomeSums:
        """Aggregate rows with a ``label``, the features, and a ``sign`` of 1 to add or -1 to retract."""
        parameters, (means, deviations) = self._parameters(), self._scales()

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = OutcomeSums.from_flat()
            for batch in batches:
                values = np.column_stack(
                    [column.to_numpy().astype(float) for column in batch.columns]
                )
                signs = values[:, 0]
                labels = values[:, 1]
                design = standardise(values[:, 2:], means, deviations)
                bins = np.minimum(
                    (probabilities(design @ parameters) * _NUM_BINS).astype(int),
                    _NUM_BINS - 1,
                )
                for label in (0, 1):
                    mask = labels == label
                    gradient, hessian = compute_gradient_and_hessian(
                        design[mask], labels[mask], signs[mask], parameters
                    )
                    sums.gradient[label] += gradient
                    sums.curvature[label] += hessian
                    sums.band_counts[label] += np.bincount(
                        bins[mask], signs[mask], _NUM_BINS
                    )
                np.add.at(sums.band_features, bins, design * signs[:, None])
            yield pa.record_batch({"sums": [sums.flat()]})

        labelled_df = df.filter(col("label").isNotNull()).select(
            "sign", "label", *FEATURES
        )
        partial_sums_df = labelled_df.mapInArrow(sum_partition, "sums array<double>")
        grouped = partial_sums_df.withColumn(
            "group", spark_partition_id() % _MERGE_GROUPS
        ).groupBy("group")
        group_sums = grouped.agg(
            Summarizer.sum(array_to_vector("sums")).alias("sums")
        ).collect()
        return sum(
            (OutcomeSums.from_flat(row.sums.toArray()) for row in group_sums),
            OutcomeSums.from_flat(),
        )

    def adjust(self, sums: OutcomeSums) -> "Adjustment":
        """Return the updated model and threshold for the loans in ``sums``, using balanced class weights."""
        counts = sums.counts
        counts.require_both()
        weights = 0.5 / np.array([counts.n_good, counts.n_default])
        initial_parameters = self._parameters()
        hessian = np.tensordot(weights, sums.curvature, 1)
        parameters = newton_step(
            initial_parameters, weights @ sums.gradient, hessian, self.penalty
        )
        intercept, coefficients = unstandardise_coefficients(
            parameters, *self._scales()
        )
        delta = parameters - initial_parameters
        return Adjustment(
            replace(
                self.linear,
                intercept=intercept,
                coefficients=coefficients,
                objective_history=[],
            ),
            *_find_best_bin_threshold(sums, parameters),
            drift=float(np.sqrt(max(delta @ hessian @ delta, 0.0) / hessian[0, 0])),
        )


@dataclass(frozen=True)
class Adjustment:
    """An updated model, its decision threshold and the expected class-weighted F1 at that threshold.

    ``drift`` is the typical change in a loan's log odds relative to the reference model. The Taylor expansion and
    the ordering of the bins are only accurate while it is small; beyond that, the reference model must be retrained.
    """

    linear: LinearModel
    threshold: float
    f1: float
    drift: float


def _find_best_bin_threshold(
    sums: OutcomeSums, parameters: np.ndarray
) -> tuple[float, float]:
    """Sort the bins by the new model's mean log odds and return the best threshold between bins with its F1."""
    counts = np.rint(sums.band_counts)
    non_empty = counts.sum(axis=0) > 0
    log_odds = (
        sums.band_features[non_empty] @ parameters / counts[:, non_empty].sum(axis=0)
    )
    order = np.argsort(-log_odds)
    fpr, tpr = np.cumsum(counts[:, non_empty][:, order], axis=1) / counts.sum(
        axis=1, keepdims=True
    )
    f1 = 2 * tpr / (1 + tpr + fpr)
    best = int(np.argmax(f1))
    bounds = np.append(log_odds[order], -np.inf)
    return float(probabilities((bounds[best] + bounds[best + 1]) / 2)), float(f1[best])
