"""Brute-force reference implementations of feature encoding, fitting and metrics, independent of the library's."""

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

from loanlens.schema import CATEGORIES, FEATURES
from tests.support import read_table

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_number(text):
    text = (text or "").strip(" \t\n\r\f\v")
    return (
        float(text)
        if _NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def parse_raw_feature(row, name):
    if name in CATEGORIES:
        return row[name]
    if name != "tenure":
        return parse_number(row[name])
    digits = re.search("[0-9]+", row["work_year"] or "")
    return float(digits[0]) if digits and int(digits[0]) < 2**31 else None


def read_rows(data_dir, name="loan_records"):
    return read_table(data_dir, name).to_pylist()


def filter_labelled(rows):
    return [row for row in rows if parse_number(row["is_default"]) in (0, 1)]


def labels(rows):
    return np.array([parse_number(row["is_default"]) for row in rows]) + 0.0


def split_holdout(rows):
    holdout_mask = [
        row["loan_id"] is not None and row["loan_id"] % 5 == 0 for row in rows
    ]
    return [
        row for row, is_holdout in zip(rows, holdout_mask) if not is_holdout
    ], filter_labelled(
        [row for row, is_holdout in zip(rows, holdout_mask) if is_holdout]
    )


def encoder(training_rows):
    """Return a function that encodes rows as a feature matrix, using the modes and frequency ranks of ``training_rows``."""
    values_by_frequency = {}
    for name in FEATURES:
        counts = Counter(
            value
            for row in training_rows
            if (value := parse_raw_feature(row, name)) is not None
        )
        values_by_frequency[name] = sorted(
            counts, key=lambda value: (-counts[value], value)
        )
    ranks = {
        name: {value: rank for rank, value in enumerate(values_by_frequency[name])}
        for name in CATEGORIES
    }

    def encode_feature(row, name):
        value = parse_raw_feature(row, name)
        if name in CATEGORIES:
            return ranks[name].get(value, len(ranks[name]))
        return values_by_frequency[name][0] if value is None else value

    return lambda rows: np.array(
        [[encode_feature(row, name) for name in FEATURES] for row in rows], float
    )


def sigmoid(log_odds):
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass
class PenalisedObjective:
    """The elastic-net logistic regression objective for one training matrix."""

    features: np.ndarray
    labels: np.ndarray
    strength: float = 0.01
    balanced: bool = True
    l1_share: float = 0.8

    def __post_init__(self):
        y = self.labels
        balanced_weights = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
        self.weights = (
            balanced_weights if self.balanced else np.full(len(y), 1 / len(y))
        )
        self.means = self.weights @ self.features
        std = np.sqrt(self.weights @ (self.features - self.means) ** 2)
        self.deviations = np.where(np.ptp(self.features, axis=0) > 0, std, 0)

    def objective(self, intercept, coefficients):
        log_odds = intercept + self.features @ coefficients
        scaled = coefficients * self.deviations
        loss = self.weights @ (np.logaddexp(0, log_odds) - self.labels * log_odds)
        return loss + self.strength * (
            self.l1_share * np.abs(scaled).sum()
            + (1 - self.l1_share) / 2 * scaled @ scaled
        )

    def solve(self):
        """Run accelerated proximal gradient descent until convergence or the iteration limit."""
        inverse_std = np.divide(
            1, self.deviations, out=np.zeros_like(self.means), where=self.deviations > 0
        )
        design = np.column_stack(
            [np.ones(len(self.labels)), (self.features - self.means) * inverse_std]
        )
        step_size = 4 / np.linalg.eigvalsh((design.T * self.weights) @ design)[-1]
        is_penalised = np.arange(design.shape[1]) > 0
        params = lookahead = np.zeros(design.shape[1])
        for iteration in range(20_000):
            gradient_update = lookahead - step_size * design.T @ (
                self.weights * (sigmoid(design @ lookahead) - self.labels)
            )
            soft_thresholded = np.sign(gradient_update) * np.maximum(
                np.abs(gradient_update) - step_size * self.l1_share * self.strength, 0
            )
            next_params = np.where(
                is_penalised,
                soft_thresholded
                / (1 + step_size * (1 - self.l1_share) * self.strength),
                gradient_update,
            )
            converged = np.abs(next_params - lookahead).max() < 1e-9
            params, lookahead = next_params, next_params + iteration / (
                iteration + 3
            ) * (next_params - params)
            if converged:
                break
        self.coefficients = params[1:] * inverse_std
        self.intercept = params[0] - self.coefficients @ self.means
        self.minimum = self.objective(self.intercept, self.coefficients)
        return self

    def predict(self, features):
        return sigmoid(self.intercept + features @ self.coefficients)


def fit(rows, strength=0.01, balanced=True):
    """Fit on ``rows`` and return the solved objective and the feature encoder."""
    encode = encoder(rows)
    labelled_rows = filter_labelled(rows)
    return (
        PenalisedObjective(
            encode(labelled_rows), labels(labelled_rows), strength, balanced
        ).solve(),
        encode,
    )


def auc(scores, outcomes):
    negatives = np.sort(scores[outcomes == 0])
    positives = scores[outcomes == 1]
    return (
        (
            np.searchsorted(negatives, positives, "left")
            + np.searchsorted(negatives, positives, "right")
        ).mean()
        / 2
        / len(negatives)
    )


def compute_roc_rates(scores, outcomes, thresholds):
    """Return the true and false positive rates per threshold, predicting a default when score >= threshold."""
    scores_by_class = [np.sort(scores[outcomes == outcome]) for outcome in (1, 0)]
    return [
        1 - np.searchsorted(class_scores, thresholds, "left") / len(class_scores)
        for class_scores in scores_by_class
    ]


def f1(scores, outcomes, thresholds):
    tpr, fpr = compute_roc_rates(scores, outcomes, thresholds)
    return 2 * tpr / (1 + tpr + fpr)


def best_f1(scores, outcomes):
    return f1(scores, outcomes, scores).max()
