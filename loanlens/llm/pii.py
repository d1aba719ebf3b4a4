"""PII detection and redaction using weak supervision.

The labelers in :mod:`loanlens.llm.pii_labelers` vote on every candidate span in the corpus. Spark counts each
combination of PII kind and votes; the number of combinations is bounded regardless of corpus size. From these counts,
expectation-maximisation estimates the prior and the labeler accuracies for each kind. The posteriors serve as soft
labels for training the final span classifier on a bounded sample. The classifier is trained on shape and context
features rather than votes, so it can detect spans that the labelers miss and override low-confidence votes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    transform,
    xxhash64,
)

from loanlens.llm.pii_labelers import (
    KINDS,
    LABELERS,
    N_CONTEXTS,
    N_SHAPES,
    PRIOR_ACCURACIES,
    Span,
    find_candidate_spans,
    extract_span_features,
)
from loanlens.llm.tasks import map_texts

_SPAN_TYPE = "array<struct<kind string, start int, end int, is_base boolean>>"

# Prior accuracies of positive and negative votes, and the strength of those priors as a pseudo-count of votes.
_PRESUMED_ACCURACY = 0.85
_PRESUMED_OBJECTION_ACCURACY = 0.99
_PRESUMED_VOTES = 50

# The classifier's default log odds for a span unlike any seen in training, and its L2 regularisation strength.
_UNTAUGHT_LOG_ODDS = np.log(0.08 / 0.92)
_PULL = 1.0

# A pattern is a mixed-radix integer in these bases. Its digits are the kind, shape, context and each vote plus one.
_PATTERN_BASES = (len(KINDS), N_SHAPES, N_CONTEXTS, *[3] * len(LABELERS))


@dataclass(frozen=True)
class LabelModel:
    """Label model for one PII kind: the ``prior`` that a span with votes is PII, and each labeler's accuracy.

    ``accuracies`` and ``cast`` (the vote counts) each have one row for positive votes and one for negative votes.
    """

    prior: float
    accuracies: np.ndarray
    cast: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        prior_accuracies: Sequence[float] | None = None,
        passes: int = 200,
    ) -> "LabelModel":
        """Estimate the prior and labeler accuracies by expectation-maximisation (based on Dawid and Skene, 1979)."""
        initial_accuracies = np.outer(
            [_PRESUMED_ACCURACY, _PRESUMED_OBJECTION_ACCURACY], np.ones(votes.shape[1])
        )
        if prior_accuracies is not None:
            initial_accuracies[0] = prior_accuracies
        counts = counts * votes.any(axis=1)
        vote_counts = np.array([counts @ (votes > 0), counts @ (votes < 0)])
        model = cls(0.5, initial_accuracies, np.zeros_like(vote_counts))
        for _ in range(passes):
            pii_counts = counts * model.posteriors(votes)
            correct_counts = np.array(
                [pii_counts @ (votes > 0), (counts - pii_counts) @ (votes < 0)]
            )
            prior = (pii_counts.sum() + _PRESUMED_VOTES / 2) / (
                counts.sum() + _PRESUMED_VOTES
            )
            model = cls(
                prior,
                (correct_counts + initial_accuracies * _PRESUMED_VOTES)
                / (vote_counts + _PRESUMED_VOTES),
                vote_counts,
            )
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the PII probability for each row of votes, or 0 for rows with no positive vote."""
        return _sigmoid(self.log_odds(votes)) * (votes > 0).any(axis=-1)

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the PII log odds for rows of votes that contain at least one positive vote.

        Each vote is weighted by how far its accuracy is from the prior, so the posterior of a single vote equals its
        accuracy. A negative vote rarely seen in the corpus overrides the positive votes. A low prior does not
        down-weight a negative-only labeler; otherwise, a corpus dominated by false positives would train the model to
        ignore that labeler.
        """
        prior_logit, (positive_logits, negative_logits) = _logit(self.prior), _logit(
            self.accuracies
        )
        positive_score = prior_logit + (votes > 0) @ (positive_logits - prior_logit)
        learned_penalty = negative_logits + np.where(
            self.cast[0] > 0, prior_logit, max(prior_logit, 0)
        )
        default_penalty = _logit(_PRESUMED_OBJECTION_ACCURACY) + np.maximum(
            positive_score, 0
        )
        confidence = self.cast[1] / (self.cast[1] + _PRESUMED_VOTES)
        return (
            positive_score
            - (votes < 0) @ (confidence * learned_penalty)
            - (votes < 0) @ (1 - confidence) * default_penalty
        )


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier with one label model and one row of logistic ``weights`` (bias, shapes, contexts) per kind.

    Each non-base candidate is scored by summing log odds. The score starts from the label model's posterior, or from
    the kind's bias if all labelers abstain, and adds the weights for the span's shape and context.
    """

    label_models: tuple[LabelModel, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", max_patterns: int = 32_768
    ) -> "SpanClassifier":
        """Fit labeler accuracies on all candidate spans in the corpus. If there are none, the priors are retained.

        The weights are fitted on at most ``max_patterns`` distinct combinations of kind, votes, shape and context,
        sampled deterministically by taking the smallest hashes.
        """

        def extract_patterns(texts: list[str]) -> pa.Array:
            patterns = [
                [
                    _encode_pattern(text, span)
                    for span in find_candidate_spans(text)
                    if not span.is_base
                ]
                for text in texts
            ]
            return pa.array(patterns, pa.list_(pa.int64()))

        patterns_df = docs.select(
            explode(map_texts(extract_patterns, "array<long>", text_col)).alias(
                "pattern"
            )
        )
        counts_df = patterns_df.groupBy("pattern").count().persist()
        pattern = col("pattern")
        kind_stride = prod(_PATTERN_BASES[1:])
        context_stride = prod(_PATTERN_BASES[3:])
        kind_and_votes = (
            pattern - pattern % kind_stride + pattern % context_stride
        ).alias("pattern")
        try:
            vote_counts = (
                counts_df.groupBy(kind_and_votes)
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            sample = (
                counts_df.orderBy(xxhash64("pattern")).limit(max_patterns).toArrow()
            )
        finally:
            counts_df.unpersist()
        return cls.from_counts(vote_counts, sample)

    @classmethod
    def from_counts(cls, vote_counts: pa.Table, sample: pa.Table) -> "SpanClassifier":
        """Fit from two tables of ``pattern`` and ``count``. ``vote_counts`` is grouped by kind and votes only."""
        label_models, weights = [], []
        for kind_idx in range(len(KINDS)):
            votes, counts, _ = _select_patterns_by_kind(vote_counts, kind_idx)
            label_models.append(LabelModel.fit(votes, counts, PRIOR_ACCURACIES))
            votes, counts, features = _select_patterns_by_kind(sample, kind_idx)
            # Weight each pattern by the square root of its count so heavily duplicated lines do not dominate training.
            weights.append(
                _fit_logistic(
                    features, np.sqrt(counts), label_models[-1].posteriors(votes)
                )
            )
        return cls(tuple(label_models), np.array(weights, np.float32))

    def spans(self, text: str) -> list[Span]:
        """Return the base spans and the candidates classified as PII, sorted by start offset and then kind."""
        return [
            span
            for span in find_candidate_spans(text)
            if span.is_base or self.log_odds(text, span) > 0
        ]

    def log_odds(self, text: str, span: Span) -> float:
        """Return the log odds that a candidate is PII, or ``-inf`` if it has negative votes and no positive ones."""
        kind_idx, (votes, shape, context) = KINDS.index(
            span.kind
        ), extract_span_features(text, span)
        if 1 in votes:
            initial_log_odds = self.label_models[kind_idx].log_odds(np.array(votes))
        else:
            initial_log_odds = (
                -np.inf
                if -1 in votes
                else _UNTAUGHT_LOG_ODDS + self.weights[kind_idx, 0]
            )
        return initial_log_odds + sum(
            self.weights[kind_idx, idx] for idx in _weight_indices(shape, context)
        )

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``spans`` array column with fields ``kind``, ``start``, ``end`` and ``is_base``.

        Offsets are in code points and ``end`` is exclusive. Null and empty texts have no spans. Spans of different
        kinds may overlap, and long texts are not truncated. Duplicate rows are preserved, an existing ``spans`` column
        is overwritten, and empty input returns an empty DataFrame.
        """
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                "is_base": pa.bool_(),
            }
        )
        spans = map_texts(
            lambda texts: pa.array(
                [self.spans(text) for text in texts], pa.list_(span_type)
            ),
            _SPAN_TYPE,
            text_col,
        )
        return docs.withColumn("spans", spans)

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace each PII span with a placeholder such as ``<EMAIL>``. Nulls and texts without PII are unchanged."""

        def redact_batch(texts: list[str]) -> pa.Array:
            detections = [(text, self.spans(text)) for text in texts]
            return pa.array(
                [
                    _redact_spans(text, spans) if spans else None
                    for text, spans in detections
                ],
                pa.string(),
            )

        return docs.withColumn(
            text_col,
            coalesce(map_texts(redact_batch, "string", text_col), col(text_col)),
        )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as the string ``kind:start:end,kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, passes: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Return each labeler's overall accuracy and the PII probability for each row of votes."""
    model = LabelModel.fit(votes, counts, passes=passes)
    return np.average(
        model.accuracies, axis=0, weights=model.cast + 1
    ), model.posteriors(votes)


def _select_patterns_by_kind(
    pattern_counts: pa.Table, kind_idx: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the votes, counts and weight indices for the patterns of one kind."""
    pattern_counts = pattern_counts.sort_by("pattern")
    digits = np.array(
        np.unravel_index(pattern_counts["pattern"].to_numpy(), _PATTERN_BASES)
    )
    _, shapes, contexts, *votes = digits[:, digits[0] == kind_idx]
    counts = pattern_counts["count"].to_numpy()[digits[0] == kind_idx].astype(float)
    return (
        np.column_stack(votes) - 1,
        counts,
        [np.zeros_like(shapes), *_weight_indices(shapes, contexts)],
    )


def _fit_logistic(
    features: Sequence[np.ndarray], sample_weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on categorical features, each given as one weight index per row.

    Uses block coordinate descent. Steps are scaled by a fixed upper bound on the curvature, so they cannot diverge.
    """
    weights = np.zeros(1 + N_SHAPES + N_CONTEXTS)
    log_odds = np.full(len(sample_weights), _UNTAUGHT_LOG_ODDS)
    groups = [np.unique(indices, return_inverse=True) for indices in features]
    curvatures = [
        np.bincount(inverse, sample_weights) / 4 + _PULL for _, inverse in groups
    ]
    for _ in range(500):
        for (indices, inverse), curvature in zip(groups, curvatures):
            gradient = np.bincount(
                inverse, sample_weights * (_sigmoid(log_odds) - targets)
            )
            step = (gradient + _PULL * weights[indices]) / curvature
            weights[indices] -= step
            log_odds -= step[inverse]
    return weights


def _weight_indices(shape: np.ndarray | int, context: np.ndarray | int) -> tuple:
    return 1 + shape, 1 + N_SHAPES + context


def _encode_pattern(text: str, span: Span) -> int:
    votes, shape, context = extract_span_features(text, span)
    pattern = 0
    for digit, base in zip(
        (KINDS.index(span.kind), shape, context, *(vote + 1 for vote in votes)),
        _PATTERN_BASES,
    ):
        pattern = pattern * base + digit
    return pattern


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"<{span.kind.upper()}>"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
