"""A single Newton step on the default model's objective, used to update a trained model from aggregated gradients.

Parameter vectors hold the intercept followed by the standardised coefficients. Full training is done by Spark ML.
"""

import numpy as np

from loanlens.model.logistic import Penalty

_MAX_SWEEPS = 2_000


def standardise(
    features: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Build the design matrix: a column of ones followed by the standardised features. Constant features become 0."""
    scaled = np.divide(
        features - means, stddevs, out=np.zeros_like(features), where=stddevs > 0
    )
    return np.column_stack([np.ones(len(features)), scaled])


def unstandardise_coefficients(
    parameters: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> tuple[float, list[float]]:
    """Return the intercept and coefficients on the original feature scale."""
    coefficients = np.divide(
        parameters[1:], stddevs, out=np.zeros_like(means), where=stddevs > 0
    )
    return float(parameters[0] - coefficients @ means), coefficients.tolist()


def probabilities(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def compute_gradient_and_hessian(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the weighted log loss."""
    predicted = probabilities(design @ parameters)
    return (
        design.T @ (weights * (predicted - labels)),
        (design.T * (weights * predicted * (1 - predicted))) @ design,
    )


def newton_step(
    initial_parameters: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalty: Penalty,
) -> np.ndarray:
    """Minimise the penalised quadratic approximation of the loss at ``initial_parameters`` by coordinate descent."""
    parameters = initial_parameters.copy()
    current_gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        max_delta = 0.0
        for index, hessian_diag in enumerate(np.diag(hessian)):
            l1, l2 = (penalty.l1, penalty.l2) if index else (0.0, 0.0)
            if hessian_diag <= 0:
                continue
            rho = hessian_diag * parameters[index] - current_gradient[index]
            delta = (
                np.sign(rho) * max(abs(rho) - l1, 0.0) / (hessian_diag + l2)
                - parameters[index]
            )
            if delta:
                parameters[index] += delta
                current_gradient += delta * hessian[index]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 1e-7:
            break
    return parameters
