"""Newton's method for ridge logistic regression, using sums that Spark can aggregate.

The loss, its gradient and its Hessian are sums over rows. Any number of models can therefore
share one pass over the data, and convergence takes about five passes.
"""

import sys
from collections.abc import Callable, Hashable, Mapping

import numpy as np
from pyspark import cloudpickle

# Serialize this module's functions with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Coefficients = dict[Hashable, np.ndarray]

# Convergence is quadratic: after a step this small, the remaining error is about its square.
_STEP_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100


def compute_loss_terms(
    design_matrix: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, its gradient and its flattened Hessian as one vector."""
    logits = design_matrix @ coefficients
    softplus = np.logaddexp(0, logits)
    probabilities = np.exp(logits - softplus)
    weighted_design = (
        design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
    )
    loss = softplus.sum() - logits @ labels
    gradient = (probabilities - labels) @ design_matrix
    return np.concatenate(
        ([loss], gradient, (weighted_design.T @ weighted_design).ravel())
    )


def build_design_matrix(
    values: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardize the values and prepend a column of ones for the intercept."""
    return np.column_stack((np.ones(len(values)), (values - means) * scales))


def inverse_std(std: np.ndarray) -> np.ndarray:
    """Return the scale factor ``1 / std`` for each column, or zero for a constant column."""
    return np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)


def minimize(
    loss_terms_fn: Callable[[Coefficients], Coefficients],
    ridge_penalties: Mapping[Hashable, np.ndarray],
) -> Coefficients:
    """Find the coefficients that minimize ``loss + sum(ridge * coefficient**2) / 2`` per model.

    ``loss_terms_fn`` takes the coefficients of the models that have not converged yet and returns
    their :func:`compute_loss_terms` summed over all rows.
    """
    candidates = {key: np.zeros(len(ridge)) for key, ridge in ridge_penalties.items()}
    best = {key: (np.inf, coefs) for key, coefs in candidates.items()}
    solutions: Coefficients = {}
    for _ in range(_MAX_ITERATIONS):
        if not candidates:
            return solutions
        for key, terms in loss_terms_fn(dict(candidates)).items():
            coefs, ridge, num_coefs = (
                candidates[key],
                ridge_penalties[key],
                len(ridge_penalties[key]),
            )
            objective = terms[0] + ridge @ coefs**2 / 2
            best_objective, best_coefs = best[key]
            if objective > best_objective * (1 + 1e-12):
                candidates[key] = (coefs + best_coefs) / 2
                continue
            hessian = terms[1 + num_coefs :].reshape(num_coefs, num_coefs) + np.diag(
                ridge
            )
            step = np.linalg.solve(hessian, terms[1 : 1 + num_coefs] + ridge * coefs)
            best[key], candidates[key] = (objective, coefs), coefs - step
            if np.abs(step).max() < _STEP_TOLERANCE:
                solutions[key] = candidates.pop(key)
    raise ArithmeticError(
        f"no convergence after {_MAX_ITERATIONS} passes for {list(candidates)}"
    )
