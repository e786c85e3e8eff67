"""Small dense solvers for fitting kernel models on a bounded sample."""

import numpy as np

NEWTON_STEPS = 40


def nystrom_basis(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that maps landmark kernel values to features whose inner products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _minimize_newton(
    features: np.ndarray, ridge: float, loss
) -> tuple[np.ndarray, float]:
    """Minimise a convex loss plus a ridge penalty with Newton's method, and return the weights and bias.

    The bias is only weakly regularised. `loss` returns the total loss and its first and second derivatives with respect
    to each model output.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3 * ridge)

    def objective(params: np.ndarray) -> float:
        return loss(design @ params)[0] + penalty @ params**2 / 2

    params = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        _, gradient, curvature = loss(design @ params)
        weighted = design[curvature > 0] * np.sqrt(curvature[curvature > 0])[:, None]
        step = np.linalg.solve(
            weighted.T @ weighted + np.diag(penalty),
            design.T @ gradient + penalty * params,
        )
        prev_objective = objective(params)
        while objective(params - step) > prev_objective and np.abs(step).max() > 1e-9:
            step /= 2
        params = params - step
        if prev_objective - objective(params) <= 1e-6 * prev_objective:
            break
    return params[:-1], float(params[-1])


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a sample-weighted support vector machine with squared hinge loss, solved in the primal (Chapelle, 2007)."""
    sign = np.where(is_positive, 1.0, -1.0)

    def squared_hinge_loss(outputs: np.ndarray):
        slack = np.maximum(1 - sign * outputs, 0)
        return (
            sample_weights @ slack**2 / 2,
            -sample_weights * sign * slack,
            sample_weights * (slack > 0),
        )

    return _minimize_newton(features, 1.0, squared_hinge_loss)


def fit_logistic(
    features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Fit a sample-weighted logistic regression."""

    def log_loss(logits: np.ndarray):
        probs = np.exp(-np.logaddexp(0, -logits))
        total = sample_weights @ (np.logaddexp(0, logits) - is_positive * logits)
        return (
            total,
            sample_weights * (probs - is_positive),
            sample_weights * probs * (1 - probs),
        )

    return _minimize_newton(features, ridge, log_loss)
