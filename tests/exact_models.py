"""In-memory reference solvers that minimise each objective exactly, without using the library."""

import numpy as np

PENALTIES = {"logreg": 1e-5, "svm": 1e-4}


def objective(model, x, labels, coefficients, intercept, penalty=None):
    """Return the mean loss plus the L2 penalty on standardised coefficients."""
    margins = (2.0 * labels - 1) * (x @ coefficients + intercept)
    losses = (
        np.logaddexp(0, -margins) if model == "logreg" else np.maximum(0, 1 - margins)
    )
    scaled = coefficients * x.std(axis=0, ddof=1)
    return losses.mean() + (penalty or PENALTIES[model]) / 2 * scaled @ scaled


def fit_exact_model(model, x, labels, penalty=None):
    """Return the coefficients and intercept that minimise ``objective``."""
    stddevs = x.std(axis=0, ddof=1)
    scale = np.where(stddevs > 0, stddevs, 1.0)
    standardised = np.column_stack([(x - x.mean(axis=0)) / scale, np.ones(len(x))])
    signed = standardised * (2.0 * labels - 1)[:, None]
    ridge = np.diag([len(x) * (penalty or PENALTIES[model])] * x.shape[1] + [0.0])
    solution = (_solve_logistic if model == "logreg" else _solve_svm)(signed, ridge)
    coefficients = solution[:-1] / scale
    return coefficients, solution[-1] - coefficients @ x.mean(axis=0)


def _solve_logistic(signed, ridge):
    def cost(w):
        return np.logaddexp(0, -signed @ w).sum() + w @ ridge @ w / 2

    w = np.zeros(signed.shape[1])
    for _ in range(200):
        error_probs = np.exp(-np.logaddexp(0, signed @ w))
        hessian = signed.T * (error_probs * (1 - error_probs)) @ signed + ridge
        step = np.linalg.solve(hessian, signed.T @ error_probs - ridge @ w)
        while cost(w + step) > cost(w) * (1 + 1e-13):
            step /= 2
        w += step
        if np.abs(step).max() < 1e-10:
            return w
    raise AssertionError("the logistic solver did not converge")


def _solve_svm(signed, ridge):
    """Solve the SVM's quadratic programme with a primal-dual interior-point method."""
    n = len(signed)
    w = np.zeros(signed.shape[1])
    loss = np.full(n, 2.0)
    slack = np.ones(n)
    alpha = np.full(n, 0.5)
    beta = np.full(n, 0.5)
    for _ in range(500):
        duality_gap = (alpha @ slack + beta @ loss) / (2 * n)
        if duality_gap < 1e-10:
            # Weights never reach exactly zero, so clear the numerical noise that would break ties.
            return np.where(np.abs(w) < 1e-7, 0.0, w)
        target_gap = 0.2 * duality_gap
        weight = 1 / (loss / beta + slack / alpha)
        residual = 1 - signed @ w - target_gap / beta + target_gap / alpha
        d_w = np.linalg.solve(
            ridge + signed.T * weight @ signed,
            signed.T @ (alpha + weight * residual) - ridge @ w,
        )
        d_alpha = weight * (residual - signed @ d_w)
        d_slack = (target_gap - slack * d_alpha) / alpha - slack
        d_loss = (target_gap + loss * d_alpha) / beta - loss
        updates = [(alpha, d_alpha), (beta, -d_alpha), (slack, d_slack), (loss, d_loss)]
        step_size = min(
            1.0, 0.95 / max(np.max(-delta / value) for value, delta in updates)
        )
        for value, delta in [*updates, (w, d_w)]:
            value += step_size * delta
    raise AssertionError("the hinge solver did not converge")
