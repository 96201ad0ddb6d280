"""Newton solver for one linear model: per-block partial sums and an update step on their total.

Spark computes and aggregates the sums (see ``training``); this module handles one block at a time.

Both losses are expressed as ``width * softplus((offset - y * margin) / width)``. Offset 0 and
width 1 give the logistic loss. Offset 1 gives a hinge loss smoothed over ``width``, which is
reduced until the duality gap shows that the smoothing error is negligible.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LOGISTIC_STEP = 3e-3
HINGE_STEP = 5e-2
"""Convergence tolerances for the margin change per Newton step, as a fraction of the width."""

# When the duality gap is below this multiple of its tolerance, wait for the step to converge before
# reducing the width, so the final width depends on the data rather than the starting point.
_CLEAR_EXCESS = 1.5
_CORNER_ROWS_PER_PARAMETER = 8


def block_sums(
    design: np.ndarray,
    signs: np.ndarray | float,
    weights: np.ndarray,
    parameters: np.ndarray,
    hinge: bool,
    width: float,
) -> np.ndarray:
    """Return a block's Newton step statistics as one vector that can be summed across blocks.

    ``design`` has one row per feature, then a row of ones for the intercept, and one column per
    observation. ``signs`` are the labels encoded as -1 and +1.
    """
    margins = parameters @ design
    scaled_slack = (float(hinge) - signs * margins) / width
    exp_term = np.exp(-np.minimum(np.abs(scaled_slack), 200.0))
    tail_prob = exp_term / (1.0 + exp_term)
    slope = weights * np.where(scaled_slack > 0, 1.0 - tail_prob, tail_prob)
    curvature = weights * tail_prob * (1.0 - tail_prob) / width
    sums = {
        "n_positive": np.sum(weights * (signs > 0)),
        "n_right": weights @ ((margins > 0) == (signs > 0)),
        "sharp_loss": width * (weights @ np.maximum(scaled_slack, 0.0)),
        "rounding": width * (weights @ np.log1p(exp_term)),
        "gap": width * (weights @ (np.abs(scaled_slack) * tail_prob)),
        "values": design @ weights,
        "squares": np.square(design) @ weights,
        "gradient": design @ (-signs * slope),
        "gradient_by_width": design @ (signs * curvature * scaled_slack),
        "hessian": ((design * curvature) @ design.T).ravel(),
    }
    return np.hstack(list(sums.values()))


class Totals:
    """Aggregated ``block_sums`` vectors, unpacked in the same order and normalised to means."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        # Five scalars come first; the four vectors and the matrix take (size + 2) ** 2 - 4 entries.
        scalars = sums[:5]
        vectors = sums[5:].reshape(-1, math.isqrt(len(sums) - 1) - 2)
        self.n = vectors[0, -1]
        self.n_positive = scalars[0]
        scalars = scalars / (self.n or 1.0)
        vectors = vectors / (self.n or 1.0)
        self.accuracy, unsmoothed_loss, self.rounding, self.gap = scalars[1:]
        self.loss = unsmoothed_loss + self.rounding
        self.means, mean_squares, self.gradient, self.gradient_by_width = vectors[:4]
        self.hessian = vectors[4:]
        variances = mean_squares - np.square(self.means)
        variances[variances <= 1e-12 * mean_squares] = 0.0
        self.deviations = np.sqrt(variances * self.n / max(self.n - 1.0, 1.0))

    def standard_errors(self, penalty: float) -> list[float | None]:
        """Return coefficient standard errors. Only valid for logistic loss at its minimum."""
        active = np.append(np.flatnonzero(self.deviations), -1)
        ridge_hessian = self.hessian + np.diag(penalty * np.square(self.deviations))
        variances = np.diag(
            np.linalg.inv(self.n * ridge_hessian[np.ix_(active, active)])
        )
        std_errors = dict(zip(active.tolist(), np.sqrt(variances).tolist()))
        return [std_errors.get(i) for i in range(len(self.deviations) - 1)]


@dataclass
class Fit:
    """Optimiser state for minimising ``mean loss + penalty / 2 * sum((coef * sd) ** 2)``.

    Compute totals at ``parameters`` and ``width``, pass them to ``advance``, and repeat until
    ``converged``. Constant features and those masked out by ``uses`` keep coefficient 0. A hinge
    fit reduces its smoothing width until the duality gap relative to the objective is below
    ``max_gap``, or the width reaches ``min_width``.
    """

    hinge: bool
    penalty: float
    uses: np.ndarray
    parameters: np.ndarray
    max_gap: float
    min_width: float = 0.0
    width: float = 1.0
    iterations: int = 0

    def __post_init__(self) -> None:
        self.converged = False
        # Best parameters evaluated so far, and the maximum objective for accepting the next step.
        self._accepted, self._ceiling = self.parameters, np.inf
        # Hessian eigenvectors, the Newton step in that basis, and the per-axis trust region radius.
        self._axes, self._move, self._reach = np.empty(0), np.empty(0), 10.0
        self._has_narrowed = False

    @property
    def best(self) -> np.ndarray:
        """The parameters to report. Only the small final step is accepted without evaluation."""
        return self.parameters if self.converged else self._accepted

    def advance(self, totals: Totals) -> None:
        """Update the parameters with a Newton step, or backtrack if the previous step overshot."""
        self.iterations += 1
        ridge = self.penalty * np.square(totals.deviations)
        objective = totals.loss + ridge @ np.square(self.parameters) / 2
        if objective <= self._ceiling:
            self._accept(totals, ridge, objective)
        else:
            self._retreat()
        step = self._axes @ np.clip(self._move, -self._reach, self._reach)
        self.parameters = self._accepted + step
        if self.hinge and self.converged and not self.min_width:
            # If the majority-class baseline does as well, the coefficients are numerical noise.
            mean_sign = 2 * totals.n_positive / totals.n - 1
            if 1 - abs(mean_sign) <= objective - totals.rounding:
                self.parameters = np.append(
                    np.zeros(len(self.uses)), np.sign(mean_sign)
                )

    def _accept(self, totals: Totals, ridge: np.ndarray, objective: float) -> None:
        self._accepted, self._ceiling = self.parameters, objective * (1 + 1e-12)
        self._reach *= 2
        self._axes, eigenvalues = self._principal_axes(totals, ridge)
        neg_grad = -(totals.gradient + ridge * self.parameters) @ self._axes
        self._move = neg_grad / eigenvalues
        if not self.hinge:
            self.converged = np.linalg.norm(self._move) < LOGISTIC_STEP
            return
        step_converged = np.linalg.norm(self._move) < HINGE_STEP * self.width
        gap_ratio = totals.gap / (self.max_gap * objective)
        if self.width <= self.min_width or gap_ratio <= 1:
            self.converged = step_converged
        elif neg_grad @ self._move < totals.gap / 4 and (
            step_converged or gap_ratio > _CLEAR_EXCESS
        ):
            # Close to the minimum at this width: reduce it and extrapolate to the new minimum.
            new_width = self.width / 2 ** self._halvings(totals, gap_ratio)
            gradient_shift = (self.width - new_width) * totals.gradient_by_width
            self._move += gradient_shift @ self._axes / eigenvalues
            self.width, self._has_narrowed = new_width, True

    def _halvings(self, totals: Totals, gap_ratio: float) -> int:
        """Return how many times to halve the width. The gap is quadratic in the width, so skip
        clearly failing widths while the smoothed region keeps enough rows for Newton steps.
        """
        required = math.ceil(math.log(gap_ratio / _CLEAR_EXCESS, 4))
        n_near_hinge = 4 * self.width * totals.n * totals.hessian[-1, -1]
        max_shrink = n_near_hinge / (_CORNER_ROWS_PER_PARAMETER * len(self.parameters))
        return (
            1
            if self.min_width
            else max(1, min(required, int(max_shrink).bit_length() - 1))
        )

    def _retreat(self) -> None:
        self._reach = min(self._reach, np.abs(self._move).max()) / 4
        if self.width < 1 and not self._has_narrowed:
            # The warm start was fitted on other rows and is too far off for such a small width.
            self.width, self._ceiling = min(4 * self.width, 1.0), np.inf
            self._move = np.zeros_like(self._move)

    def _principal_axes(
        self, totals: Totals, ridge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Hessian's eigenvectors and eigenvalues, computed on standardised features."""
        active = np.flatnonzero(self.uses & (totals.deviations[:-1] > 0))
        basis = np.zeros((len(ridge), len(active) + 1))
        basis[active, np.arange(len(active))] = 1.0 / totals.deviations[active]
        basis[-1] = np.append(-totals.means[active] / totals.deviations[active], 1.0)
        eigenvalues, axes = np.linalg.eigh(
            basis.T @ (totals.hessian + np.diag(ridge)) @ basis
        )
        return basis @ axes, np.maximum(eigenvalues, 1e-12)
