"""Predictions, probabilities and losses computed from a linear model's margin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cabinpulse.functions.text import quoted


def is_finite(column: Column | str) -> Column:
    """Return false for null, NaN and both infinities. Spark orders NaN above infinity."""
    return (F.abs(column) < float("inf")).eqNullSafe(True)


def prediction(margin_col: str = "margin") -> Column:
    """Return 1 if the margin is positive, null if it is null, and 0 otherwise."""
    return expr(f"int({quoted(margin_col)} > 0)")


def probability(margin_col: str = "margin") -> Column:
    """Return the probability of label 1 as the sigmoid of the margin."""
    return expr(f"1 / (1 + exp(-{quoted(margin_col)}))")


def logistic_loss(margin_col: str = "margin", label_col: str = "label") -> Column:
    """Compute log loss (natural log) in a numerically stable form that cannot overflow."""
    signed_margin = _signed_margin_sql(margin_col, label_col)
    return expr(f"greatest(-{signed_margin}, 0) + log1p(exp(-abs({signed_margin})))")


def hinge_loss(margin_col: str = "margin", label_col: str = "label") -> Column:
    """Compute hinge loss, ``max(0, 1 - y * margin)``, with the label mapped to y = -1 or 1."""
    signed_margin = _signed_margin_sql(margin_col, label_col)
    return expr(f"if({signed_margin} > 1, 0, 1 - {signed_margin})")


def _signed_margin_sql(margin_col: str, label_col: str) -> str:
    return f"((2 * {quoted(label_col)} - 1) * {quoted(margin_col)})"
