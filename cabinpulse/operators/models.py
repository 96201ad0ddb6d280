"""Model specifications and DataFrame-backed collections of fitted linear models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cabinpulse.functions.text import literal, quoted
from cabinpulse.operators.joins import LookupTable
from cabinpulse.operators.ranking import rank_terms


@dataclass(frozen=True)
class ModelSpec:
    """A model that minimises ``mean loss + penalty / 2 * sum((coefficient * sd) ** 2)``.

    ``sd`` is a feature's sample standard deviation in the training set, and the intercept is not
    regularised. This matches the objective of Spark ML's ``LogisticRegression`` and ``LinearSVC``.
    ``features`` selects a feature subset; ``weight`` names a frequency weight column.
    """

    name: str
    loss: Literal["logistic", "hinge"]
    penalty: float
    features: Sequence[str] | None = None
    weight: str | None = None

    def __post_init__(self) -> None:
        if self.loss not in ("logistic", "hinge"):
            raise ValueError(f"Unknown loss: {self.loss}")
        if self.penalty <= 0:
            raise ValueError(
                "The penalty must be positive, or a minimum may not exist."
            )


LOGREG = ModelSpec("logreg", "logistic", penalty=1e-5)
SVM = ModelSpec("svm", "hinge", penalty=1e-4)

MODEL_COLUMNS = (
    "model string, status string, n_train bigint, intercept double, coefficients array<double>, "
    "deviations array<double>, iterations int, converged boolean"
)


class Models:
    """Fitted models stored one per row in ``table``, with column ``by`` and ``MODEL_COLUMNS``.

    Array columns follow the order of ``features``. ``status`` is 'ok' or 'unfit'. Unfit models
    have a null intercept and coefficients, and groups without training rows are omitted. The table
    can be persisted and passed back to the constructor.
    """

    def __init__(
        self, models_df: DataFrame, features: Sequence[str], by: str = "cohort"
    ):
        self._lookup = LookupTable(
            models_df,
            n_fitted=expr("count_if(status = 'ok')"),
            n_unconverged=expr("count_if(status = 'ok' AND NOT converged)"),
        )
        self.table = self._lookup.table
        self.features = tuple(features)
        self.by = by
        self.n_fitted: int = self._lookup.measures["n_fitted"]
        self.n_unconverged: int = self._lookup.measures["n_unconverged"]

    def union(self, *others: Models) -> Models:
        """Union with other models, which must have the same features and different names."""
        models_df = reduce(
            DataFrame.unionByName, [other.table for other in others], self.table
        )
        return Models(models_df, self.features, self.by)

    def score(self, df: DataFrame) -> DataFrame:
        """Join each row to every fitted model of its group, and add that model's ``margin``."""
        terms = [
            f"coefficients[{i}] * {quoted(name)}"
            for i, name in enumerate(self.features)
        ]
        joined_df = self._lookup.join_to(df, [self.by]).where("status = 'ok'")
        return joined_df.withColumn("margin", expr(" + ".join(["intercept", *terms])))

    def coefficients(self, top: int | None = None) -> DataFrame:
        """Return a row per fitted model and ``feature``, optionally the ``top`` N by ``rank``."""
        terms = ", ".join(
            f"named_struct('feature', {literal(name)}, 'weight', coefficients[{i}])"
            for i, name in enumerate(self.features)
        )
        fitted_df = self.table.where("status = 'ok'").selectExpr(
            "*", f"array({terms}) AS terms"
        )
        return rank_terms(fitted_df, top).selectExpr(
            "* EXCEPT (coefficients, deviations)", "deviations[position] AS deviation"
        )

    def rankings(self, group: Any) -> dict[str, list[str]]:
        """Rank features by descending absolute coefficient for refitting a group's models."""
        fitted_df = self.table.where(col(quoted(self.by)) == group).where(
            "status = 'ok'"
        )
        return {
            model: [
                self.features[i]
                for i in np.argsort(-np.abs(coefficients), kind="stable")
            ]
            for model, coefficients in fitted_df.select(
                "model", "coefficients"
            ).collect()
        }
