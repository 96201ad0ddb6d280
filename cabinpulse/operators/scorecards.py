"""Scoring with linear models stored as arrays of named terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabinpulse.functions.text import CODE_SUFFIX, literal, quoted
from cabinpulse.operators.joins import LookupTable


class Scorecards:
    """Scorecards with an ``intercept`` and ``terms``, matched to rows on the join key ``by``.

    A term references a feature with or without the code suffix, and duplicate terms are summed.
    Terms are pre-aggregated into one weight per feature, so scoring a row is plain arithmetic.
    """

    def __init__(self, scorecards_df: DataFrame, features: Sequence[str], by: str):
        self.features, self.by = tuple(features), by
        names = f"array({', '.join(map(literal, features))})"
        matches_name = f"term.feature IN (name, name || {literal(CODE_SUFFIX)})"
        is_valid = f"""
            size(terms) > 0 AND abs(intercept) < double('inf') AND forall(terms, term ->
                abs(term.weight) < double('inf') AND exists({names}, name -> {matches_name}))"""
        weights = f"""
            transform({names}, name -> aggregate(
                filter(terms, term -> {matches_name}),
                double(NULL),
                (total, term) -> coalesce(total, 0) + term.weight))"""
        self._lookup = LookupTable(
            scorecards_df.where(f"{quoted(by)} IS NOT NULL").selectExpr(
                "* EXCEPT (intercept, terms)",
                f"if({is_valid}, intercept, NULL) AS _intercept",
                f"{weights} AS _weights",
            )
        )

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Join each encoded row to every scorecard in its group and compute the ``margin``.

        The margin is null if the scorecard has no terms, a non-finite weight or intercept, or an
        unknown feature, or if the row is missing a code that the scorecard uses.
        """
        terms = [
            f"if(_weights[{i}] IS NULL, 0, _weights[{i}] * {quoted(name + CODE_SUFFIX)})"
            for i, name in enumerate(self.features)
        ]
        return (
            self._lookup.join_to(encoded_df, [self.by])
            .withColumn("margin", expr(" + ".join([*terms, "_intercept"])))
            .drop("_intercept", "_weights")
        )
