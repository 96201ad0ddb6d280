"""Ranking the terms of linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rank_terms(models: DataFrame, top_n: int | None = None) -> DataFrame:
    """Explode ``terms``, an array of ``(feature, weight)``, into one ranked row per term.

    ``rank`` is one-based, by descending absolute weight with ties broken by array order.
    ``position`` is the zero-based array index and ``coefficient`` is the signed weight. Terms
    without a name or a finite weight are dropped. Arrays are sorted per row to avoid a shuffle.
    """
    sorted_terms = """
        sort_array(filter(
            transform(terms, (term, position) -> named_struct(
                'weakness', -abs(term.weight), 'position', position,
                'feature', term.feature, 'coefficient', term.weight)),
            term -> term.feature IS NOT NULL AND abs(term.coefficient) < double('inf')))"""
    top_terms = (
        sorted_terms if top_n is None else f"slice({sorted_terms}, 1, {top_n:d})"
    )
    return models.selectExpr(
        "*", f"posexplode({top_terms}) AS (_place, _term)"
    ).selectExpr(
        "* EXCEPT (terms, _place, _term)",
        "bigint(_place + 1) AS rank",
        "_term.position",
        "_term.feature",
        "_term.coefficient",
    )
