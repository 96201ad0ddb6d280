"""Feature selection by backward elimination."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from cabinpulse.operators.models import Models, ModelSpec
from cabinpulse.operators.training import Trainer


@dataclass(frozen=True)
class EliminationResult:
    """One model per step, named by feature count, and the dropped features in elimination order."""

    models: Models
    dropped: list[str]


def eliminate_backwards(
    trainer: Trainer, spec: ModelSpec, group: Any, keep: int
) -> EliminationResult:
    """Refit and drop the feature with the smallest absolute coefficient until ``keep`` remain.

    Each step depends on the previous one, but the feature it drops is usually predictable. All
    remaining steps are therefore fitted speculatively in one batch using the latest ranking, and
    accepted for as long as their coefficients confirm that order. The result matches sequential
    elimination but takes far fewer passes.
    """
    feature_order = list(trainer.features)
    sizes = [len(feature_order)]
    dropped: list[str] = []
    confirmed_df = None
    while True:
        specs = [
            replace(spec, name=str(size), features=feature_order[:size])
            for size in sizes
        ]
        models = trainer.fit(specs, [group])
        rankings = models.rankings(group)
        if not rankings:
            return EliminationResult(models, [])
        for size in sizes:
            ranking = [
                name for name in rankings[str(size)] if name in feature_order[:size]
            ]
            if size > keep:
                dropped.append(ranking[-1])
            if ranking[-1] != feature_order[size - 1]:
                break
        accepted_df = models.table.where(f"int(model) >= {size}")
        confirmed_df = (
            accepted_df if confirmed_df is None else confirmed_df.union(accepted_df)
        )
        if size <= keep:
            return EliminationResult(
                Models(confirmed_df, trainer.features, trainer.by), dropped
            )
        feature_order, sizes = ranking[:-1], range(size - 1, keep - 1, -1)
