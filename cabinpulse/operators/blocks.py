"""Executor-side training code that operates on blocks of rows.

A block stores up to ``BLOCK_ROWS`` rows with the same group and label, in random order, as a
row-major matrix. It uses small integers when the values fit (e.g. ratings) and doubles otherwise.
A block shared by several groups (``is_shared``) stores category indices, which are mapped to
group-specific codes on read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa

from cabinpulse.operators.newton import Fit, Totals, block_sums

BLOCK_ROWS = 8192
BLOCK_SCHEMA = "label int, n_rows int, dtype string, cells binary"
_ROWS_PER_SORT = 160_000

# Relative duality gap tolerance for hinge fits, in both single-task and distributed training.
_MAX_GAP = 1e-6
# Minimum hinge smoothing width on a sample; anything smaller would only fit sampling noise.
_SAMPLE_WIDTH = 1 / 128

Codes = Mapping[Any, np.ndarray]
"""Per-group code lookup arrays, indexed by feature and category index."""


@dataclass(frozen=True)
class FitConfig:
    """Model configuration expressed in block column positions (features first, then weights)."""

    name: str
    hinge: bool
    penalty: float
    uses: np.ndarray
    weight: int | None
    min_per_label: int
    max_iterations: int
    min_width: float = 0.0

    def start(
        self,
        parameters: Sequence[float] | None = None,
        width: float = 1.0,
        iterations: int = 0,
    ) -> Fit:
        """Initialise a fit at zero, or warm-start it from an earlier fit on different rows."""
        initial = (
            np.zeros(len(self.uses) + 1) if parameters is None else np.array(parameters)
        )
        limits = _MAX_GAP, self.min_width
        return Fit(
            self.hinge, self.penalty, self.uses, initial, *limits, width, iterations
        )

    def design(self, cells: np.ndarray) -> np.ndarray:
        design = np.ones((len(self.uses) + 1, len(cells)))
        design[:-1] = cells[:, : len(self.uses)].T
        return design

    def weights(self, cells: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(cells))
            if self.weight is None
            else cells[:, self.weight].astype(float)
        )

    def can_fit(self, totals: Totals) -> bool:
        return (
            round(min(totals.n_positive, totals.n - totals.n_positive))
            >= self.min_per_label
        )

    def step(self, fit: Fit, totals: Totals) -> bool:
        """Run one optimiser iteration and return whether training should stop."""
        if not self.can_fit(totals):
            return True
        fit.advance(totals)
        return fit.converged or fit.iterations >= self.max_iterations

    def describe(self, fit: Fit, totals: Totals) -> dict[str, Any]:
        """Return a completed fit as a models table row, without the group column."""
        is_fitted = self.can_fit(totals)
        return {
            "model": self.name,
            "status": "ok" if is_fitted else "unfit",
            "n_train": round(totals.n),
            "intercept": float(fit.best[-1]) if is_fitted else None,
            "coefficients": fit.best[:-1].tolist() if is_fitted else None,
            "deviations": totals.deviations[:-1].tolist(),
            "iterations": fit.iterations,
            "converged": bool(fit.converged),
        }


def pack(
    batches: Iterator[pa.RecordBatch], n_bytes: int | None
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``group``, ``label`` and numeric columns into blocks.

    If ``n_bytes`` is set, the numeric columns are 64-bit words that together hold that many
    one-byte values.
    """
    rng = np.random.default_rng(0)
    for chunk in _iter_chunks(batches):
        labels = chunk.column(1).to_numpy()
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Labels must be 0 or 1.")
        cells = _to_matrix(chunk.columns[2:], n_bytes)
        groups = chunk.column(0).combine_chunks().dictionary_encode()
        strata = groups.indices.to_numpy() * 2 + labels.astype(np.int32)

        order = np.argsort(strata + rng.random(len(strata)) / 2)
        block_indices = [
            stratum[start : start + BLOCK_ROWS]
            for stratum in np.split(order, np.flatnonzero(np.diff(strata[order])) + 1)
            for start in range(0, len(stratum), BLOCK_ROWS)
        ]
        block_strata = strata[[indices[0] for indices in block_indices]]
        yield pa.record_batch(
            {
                "group": groups.dictionary.take(block_strata // 2),
                "label": pa.array(block_strata % 2, pa.int32()),
                "n_rows": pa.array(map(len, block_indices), pa.int32()),
                "dtype": pa.array([cells.dtype.str] * len(block_indices)),
                "cells": pa.array(
                    [cells[indices].tobytes() for indices in block_indices]
                ),
            }
        )


def fit_sample(
    sample: pa.Table, configs: Sequence[FitConfig], codes: Codes
) -> dict[str, Any]:
    """Fit one model on a group's sampled blocks, weighting each by its inverse sampling ``rate``.

    ``is_final`` is true if the sample includes every row. Otherwise the result is only a warm
    start, and at least half of the iteration budget is reserved for passes over the full data.
    """
    blocks = sample.to_pylist()
    config = configs[blocks[0]["recipe"]]
    block_sizes = sample["n_rows"].to_numpy()
    cells = np.concatenate([_decode_block(block, codes) for block in blocks])
    sampling_rates = np.repeat(sample["rate"].to_numpy(), block_sizes)
    signs = np.repeat(2.0 * sample["label"].to_numpy() - 1, block_sizes)
    design = config.design(cells)
    weights = config.weights(cells) / sampling_rates

    is_final = bool(sampling_rates.min() == 1)
    if not is_final:
        config = replace(
            config, max_iterations=config.max_iterations // 2, min_width=_SAMPLE_WIDTH
        )
    fit = config.start()
    while True:
        sums = block_sums(design, signs, weights, fit.parameters, fit.hinge, fit.width)
        totals = Totals(sums)
        if config.step(fit, totals):
            model = config.describe(fit, totals)
            return {
                "group": blocks[0]["group"],
                **model,
                "width": fit.width,
                "is_final": is_final,
            }


def add_up(
    batches: Iterable[pa.RecordBatch],
    fits: Mapping[Any, Sequence[tuple[int, FitConfig, Fit]]],
    codes: Codes,
) -> Iterator[pa.RecordBatch]:
    """Aggregate one task's blocks into partial sums per fit ID for a single training pass."""
    partial_sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block in batch.to_pylist():
            cells = _decode_block(block, codes)
            sign = 2.0 * block["label"] - 1
            design = None
            for fit_id, config, fit in fits[block["group"]]:
                design = config.design(cells) if design is None else design
                weights = config.weights(cells)
                sums = block_sums(
                    design, sign, weights, fit.parameters, fit.hinge, fit.width
                )
                partial_sums[fit_id] = partial_sums.get(fit_id, 0.0) + sums
    for fit_id, sums in partial_sums.items():
        indices = np.arange(len(sums), dtype=np.int32)
        yield pa.record_batch(
            {"fit": np.full_like(indices, fit_id), "entry": indices, "sum": sums}
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield rows in chunks of ``_ROWS_PER_SORT``, regardless of the session's Arrow batch size."""
    buffer, remaining = [], _ROWS_PER_SORT
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = _ROWS_PER_SORT
        if len(batch):
            buffer.append(batch)
            remaining -= len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_matrix(columns: Sequence[pa.ChunkedArray], n_bytes: int | None) -> np.ndarray:
    cells = np.column_stack([column.to_numpy() for column in columns])
    if not np.isfinite(cells).all():
        raise ValueError("Features and weights must not be null, NaN or infinite.")
    if n_bytes:
        return cells.astype("<i8").view(np.int8)[:, :n_bytes]
    for limits in map(np.iinfo, (np.int8, np.int16)):
        downcast = np.clip(cells, limits.min, limits.max).astype(limits.dtype)
        if np.array_equal(downcast, cells):
            return downcast
    return cells


def _decode_block(block: Mapping[str, Any], codes: Codes) -> np.ndarray:
    cells = np.frombuffer(block["cells"], block["dtype"]).reshape(block["n_rows"], -1)
    if not block.get("is_shared"):
        return cells
    group_codes = codes[block["group"]]
    return group_codes.take(
        cells + np.arange(0, group_codes.size, group_codes.shape[1])
    )
