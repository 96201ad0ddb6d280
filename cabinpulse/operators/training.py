"""Fitting many linear models at once: every ``ModelSpec`` on every group of a DataFrame.

Spark ML fits one model per call and scans its input at least once per iteration. Here all groups
and models share a small number of passes:

1. Rows are packed into compact blocks within each partition and cached. They are never shuffled.
2. Each model is fitted on a bounded sample of its group. If the sample covers the whole group, the
   fit is final; otherwise it serves as a warm start close to the minimum.
3. Models for larger groups take Newton steps on the full data: tasks compute partial sums over
   their blocks and Spark aggregates them. This takes about three passes for a logistic regression
   and four to eight for an SVM. Larger groups need fewer passes; nearly separable data needs more.

Both paths use the same convergence criterion, so a model's precision does not depend on group size.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabinpulse.functions.text import quoted
from cabinpulse.operators import blocks, newton
from cabinpulse.operators.blocks import FitConfig
from cabinpulse.operators.cohorts import MEMBERSHIP
from cabinpulse.operators.joins import LookupTable
from cabinpulse.operators.models import MODEL_COLUMNS, Models, ModelSpec
from cabinpulse.operators.newton import Fit, Totals
from cabinpulse.operators.shared_codes import SharedEncoding
from cabinpulse.sources.scratch import (
    checkpoint,
    measured_checkpoint,
    create_local_dataframe,
    task_count,
)

log = logging.getLogger(__name__)

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(blocks)
cloudpickle.register_pickle_by_value(newton)

MAX_ITERATIONS = 100
SAMPLE_ROWS_PER_LABEL = 10_000
MODELS_PER_WAVE = 2_000
"""Approximate number of models sharing passes. Only their parameters and sums are collected."""

# Every task emits partial sums for every model, so cap the tasks instead of using one per split.
_PASS_TASKS_PER_SLOT = 4
_BATCH_BYTES = 2 << 20


class Trainer:
    """Caches training rows as blocks so that repeated ``fit`` calls read the source only once.

    ``features`` and ``weights`` are non-null numeric columns, and ``label`` is 0 or 1.
    Rows with a null ``by`` are ignored. Use as a context manager to release the cache on exit.

    With ``shared``, the features are unencoded categorical values and the groups are its cohorts.
    A row is then packed once, regardless of how many cohorts it belongs to.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        by: str = "cohort",
        label: str = "label",
        weights: Sequence[str] = (),
        shared: SharedEncoding | None = None,
    ):
        self.features = tuple(features)
        self.by = by
        self.weights = tuple(weights)
        self._spark = rows.sparkSession
        self._codes = shared.codes if shared else {}
        if shared:
            self._packed = self._pack(shared.number(rows), MEMBERSHIP, label).persist()
            self._blocks = shared.deal(self._packed)
        else:
            self._blocks = self._packed = self._pack(rows, by, label).persist()
        self._group_column = (
            f"group {self._blocks.schema['group'].dataType.simpleString()}"
        )

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()

    def fit(
        self,
        specs: Sequence[ModelSpec],
        groups: Sequence[Any] | None = None,
        min_per_label: int = 1,
        max_iterations: int = MAX_ITERATIONS,
    ) -> Models:
        """Fit every spec on every group, or on the given ``groups``.

        A model with fewer than ``min_per_label`` rows of either label is marked 'unfit' and does
        not stop the others.
        """
        if not specs or len({spec.name for spec in specs}) < len(specs):
            raise ValueError("Give at least one model, and each a name of its own.")
        if min_per_label < 1 or max_iterations < 2:
            raise ValueError(
                "A fit needs at least one row per label and two iterations."
            )
        configs = {
            spec.name: self._recipe(spec, min_per_label, max_iterations)
            for spec in specs
        }
        sample_fits, stats = measured_checkpoint(
            self._fit_samples(list(configs.values()), groups),
            n_open=expr("count_if(NOT is_final)"),
        )
        model_dfs = [sample_fits.where("is_final").drop("width", "is_final")]
        n_waves = math.ceil(stats["n_open"] / MODELS_PER_WAVE)
        for wave in range(n_waves):
            pending = sample_fits.where(
                f"NOT is_final AND pmod(xxhash64(group), {n_waves}) = {wave}"
            )
            finished = self._fit_whole_groups(configs, pending.collect())
            wave_df = create_local_dataframe(self._spark, finished, model_dfs[0].schema)
            model_dfs.append(checkpoint(wave_df) if n_waves > 1 else wave_df)

        models = Models(
            reduce(DataFrame.union, model_dfs).withColumnRenamed("group", self.by),
            self.features,
            self.by,
        )
        if models.n_unconverged:
            log.warning(
                "%d models stopped at %d iterations",
                models.n_unconverged,
                max_iterations,
            )
        return models

    def measure(
        self, spec: ModelSpec, group_params: Mapping[Any, Sequence[float]]
    ) -> dict[Any, Totals]:
        """Compute the loss, gradient and Hessian for the given groups in one pass.

        ``group_params`` maps each group to its coefficients followed by its intercept. Every group
        must be non-empty.
        """
        config = self._recipe(spec)
        fits = [
            (group, config, config.start(params))
            for group, params in group_params.items()
        ]
        return (
            dict(zip(group_params, self._run_pass(dict(enumerate(fits))).values()))
            if fits
            else {}
        )

    def _recipe(
        self,
        spec: ModelSpec,
        min_per_label: int = 1,
        max_iterations: int = MAX_ITERATIONS,
    ) -> FitConfig:
        if unknown := set(spec.features or ()) - set(self.features):
            raise ValueError(f"Not among the trainer's features: {sorted(unknown)}")
        if spec.weight and spec.weight not in self.weights:
            raise ValueError(f"Not among the trainer's weights: {spec.weight}")
        mask = np.array(
            [spec.features is None or name in spec.features for name in self.features]
        )
        weight_index = (
            len(self.features) + self.weights.index(spec.weight)
            if spec.weight
            else None
        )
        is_hinge = spec.loss == "hinge"
        return FitConfig(
            spec.name,
            is_hinge,
            spec.penalty,
            mask,
            weight_index,
            min_per_label,
            max_iterations,
        )

    def _pack(self, rows: DataFrame, by: str, label: str) -> DataFrame:
        """Pack rows into blocks. Arrow overhead is per value, so eight bytes share one bigint."""
        names = [*self.features, *self.weights]
        types = dict(rows.dtypes)
        n_bytes = (
            len(names) if all(types.get(name) == "tinyint" for name in names) else None
        )
        if n_bytes:
            shifted = [
                f"shiftleft({quoted(n)} & 255L, {i % 8 * 8})"
                for i, n in enumerate(names)
            ]
            values = [
                " | ".join(shifted[start : start + 8]) for start in range(0, n_bytes, 8)
            ]
        else:
            values = [f"double({quoted(name)})" for name in names]
        projected = rows.where(f"{quoted(by)} IS NOT NULL").selectExpr(
            *[
                f"{c} AS c{i}"
                for i, c in enumerate([quoted(by), quoted(label), *values])
            ]
        )
        schema = f"group {types[by]}, {blocks.BLOCK_SCHEMA}"
        return projected.mapInArrow(partial(blocks.pack, n_bytes=n_bytes), schema)

    @cached_property
    def _samples(self) -> DataFrame:
        """The blocks downsampled to about ``SAMPLE_ROWS_PER_LABEL`` rows per group and label."""
        rates = self._blocks.groupBy("group", "label").agg(
            expr(f"least(1D, {SAMPLE_ROWS_PER_LABEL} / sum(n_rows)) AS rate")
        )
        # This job materializes the packed blocks, unless an earlier pass already did.
        with _limit_batch_size(self._spark):
            lookup = LookupTable(rates)
        # Stochastic rounding keeps the sample bounded when a group has millions of blocks.
        return (
            lookup.join_to(self._blocks, ["group", "label"])
            .selectExpr(
                "*", "int(least(n_rows, floor(n_rows * rate + rand(0)))) AS n_taken"
            )
            .selectExpr(
                "* EXCEPT (n_rows, n_taken, cells)",
                "n_taken AS n_rows",
                "substr(cells, 1, n_taken * int(length(cells) / n_rows)) AS cells",
            )
            .where("n_rows > 0")
        )

    def _fit_samples(
        self, configs: Sequence[FitConfig], groups: Sequence[Any] | None
    ) -> DataFrame:
        """Fit each config on each group's sample on the executors; return one row per pair."""
        samples = (
            self._samples if groups is None else _filter_groups(self._samples, groups)
        )
        schema = StructType.fromDDL(
            f"{self._group_column}, {MODEL_COLUMNS}, width double, is_final boolean"
        )
        arrow_schema = to_arrow_schema(schema)
        codes = self._codes

        def fit_sample(sample: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [blocks.fit_sample(sample, configs, codes)], arrow_schema
            )

        # The samples are small but expensive to fit, so AQE must not coalesce their partitions.
        return (
            samples.selectExpr(
                "*", f"explode(sequence(0, {len(configs) - 1})) AS recipe"
            )
            .repartition(task_count(self._spark), "group", "recipe")
            .groupBy("group", "recipe")
            .applyInArrow(fit_sample, schema)
        )

    def _fit_whole_groups(
        self, configs: Mapping[str, FitConfig], warm_starts: list[Row]
    ) -> list[tuple]:
        """Fit on the full data from ``warm_starts`` and return rows for the models table."""
        active_fits = {}
        for fit_id, start in enumerate(warm_starts):
            config = configs[start.model]
            params = (
                [*start.coefficients, start.intercept] if start.status == "ok" else None
            )
            fit = config.start(params, start.width, start.iterations)
            active_fits[fit_id] = start.group, config, fit

        finished = []
        while active_fits:
            log.debug("Newton pass for %d models", len(active_fits))
            for fit_id, totals in self._run_pass(active_fits).items():
                group, config, fit = active_fits[fit_id]
                if config.step(fit, totals):
                    finished.append((group, *config.describe(fit, totals).values()))
                    del active_fits[fit_id]
        return finished

    def _run_pass(
        self, active_fits: Mapping[int, tuple[Any, FitConfig, Fit]]
    ) -> dict[int, Totals]:
        """Compute the totals for every active fit at its current parameters."""
        fits_by_group = defaultdict(list)
        for fit_id, (group, config, fit) in active_fits.items():
            fits_by_group[group].append((fit_id, config, fit))
        sum_partition = partial(blocks.add_up, fits=fits_by_group, codes=self._codes)
        n_tasks = _PASS_TASKS_PER_SLOT * task_count(self._spark)
        df = _filter_groups(self._blocks, list(fits_by_group)).coalesce(n_tasks)
        df = df.mapInArrow(sum_partition, "fit int, entry int, sum double")
        # Skip the shuffle when the partial sums are no larger than a full wave's aggregated totals.
        if n_tasks * len(active_fits) > MODELS_PER_WAVE:
            df = df.groupBy("fit", "entry").agg(expr("sum(sum) AS sum"))
        with _limit_batch_size(self._spark):
            sums = df.toArrow().group_by(["fit", "entry"], use_threads=False)
        sums = sums.aggregate([("sum", "sum")]).sort_by(
            [(key, "ascending") for key in sums.keys]
        )
        vectors = sums["sum_sum"].to_numpy().reshape(len(active_fits), -1)
        return {
            fit_id: Totals(vector)
            for fit_id, vector in zip(sorted(active_fits), vectors)
        }


def fit_models(
    rows: DataFrame,
    features: Sequence[str],
    specs: Sequence[ModelSpec],
    by: str = "cohort",
    label: str = "label",
    **options: Any,
) -> Models:
    """Fit every spec on every group of column ``by``, passing ``options`` to ``Trainer.fit``."""
    weights = sorted({spec.weight for spec in specs if spec.weight})
    with Trainer(rows, features, by, label, weights) as trainer:
        return trainer.fit(specs, **options)


def _filter_groups(packed: DataFrame, groups: Sequence[Any]) -> DataFrame:
    return packed.where(col("group").isin(list(groups)))


@contextmanager
def _limit_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about ``_BATCH_BYTES``.

    When each row is a block, or the session has raised Spark's limits, one batch could otherwise
    contain millions of training rows, and worker memory would grow with task size.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    size = str(_BATCH_BYTES)
    previous = spark.conf.get(key, None)
    if previous == size:
        # If a job in another thread set the limit, that job also restores the previous value.
        yield
        return
    spark.conf.set(key, size)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
