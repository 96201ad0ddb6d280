"""Cohorts: named, possibly overlapping subsets of a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from cabinpulse.functions.text import literal
from cabinpulse.sources.scratch import create_local_dataframe

MEMBERSHIP = "membership"
MAX_COHORTS = 63


@dataclass(frozen=True)
class Cohorts:
    """Named filter conditions, as SQL strings or columns. A null condition excludes the row.

    Each row's cohorts are encoded in a ``membership`` bitmask. Aggregating by the bitmask before
    expanding to cohorts processes each row once, regardless of how the cohorts overlap.
    """

    conditions: Mapping[str, Column | str]

    def __post_init__(self) -> None:
        if not 0 < len(self.conditions) <= MAX_COHORTS:
            raise ValueError(
                f"Give 1 to {MAX_COHORTS} cohorts; Cohorts.batches splits more."
            )

    @classmethod
    def batches(
        cls,
        conditions: Iterable[tuple[str, Column | str]],
        batch_size: int = MAX_COHORTS,
    ) -> Iterator[Cohorts]:
        """Split named conditions into batches of at most ``batch_size`` cohorts."""
        remaining = iter(conditions)
        while batch := dict(islice(remaining, batch_size)):
            yield cls(batch)

    @property
    def names(self) -> list[str]:
        return list(self.conditions)

    def only(self, *names: str) -> Cohorts:
        """Return the subset of cohorts with the given names."""
        return Cohorts({name: self.conditions[name] for name in names})

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cohort``, so that reports can include empty cohorts."""
        return create_local_dataframe(
            spark, [(name,) for name in self.names], "cohort string"
        )

    def members(self, df: DataFrame, name: str) -> DataFrame:
        """Filter ``df`` to the rows in the named cohort."""
        return df.where(self.conditions[name])

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the ``membership`` bitmask. With a single cohort, also filter rows at the scan."""
        if len(self.conditions) == 1:
            return self.members(df, *self.names).selectExpr("*", f"1L AS {MEMBERSHIP}")
        flags = {
            f"_in_cohort_{bit}": (
                expr(condition) if isinstance(condition, str) else condition
            )
            for bit, condition in enumerate(self.conditions.values())
        }
        mask = " | ".join(
            f"if({flag}, {1 << bit}L, 0L)" for bit, flag in enumerate(flags)
        )
        return df.withColumns(flags).withColumn(MEMBERSHIP, expr(mask)).drop(*flags)

    def expand(self, tagged_df: DataFrame) -> DataFrame:
        """Explode ``membership`` into one row per matching ``cohort`` and drop the bitmask."""
        names_sql = f"array({', '.join(map(literal, self.conditions))})"
        return (
            tagged_df.selectExpr(f"posexplode({names_sql}) AS (_bit, cohort)", "*")
            .where(f"getbit({MEMBERSHIP}, _bit) = 1")
            .drop(MEMBERSHIP, "_bit")
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and matching ``cohort``."""
        return self.expand(self.tag(df))

    def roll_up(self, sums_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Roll up sums by ``membership`` and ``keys`` into sums by ``cohort`` and ``keys``."""
        measure_cols = [
            name for name in sums_df.columns if name not in (MEMBERSHIP, *keys)
        ]
        sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
        return self.expand(sums_df).groupBy("cohort", *keys).agg(*sum_exprs)

    def count(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Return ``n_rows`` and a count per condition for every cohort, including empty ones."""
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        counts_df = (
            self.tag(df).groupBy(MEMBERSHIP).agg(F.count("*").alias("n_rows"), *counts)
        )
        all_cohorts_mask = (1 << len(self.conditions)) - 1
        zeros_df = create_local_dataframe(
            df.sparkSession,
            [(all_cohorts_mask, 0, *[0] * len(counts))],
            counts_df.schema,
        )
        return self.roll_up(counts_df.union(zeros_df))
