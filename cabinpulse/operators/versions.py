"""Deduplicating and upserting versioned rows to handle corrections and redeliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cabinpulse.functions.text import quoted


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` with nulls lowest.

    Uses an aggregation instead of a window so that rows are partially aggregated before the shuffle.
    """
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest_expr = f"max_by(struct({value_cols}), struct({', '.join(map(quoted, version_cols))})) AS _newest"
    latest_df = df.groupBy(*keys).agg(expr(latest_expr)).select(*keys, "_newest.*")
    return latest_df.selectExpr(*map(quoted, df.columns))


def upsert(
    target: DataFrame, changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Merge changes into a table with one row per ``key``, keeping the highest version.

    ``origin`` marks each row as 'kept', 'updated' or 'inserted'. It carries over to later merges,
    so replaying the changes or splitting them into batches gives the same result. The target is
    scanned and shuffled once, and the join has no key skew because keys are unique on both sides.
    """
    if "origin" not in target.columns:
        target = target.withColumn("origin", lit("kept"))
    columns = [quoted(name) for name in target.columns if name != "origin"]
    latest_df = get_latest_versions(changes.selectExpr(*columns), [key], version_cols)
    old = target.alias("old")
    new = latest_df.withColumn("origin", lit("inserted")).alias("new")

    def build_version_expr(alias: str) -> str:
        return (
            f"struct({', '.join(f'{alias}.{quoted(name)}' for name in version_cols)})"
        )

    is_newer = f"new.origin IS NOT NULL AND {build_version_expr('new')} > {build_version_expr('old')}"
    origin = "if(old.origin <> 'inserted', 'updated', 'inserted')"
    return (
        old.join(new, expr(f"old.{quoted(key)} = new.{quoted(key)}"), "full")
        .selectExpr("*", f"old.origin IS NULL OR ({is_newer}) AS _wins")
        .selectExpr(
            *[f"if(_wins, new.{name}, old.{name}) AS {name}" for name in columns],
            f"if(_wins, {origin}, old.origin) AS origin",
        )
    )
