"""Single-scan Pearson correlations of small integer columns across overlapping cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sqrt, try_divide

from cabinpulse.functions.text import name_at, quoted
from cabinpulse.operators.cohorts import MEMBERSHIP, Cohorts


def compute_correlations(
    df: DataFrame, columns: Sequence[str], cohorts: Cohorts
) -> DataFrame:
    """Return the upper triangle of each cohort's correlation matrix (null for constant columns).

    The columns must not contain nulls. The matrix is derived from integer sums and sums of
    products, which are exact and can be rolled up from membership bitmasks to cohorts.
    """
    names = [quoted(name) for name in columns]
    aliases = [f"product_{j}" for j in range(len(names))]
    sums_df = (
        cohorts.tag(df)
        .selectExpr(
            "*", f"posexplode(array({', '.join(names)})) AS (_position, _value)"
        )
        .groupBy(MEMBERSHIP, "_position")
        .agg(
            expr("count(*) AS n"),
            expr("sum(_value) AS total"),
            *[
                expr(f"sum(_value * {name}) AS {alias}")
                for name, alias in zip(names, aliases)
            ],
        )
    )
    moments_sql = f"struct(_position, total, array({', '.join(aliases)}) AS products)"
    return (
        cohorts.roll_up(sums_df, ["_position"])
        .groupBy("cohort", "n")
        .agg(expr(f"sort_array(collect_list({moments_sql})) AS matrix"))
        .selectExpr("*", "posexplode(matrix) AS (i, a)")
        .selectExpr("*", "posexplode(matrix) AS (j, b)")
        .where("i < j")
        .select(
            "cohort",
            name_at("i", columns).alias("variable_a"),
            name_at("j", columns).alias("variable_b"),
            "n",
            try_divide(
                _scaled_covariance("a", "b", "j"),
                sqrt(
                    _scaled_covariance("a", "a", "i")
                    * _scaled_covariance("b", "b", "j")
                ),
            ).alias("correlation"),
        )
    )


def _scaled_covariance(left: str, right: str, index_col: str) -> Column:
    """Return covariance times n squared. Decimals avoid overflow and catastrophic cancellation."""
    return expr(
        f"""double(cast(n AS decimal(18)) * cast({left}.products[{index_col}] AS decimal(18))
                   - cast({left}.total AS decimal(18)) * cast({right}.total AS decimal(18)))"""
    )
