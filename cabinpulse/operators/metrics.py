"""Binary classification metrics, grouped by ``keys``. Undefined ratios are null, never 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, expr, when

from cabinpulse.functions.scores import logistic_loss
from cabinpulse.functions.text import quoted
from cabinpulse.operators.cohorts import MEMBERSHIP, Cohorts
from cabinpulse.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    with_running_totals,
    with_window_totals,
)

CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
"""Maps each confusion matrix cell to its (label, prediction) pair."""

RATES = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}

HARD_AUC = "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2"
"""ROC AUC for hard (0/1) predictions."""

# Positive-negative pair counts use doubles because they can overflow a 64-bit integer. A pair is
# concordant if the positive has the higher margin; ties count as half.
_ALL_PAIRS = "double(sum(pos)) * sum(neg)"
_CONCORDANT_PAIRS = "sum(pos * (neg_before + neg / 2))"


def confusion_counts(
    label: str = "label", prediction: str = "prediction"
) -> list[Column]:
    """Return aggregates for ``tp``, ``fp``, ``fn`` and ``tn``, ignoring null predictions."""
    return [
        expr(
            f"count_if({quoted(label)} = {actual} AND {quoted(prediction)} = {pred}) AS {cell}"
        )
        for cell, (actual, pred) in CONFUSION_CELLS.items()
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy and positive-class (label 1) precision, recall and F1 to confusion counts."""
    return counts.selectExpr(
        "*", *[f"{formula} AS {name}" for name, formula in RATES.items()]
    )


def confusion_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute confusion counts and rates in one aggregation. Supports streaming DataFrames."""
    return with_rates(
        scored_df.groupBy(*keys).agg(*confusion_counts(label, prediction))
    )


def accuracy_and_loss(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``accuracy`` and mean ``log_loss`` from ``margin`` and ``label``."""
    return scored_df.groupBy(*keys).agg(
        expr("count(*) AS n"),
        expr("avg(int(int(margin > 0) = label)) AS accuracy"),
        avg(logistic_loss()).alias("log_loss"),
    )


def margin_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    cohorts: Cohorts | None = None,
) -> DataFrame:
    """Compute confusion counts and rates for ``margin > 0``, plus the exact ROC ``auc``.

    Concordant pairs are counted within each margin range slice, then across slices. ``weight``
    names a frequency weight column. If the rows were tagged by ``cohorts``, each group is
    reported per ``cohort``.
    """
    confusion_exprs = [
        expr(
            f"sum(if(int(margin > 0) = {pred}, {'pos' if actual else 'neg'}, 0)) AS {cell}"
        )
        for cell, (actual, pred) in CONFUSION_CELLS.items()
    ]
    group_cols = [*keys, MEMBERSHIP] if cohorts else keys
    sliced_df, _ = assign_range_slices(
        _margin_histogram(scored_df, group_cols, weight), "margin"
    )
    if cohorts:
        ranked_df = _cumulative_counts_by_cohort(
            sliced_df, [SLICE_COLUMN, *keys], cohorts
        )
        keys = [*keys, "cohort"]
        concordant_sql = "sum(pos * neg_beaten)"
    else:
        ranked_df = with_window_totals(
            sliced_df, [SLICE_COLUMN, *keys], "margin", before=["neg"]
        )
        concordant_sql = _CONCORDANT_PAIRS
    slice_totals_df = (
        ranked_df.groupBy(SLICE_COLUMN, *keys)
        .agg(*confusion_exprs, expr(f"{concordant_sql} AS pairs"))
        .selectExpr("*", "tp + fn AS pos", "fp + tn AS neg")
    )
    counts_df = (
        with_window_totals(slice_totals_df, keys, SLICE_COLUMN, before=["neg"])
        .groupBy(*keys)
        .agg(
            *[expr(f"sum({cell}) AS {cell}") for cell in CONFUSION_CELLS],
            expr(
                f"try_divide(sum(pairs + double(pos) * neg_before), {_ALL_PAIRS}) AS auc"
            ),
        )
    )
    return with_rates(counts_df).select(*keys, *CONFUSION_CELLS, *RATES, "auc")


def threshold_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts for ``margin >= threshold`` at every distinct margin.

    ``point`` is the 1-based rank of the threshold within its group, in descending order.
    """
    return _cumulative_counts(scored_df, keys).selectExpr(
        *map(quoted, keys),
        "points_total - points_before AS point",
        "margin AS threshold",
        "pos_total - pos_before AS tp",
        "neg_total - neg_before AS fp",
        "pos_before AS fn",
        "neg_before AS tn",
    )


def calibration(
    scored_df: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed rates in exact quantile bins; tied margins share a ``bin``."""
    bin_sql = (
        f"int({n_bins:d} * (pos_before + neg_before) DIV (pos_total + neg_total)) + 1"
    )
    return (
        _cumulative_counts(scored_df, keys)
        .groupBy(*keys, expr(f"{bin_sql} AS bin"))
        .agg(
            expr("sum(pos + neg) AS n"),
            expr("min(margin) AS min_margin"),
            expr("max(margin) AS max_margin"),
            expr(
                "sum((pos + neg) / (1 + exp(-margin))) / sum(pos + neg) AS mean_probability"
            ),
            expr("sum(pos) / sum(pos + neg) AS positive_share"),
            expr("max(pos_total / (pos_total + neg_total)) AS overall_share"),
        )
        .selectExpr(
            "* EXCEPT (overall_share)",
            "try_divide(positive_share, overall_share) AS lift",
        )
    )


def approx_auc(
    scored_df: DataFrame, keys: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate ``auc`` within ``max_error``, with exact ``n_pos`` and ``n_neg``.

    To avoid shuffling the input rows, each label's margins are summarised by k evenly spaced
    quantiles from a sketch. Each CDF shifts by at most 1/k, so the AUC error is at most 2/k,
    regardless of the margins' range or ties.
    """
    k = round(2 / max_error) + 1
    midpoints_sql = f"array({', '.join(f'{(i + 0.5) / k!r}D' for i in range(k))})"
    sketches_df = scored_df.groupBy(*keys, "label").agg(
        expr("count(*) AS n"),
        expr(f"percentile_approx(margin, {midpoints_sql}, {10 * k}) AS margins"),
    )
    quantiles_df = sketches_df.selectExpr(
        "* EXCEPT (margins)", "explode(margins) AS margin"
    )
    histogram_df = quantiles_df.groupBy(*keys, "margin").agg(
        expr("count_if(label = 1) AS pos"),
        expr("count_if(label = 0) AS neg"),
        expr("max(n * label) AS n_pos"),
        expr("max(n * (1 - label)) AS n_neg"),
    )
    # Each group has at most 2 * k rows here, so it fits in a single window partition.
    return (
        with_window_totals(histogram_df, keys, "margin", before=["neg"])
        .groupBy(*keys)
        .agg(
            expr("max(n_pos) AS n_pos"),
            expr("max(n_neg) AS n_neg"),
            expr(f"try_divide({_CONCORDANT_PAIRS}, {_ALL_PAIRS}) AS auc"),
        )
    )


def mcnemar(
    pairs_df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute McNemar's table and uncorrected statistic from ``a_right`` and ``b_right``."""
    weight_sql = quoted(weight) if weight else "1L"
    contingency_df = pairs_df.groupBy(*keys).agg(
        expr(f"sum({weight_sql}) AS n_shared"),
        expr(f"sum(if(a_right AND b_right, {weight_sql}, 0)) AS both_right"),
        expr(f"sum(if(a_right AND NOT b_right, {weight_sql}, 0)) AS only_a_right"),
        expr(f"sum(if(b_right AND NOT a_right, {weight_sql}, 0)) AS only_b_right"),
        expr(f"sum(if(a_right OR b_right, 0, {weight_sql})) AS both_wrong"),
    )
    diff_sql = "(only_a_right - only_b_right)"
    return contingency_df.selectExpr(
        "*",
        f"{diff_sql} / n_shared AS accuracy_gap",
        f"try_divide(pow({diff_sql}, 2), only_a_right + only_b_right) AS chi_square",
    )


def compare_scorers(outcomes_df: DataFrame, item_col: str) -> DataFrame:
    """Run ``mcnemar`` for each pair of scorers that share an item, with ``scorer_a < scorer_b``.

    ``outcomes_df`` has one row per item and ``scorer``, with an ``is_right`` flag. Items are
    pre-aggregated by outcome pattern, so scorers are paired once per pattern rather than per item.
    """
    pattern = expr("sort_array(collect_list(struct(scorer, is_right))) AS pattern")
    patterns_df = outcomes_df.groupBy(item_col).agg(pattern).groupBy("pattern").count()
    pairs_df = patterns_df.selectExpr(
        "*", "posexplode(pattern) AS (place, a)"
    ).selectExpr(
        "count",
        "a.scorer AS scorer_a",
        "a.is_right AS a_right",
        "inline(slice(pattern, place + 2, size(pattern))) AS (scorer_b, b_right)",
    )
    return mcnemar(pairs_df, ["scorer_a", "scorer_b"], weight="count")


def _margin_histogram(
    scored_df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count labels per group and distinct finite ``margin``. Adding 0 normalises -0 to 0."""
    weight_sql = quoted(weight) if weight else "1L"
    return scored_df.groupBy(*keys, expr("margin + 0D AS margin")).agg(
        expr(f"sum({weight_sql} * label) AS pos"),
        expr(f"sum({weight_sql} * (1 - label)) AS neg"),
    )


def _cumulative_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    histogram_df = _margin_histogram(scored_df, keys).selectExpr("*", "1 AS points")
    return with_running_totals(histogram_df, keys, "margin", ["pos", "neg", "points"])


def _cumulative_counts_by_cohort(
    histogram_df: DataFrame, keys: Sequence[str], cohorts: Cohorts
) -> DataFrame:
    """Expand bounded-size groups by ``cohort`` with cumulative counts, sharing a single sort.

    ``neg_beaten`` counts the cohort's negatives with a lower margin, plus half of those that tie.
    Rows with different memberships can tie, so the windows use range frames.
    """
    window = Window.partitionBy(*keys).orderBy("margin")
    running_window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    neg_counts, cases = {}, []
    for bit, name in enumerate(cohorts.names):
        neg_sum = expr(f"sum(neg * getbit({MEMBERSHIP}, {bit}))")
        neg_counts[f"_beaten_{bit}"] = (
            neg_sum.over(running_window) - neg_sum.over(ties_window) / 2
        )
        cases.append(when(col("cohort") == name, col(f"_beaten_{bit}")))
    ranked_df = cohorts.expand(histogram_df.withColumns(neg_counts))
    return ranked_df.withColumn("neg_beaten", coalesce(*cases)).drop(*neg_counts)
