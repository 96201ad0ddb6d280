"""Model-free response profiling: data quality and how each rating relates to satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, when

from cabinpulse import survey
from cabinpulse.functions.text import all_on_scale, literal, parse_integer
from cabinpulse.operators.cohorts import MEMBERSHIP
from cabinpulse.operators.correlation import compute_correlations
from cabinpulse.operators.vocabulary import count_cohort_values, count_values
from cabinpulse.sources.scratch import create_local_dataframe
from cabinpulse.sources.tables import read_responses, read_table

STUDY_COLUMNS = ("satisfaction", "travel_class", "flight_distance", *survey.RATINGS)
TEXT_COLUMNS = ("customer_type", "travel_type", *STUDY_COLUMNS, "remarks")

SKETCH_BITS = 14
"""HyperLogLog sketches of this size have a standard error of 0.8%."""


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and unexpected values per study column; both affect labels, cohorts or codes."""
    column, value = col("feature"), col("value")
    is_expected = (
        when(column == "satisfaction", value.isin(*survey.OUTCOMES))
        .when(column == "travel_class", value.isin(*survey.TRAVEL_CLASSES))
        .when(column == "flight_distance", parse_integer("value").isNotNull())
        .otherwise(all_on_scale(["value"], survey.WORST_RATING, survey.BEST_RATING))
    )
    counts = count_values(
        read_table(spark, data_dir, "survey_responses"), STUDY_COLUMNS
    )
    zero_counts = create_local_dataframe(
        spark, [(name, None, 0) for name in STUDY_COLUMNS], counts.schema
    )
    return (
        counts.union(zero_counts)
        .withColumn("is_expected", when(value.isNotNull(), is_expected))
        .groupBy(column.alias("column_name"))
        .agg(
            expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            expr("sum(if(is_expected, n, 0)) AS n_expected"),
            expr("sum(if(NOT is_expected, n, 0)) AS n_unexpected"),
            expr("count(value) AS n_distinct"),
            expr(
                "min(if(NOT is_expected, struct(-n, value), NULL)).value AS top_unexpected"
            ),
        )
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality per cohort, to detect any too high to encode."""
    # Hash the values first because the sketch would skip empty strings.
    sketch_exprs = ", ".join(
        f"""named_struct(
            'column_name', {literal(name)}, 'n_filled', count({name}),
            'sketch', hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS}))"""
        for name in TEXT_COLUMNS
    )
    sketches = (
        survey.COHORTS.tag(read_responses(spark, data_dir))
        .groupBy(MEMBERSHIP)
        .agg(expr(f"array({sketch_exprs}) AS columns"))
        .selectExpr(MEMBERSHIP, "inline(columns)")
    )
    return (
        survey.COHORTS.expand(sketches)
        .groupBy("cohort", "column_name")
        .agg(
            expr("sum(n_filled) AS n_filled"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct"),
        )
    )


def satisfaction_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the satisfaction rate for each value of each rating, per cohort."""
    window = "OVER (PARTITION BY cohort, feature)"
    return _rating_counts(read_responses(spark, data_dir)).selectExpr(
        "*",
        "n_satisfied / n AS satisfied_share",
        f"try_divide(n_satisfied / n, sum(n_satisfied) {window} / sum(n) {window}) AS lift",
    )


def single_rating_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's univariate ROC AUC for satisfaction, by value and by frequency code."""
    counts = _rating_counts(
        read_responses(spark, data_dir).where(survey.has_valid_ratings())
    )
    # Each window partition has at most one row per value on the rating scale.
    window = Window.partitionBy("cohort", "feature")
    orderings = {
        "value": window.orderBy("rating"),
        "code": window.orderBy(desc("n"), "rating"),
    }
    ranked = counts.selectExpr("*", "n_satisfied AS pos", "n - n_satisfied AS neg")
    for name, ordering in orderings.items():
        ranked = ranked.withColumns(
            {
                f"{name}_place": row_number().over(ordering),
                f"{name}_wins": col("pos")
                * (F.sum("neg").over(ordering) - col("neg") / 2),
            }
        )
    is_ascending = "bool_and(value_place = code_place)"
    is_descending = "min(value_place + code_place) = max(value_place + code_place)"
    return ranked.groupBy("cohort", "feature").agg(
        expr("sum(n) AS n"),
        expr("try_divide(sum(value_wins), double(sum(pos)) * sum(neg)) AS value_auc"),
        expr("try_divide(sum(code_wins), double(sum(pos)) * sum(neg)) AS code_auc"),
        expr(f"{is_ascending} OR {is_descending} AS order_kept"),
    )


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the ratings with each other and with the label, per cohort."""
    responses = read_responses(spark, data_dir).where(survey.has_valid_ratings())
    typed = responses.withColumns(survey.rating_values())
    return compute_correlations(typed, [*survey.RATINGS, "label"], survey.COHORTS)


def _rating_counts(responses: DataFrame) -> DataFrame:
    typed = responses.withColumns(survey.rating_values())
    counts = count_cohort_values(
        typed, survey.RATINGS, survey.COHORTS, n_satisfied=F.sum("label")
    )
    return counts.withColumnRenamed("value", "rating")
