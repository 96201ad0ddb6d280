"""Cohort membership for the standard cohorts and for analyst-defined cohorts in a rule table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import and_, eq, gt, le, ne

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from cabinpulse import survey
from cabinpulse.functions.text import all_not_null
from cabinpulse.operators.cohorts import MEMBERSHIP, Cohorts
from cabinpulse.operators.models import LOGREG
from cabinpulse.plans.experiments import build_frequency_experiment, top_rank
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.scratch import measured_checkpoint, create_local_dataframe
from cabinpulse.sources.tables import read_responses, read_table

_TRIP_COLUMNS = (
    "route_id",
    "customer_type",
    "travel_type",
    "travel_class",
    "flight_distance",
)
_FORM_COLUMNS = ("passenger_id", *_TRIP_COLUMNS, *survey.RATINGS, "satisfaction")

# Maps each rule table column to the response column it filters and the comparison operator.
_RULE_PREDICATES = {
    "class_is": ("travel_class", eq),
    "class_not": ("travel_class", ne),
    "distance_over": ("distance", gt),
    "distance_upto": ("distance", le),
    "travel_type": ("travel_type", eq),
    "customer_type": ("customer_type", eq),
}


def cohort_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every response to 'all' and to each matching class and distance cohort."""
    members = survey.COHORTS.assign(read_responses(spark, data_dir))
    return members.select("cohort", "response_id", "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split responses roughly 70/30 by ID, deterministically across runs and cohorts."""
    responses = read_responses(spark, data_dir)
    return responses.selectExpr("response_id", "if(is_train, 'train', 'test') AS split")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's test rows that duplicate a training row under a different response ID.

    Complete responses are duplicates if they match on passenger, route, trip and all closed-ended
    answers. These resubmissions inflate held-out metrics; ``leaked_share`` is the fraction of test
    rows affected.
    """
    complete = read_responses(spark, data_dir).where(all_not_null(survey.RATINGS))
    membership_counts = (
        survey.COHORTS.tag(complete)
        .groupBy(MEMBERSHIP, *_FORM_COLUMNS)
        .agg(
            expr("count_if(is_train) AS trained"),
            expr("count_if(NOT is_train) AS tested"),
        )
        .groupBy(MEMBERSHIP)
        .agg(
            expr("sum(trained + tested) AS n_rows"),
            expr("sum(trained + tested - 1) AS n_resent"),
            expr("sum(tested) AS n_test"),
            expr("sum(if(trained > 0, tested, 0)) AS n_leaked"),
        )
    )
    counts = survey.COHORTS.roll_up(membership_counts)
    return counts.selectExpr("*", "try_divide(n_leaked, n_test) AS leaked_share")


def cohort_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's size, train/test label balance, and whether a model can be fitted."""
    counts = survey.COHORTS.count(
        read_responses(spark, data_dir).withColumn(
            "is_complete", all_not_null(survey.RATINGS)
        ),
        n_satisfied=expr("label = 1"),
        n_incomplete=expr("NOT is_complete"),
        train_pos=expr("is_complete AND is_train AND label = 1"),
        train_neg=expr("is_complete AND is_train AND label = 0"),
        test_pos=expr("is_complete AND NOT is_train AND label = 1"),
        test_neg=expr("is_complete AND NOT is_train AND label = 0"),
    )
    return counts.selectExpr(
        "cohort",
        "n_rows",
        "try_divide(n_satisfied, n_rows) AS satisfied_share",
        "* EXCEPT (cohort, n_rows, n_satisfied)",
        "if(train_pos > 0 AND train_neg > 0, 'ok', 'unfit') AS status",
    )


def iter_cohort_batches(rules: DataFrame) -> Iterator[Cohorts]:
    """Convert a rule table into batches of cohorts.

    Rules are compiled to filter expressions that evaluate a whole batch in one pass, avoiding a
    cross join of responses and rules. The rules are read one partition at a time.
    """
    return Cohorts.batches(
        (rule.cohort, _rule_condition(rule)) for rule in rules.toLocalIterator()
    )


def rule_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each analyst-defined cohort's size and its satisfaction rate versus non-members."""
    responses = read_responses(spark, data_dir)
    measures = ("n_rows", "n_satisfied", "n_passengers")

    def sum_measures(bit: int) -> Column:
        sums = [
            expr(f"sum({name} * getbit({MEMBERSHIP}, {bit})) AS {name}")
            for name in measures
        ]
        return struct(expr(f"{1 << bit}L AS {MEMBERSHIP}"), *sums)

    def summarize_batch(cohorts: Cohorts) -> DataFrame:
        # Aggregate per bit rather than per bitmask, since every passenger may have a distinct mask.
        per_bit = array(*map(sum_measures, range(len(cohorts.names)))).alias("per_bit")
        partial_counts = _responses_and_passengers(cohorts.tag(responses))
        aggregated, totals = measured_checkpoint(
            partial_counts.agg(
                per_bit, *[F.sum(name).alias(name) for name in measures]
            ),
            n_rows=expr("coalesce(sum(n_rows), 0)"),
            n_satisfied=expr("coalesce(sum(n_satisfied), 0)"),
        )
        sums = aggregated.select(inline("per_bit"))
        others_share = (
            "try_divide({n_satisfied} - n_satisfied, {n_rows} - n_rows)".format(
                **totals
            )
        )
        counts = (
            cohorts.table(spark).join(cohorts.roll_up(sums), "cohort", "left").fillna(0)
        )
        return counts.selectExpr("*", "try_divide(n_satisfied, n_rows)", others_share)

    summaries = map(
        summarize_batch,
        iter_cohort_batches(read_table(spark, data_dir, "cohort_rules")),
    )
    schema = (
        "cohort string, n_rows bigint, n_satisfied bigint, n_passengers bigint, "
        "satisfied_share double, others_share double"
    )
    return _union_batches(spark, summaries, schema)


def rule_cohort_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression and rank the services for each analyst-defined cohort.

    Publishes the ``coefficients`` and ``cohorts`` tables. Each cohort's status is 'ok', 'one_label'
    or 'empty', depending on its training rows.
    """
    responses = read_responses(spark, data_dir)
    coefficients, statuses = [], []
    for cohorts in iter_cohort_batches(read_table(spark, data_dir, "cohort_rules")):
        models = build_frequency_experiment(responses, cohorts).fit(LOGREG)
        coefficients.append(
            models.coefficients().select(
                "cohort", "feature", "coefficient", top_rank(), "intercept", "n_train"
            )
        )
        statuses.append(
            cohorts.table(spark)
            .join(models.table, "cohort", "left")
            .selectExpr(
                "cohort",
                "CASE status WHEN 'ok' THEN 'ok' WHEN 'unfit' THEN 'one_label' ELSE 'empty' END",
                "coalesce(n_train, 0)",
            )
        )
    schema = (
        "cohort string, feature string, coefficient double, top_rank bigint, intercept double, "
        "n_train bigint"
    )
    tables = {
        "coefficients": _union_batches(spark, coefficients, schema),
        "cohorts": _union_batches(
            spark, statuses, "cohort string, status string, n_train bigint"
        ),
    }
    return Releases(spark, output_dir).publish(tables).read("coefficients")


def _rule_condition(rule: Row) -> Column:
    predicates = [
        compare(col(column), rule[field])
        for field, (column, compare) in _RULE_PREDICATES.items()
        if rule[field] is not None
    ]
    return reduce(and_, predicates, lit(True))


def _responses_and_passengers(tagged: DataFrame) -> DataFrame:
    """Return response counts per membership bitmask, plus one row per non-null passenger ID.

    A passenger is counted once in each cohort containing any of their responses. Response counts
    are pre-aggregated separately, so only an ID and a bitmask are shuffled per passenger.
    """
    stack_expr = "stack(2, NULL, 1, label, passenger_id, 0, 0) AS (passenger_id, n_rows, n_satisfied)"
    return (
        tagged.selectExpr(MEMBERSHIP, stack_expr)
        .groupBy(
            expr(f"if(passenger_id IS NULL, {MEMBERSHIP}, 0) AS counted_in"),
            "passenger_id",
        )
        .agg(
            expr(f"bit_or({MEMBERSHIP}) AS {MEMBERSHIP}"),
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_satisfied) AS n_satisfied"),
            expr("bigint(passenger_id IS NOT NULL) AS n_passengers"),
        )
    )


def _union_batches(
    spark: SparkSession, parts: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union the batch results under one schema. An empty rule table yields an empty DataFrame."""
    return reduce(DataFrame.union, parts, create_local_dataframe(spark, [], schema))
