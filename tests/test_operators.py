"""Test column functions and operators against hand-computed results and Spark ML."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from cabinpulse import survey
from cabinpulse.functions import sampling, scores, text
from cabinpulse.operators import joins, metrics, ordering
from cabinpulse.operators.cohorts import MAX_COHORTS, Cohorts
from cabinpulse.operators.ranking import rank_terms
from cabinpulse.operators.vocabulary import Vocabulary
from cabinpulse.sources.scratch import create_local_dataframe
from tests.comparing import assert_fields, collect_sorted_rows


def evaluate(spark, column, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"`a b.c` {data_type}"
    )
    return [result for (result,) in df.select(column).collect()]


def test_binary_label_requires_exact_match(spark):
    texts = ["it's ${ok}", "It's ${ok}", "it's ${ok} ", None]
    assert evaluate(spark, text.binary_label("a b.c", "it's ${ok}"), texts) == [
        1,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_is_independent_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cases = {" 937 ": 937, "+3001": 3001, "0950": 950, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        ["3000.5", "812.0", "1,250", "2147483648", "12\n", "\t1", "", None]
    )
    assert evaluate(session, text.parse_integer("a b.c"), cases) == list(cases.values())


def test_strip_code_suffix_removes_one_trailing_suffix(spark):
    cases = {
        "Seat Comfort_indexed": "Seat Comfort",
        "a_indexed_b_indexed": "a_indexed_b",
    }
    cases |= {"a_indexed_indexed": "a_indexed", "a_indexed\n": "a_indexed\n"}
    assert evaluate(spark, text.strip_code_suffix("a b.c"), cases) == list(
        cases.values()
    )


def test_losses_do_not_overflow(spark):
    df = create_local_dataframe(
        spark, [(1e4, 0), (1e4, 1), (0.0, 1), (None, 1)], "margin double, label int"
    )
    losses = df.select(scores.logistic_loss(), scores.hinge_loss()).collect()
    assert losses == [
        (1e4, 1e4 + 1),
        (0, 0),
        (pytest.approx(math.log(2)), 1),
        (None, None),
    ]


def test_train_split_is_determined_by_key_share_and_seed(spark):
    def get_train_ids(df, **options):
        return {
            row.id for row in df.where(sampling.in_training("id", **options)).collect()
        }

    df = spark.range(10_000)
    ids = get_train_ids(df)
    assert len(ids) == pytest.approx(7000, abs=150)
    assert get_train_ids(df.repartition(5).where("id < 500")) == {
        key for key in ids if key < 500
    }
    assert get_train_ids(df, share=0.2) < ids
    assert len(get_train_ids(df, seed=11) & ids) == pytest.approx(4900, abs=200)


def test_bootstrap_counts_are_poisson_and_independent(spark):
    weights = sampling.bootstrap_weights("id", [0, 1])
    counts = spark.range(100_000).select(weights[0].alias("a"), weights[1].alias("b"))
    moments = counts.selectExpr(
        "avg(a)", "var_pop(a)", "avg(int(a = 0))", "corr(a, b)"
    ).first()
    assert moments == pytest.approx((1, 1, math.exp(-1), 0), abs=0.015)


def test_null_class_or_distance_is_excluded_from_dependent_cohorts(spark):
    rows = [(1, "Business", 3000), (2, "Business", 3001), (3, "Economy Plus", 900)]
    rows += [(4, None, 900), (5, "Economy", None)]
    df = create_local_dataframe(
        spark, rows, "id int, travel_class string, distance int"
    )
    members = (
        survey.COHORTS.assign(df).groupBy("cohort").agg(sort_array(collect_list("id")))
    )
    assert dict(members.collect()) == {
        **{"all": [1, 2, 3, 4, 5], "business": [1, 2], "economy": [3, 5]},
        **{"short": [1, 3, 4], "short_business": [1], "short_economy": [3]},
        **{"long": [2], "long_business": [2]},
    }
    assert dict(survey.COHORTS.count(df).collect())["long_economy"] == 0
    assert survey.COHORTS.members(df, "economy").collect() == [rows[2], rows[4]]


def test_cohorts_exceeding_bitmask_capacity_require_batching(spark):
    conditions = {f"below {n}": col("id") < n for n in range(MAX_COHORTS + 7)}
    with pytest.raises(ValueError):
        Cohorts(conditions)
    counts = [
        batch.count(spark.range(100)) for batch in Cohorts.batches(conditions.items())
    ]
    assert dict(counts[0].union(counts[1]).collect()) == {
        f"below {n}": n for n in range(70)
    }


def test_vocabulary_codes_match_string_indexer(spark):
    values = ["4", "4", "4", "5", "5", "2", "2", "10", "10", "0", None]
    df = create_local_dataframe(
        spark, [(i, 1, v) for i, v in enumerate(values)], "id int, g int, x string"
    )
    vocabulary = Vocabulary.fit(df, ["x"], by="g")
    labels = [row.value for row in vocabulary.table.sort("code").collect()]
    assert labels == ["4", "10", "2", "5", "0"]
    assert labels == StringIndexer(inputCol="x", outputCol="code").fit(df).labels
    codes = [row.x_indexed for row in vocabulary.encode(df, "id").sort("id").collect()]
    assert codes == [0, 0, 0, 3, 3, 2, 2, 1, 1, 4, None]


def test_high_cardinality_column_is_fully_encoded(spark):
    df = spark.range(120_000).selectExpr(
        "id",
        "'g' AS g",
        "if(id < 40000, 'hot', string(1000000 + id)) AS `free text`",
        "'c' AS c",
    )
    encoded = Vocabulary.fit(df, ["free text", "c"], by="g").encode(df, "id")
    is_correct = "`free text_indexed` = greatest(id - 39999, 0) AND c_indexed = 0"
    assert encoded.selectExpr("count(*)", f"count_if({is_correct})").first() == (
        120_000,
        120_000,
    )


def test_rank_terms_breaks_ties_by_position(spark):
    terms = [("z", 0.5), ("b", -0.9), ("a", -0.5), ("d", 0.1)]
    model = create_local_dataframe(
        spark, [(terms,)], "terms array<struct<feature: string, weight: double>>"
    )
    top_three = rank_terms(model, 3).collect()
    assert top_three == [(1, 1, "b", -0.9), (2, 0, "z", 0.5), (3, 2, "a", -0.5)]
    assert rank_terms(model, 9).count() == 4


def test_swapping_label_and_prediction_swaps_precision_and_recall(spark):
    pairs = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4
    df = create_local_dataframe(spark, pairs, "label double, prediction double")
    cases = [
        ("label", "prediction", 0.75, 0.6, 0.7),
        ("prediction", "label", 0.6, 0.75, 17 / 24),
    ]
    for label, prediction, precision, recall, auc in cases:
        result = metrics.confusion_metrics(df, [], label, prediction)
        row = result.selectExpr("*", f"{metrics.HARD_AUC} AS auc").first()
        assert_fields(
            row, accuracy=0.7, precision=precision, recall=recall, f1=2 / 3, auc=auc
        )
        precision_eval = MulticlassClassificationEvaluator(
            labelCol=label,
            predictionCol=prediction,
            metricName="precisionByLabel",
            metricLabel=1,
        )
        auc_eval = BinaryClassificationEvaluator(
            labelCol=label, rawPredictionCol=prediction
        )
        assert_fields(
            row, precision=precision_eval.evaluate(df), auc=auc_eval.evaluate(df)
        )


def test_auc_gives_half_credit_for_tied_margins(spark):
    scored_rows = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.3, 0), (0.1, 0)]
    df = create_local_dataframe(spark, scored_rows, "margin double, label int")
    assert_fields(metrics.margin_metrics(df, []).first(), auc=7.5 / 9, tp=3, fp=3)


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("n_rows", [0, 20, 900])
def test_margin_metrics_match_for_bitmask_and_exploded_cohorts(spark, n_rows):
    cohorts = Cohorts(
        {"it's even": "id % 2 = 0", "a.third": "id % 3 = 0", "nobody": "id < 0"}
    )
    df = spark.range(n_rows).selectExpr(
        "id",
        "nullif(id % 5, 0) AS g",
        "double(pmod(hash(id), 31) - 15) AS margin",
        "pmod(hash(id, 1), 2) AS label",
        "id % 7 AS times",
    )
    actual = metrics.margin_metrics(cohorts.tag(df), ["g"], "times", cohorts)
    expected = metrics.margin_metrics(cohorts.assign(df), ["g", "cohort"], "times")
    assert actual.dtypes == expected.dtypes
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.usefixtures("low_limits")
def test_sliced_running_totals_and_ranks_match_window_functions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), value / 7, rng.randrange(9)) for value in range(-300, 300)
    ]
    df = create_local_dataframe(
        spark, rows, "g string, v double, n bigint"
    ).repartition(3)
    window = "OVER (PARTITION BY g ORDER BY v)"
    totals = df.selectExpr("*", f"sum(n) {window} - n", "sum(n) OVER (PARTITION BY g)")
    result = ordering.with_running_totals(df, ["g"], "v", ["n"])
    assert collect_sorted_rows(
        result.select(*"gvn", "n_before", "n_total")
    ) == collect_sorted_rows(totals)
    ranks = df.selectExpr("*", f"row_number() {window} - 1")
    assert collect_sorted_rows(
        ordering.number_rows(df, ["g"], ["v"], "rank")
    ) == collect_sorted_rows(ranks)


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = session.range(6000).selectExpr(
        "if(id < 4000, 7, nullif(id % 500, 3)) AS key", "id"
    )
    right_df = session.range(600).selectExpr("id % 300 AS key", "id AS other")
    joined = joins.salted_join(left_df, right_df, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    partition_sizes = Counter(joined.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 4
