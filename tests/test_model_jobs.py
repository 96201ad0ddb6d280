"""Test the model training, comparison and analysis jobs against exact in-memory fits."""

from itertools import product

import numpy as np
import pytest

from cabinpulse.operators import training
from cabinpulse.plans import cohorts, models, segments, selection
from cabinpulse.sources.releases import Releases
from cabinpulse.survey import RATINGS
from tests import brute_force, made_up
from tests.brute_force import Sample, group_by_cohort, filter_valid_ratings
from tests.comparing import assert_fields, group_rows


@pytest.fixture(scope="session")
def responses(data_dir):
    return brute_force.responses(data_dir)


@pytest.fixture(scope="session")
def everyone(responses):
    return Sample.of(responses)


def assert_holdout_metrics(row, sample):
    fitted, test = sample.train.fit(), sample.test
    assert_fields(row, n_train=len(sample.train), n_test=len(test))
    assert_fields(
        row, 1e-4, accuracy=test.accuracy(fitted), log_loss=test.log_loss(fitted)
    )


@pytest.mark.parametrize(
    ("job", "model"), [(models.logreg_fit, "logreg"), (models.svm_fit, "svm")]
)
def test_fit(spark, data_dir, everyone, job, model):
    rows = job(spark, data_dir).sort("position").collect()
    train = everyone.train
    assert [(r.position, r.feature) for r in rows] == [
        *enumerate(RATINGS)
    ] * train.has_both_labels
    if rows:
        fitted = brute_force.model_from_rows(rows)
        brute_force.assert_minimises(model, train, fitted)
        assert_fields(
            rows[0], n_train=len(train), objective=train.objective(model, fitted)
        )


@pytest.mark.parametrize(
    ("job", "model"), [(models.logreg_predict, "logreg"), (models.svm_predict, "svm")]
)
def test_predict(spark, data_dir, everyone, job, model):
    result = job(spark, data_dir).toArrow().to_pandas().set_index("response_id")
    test = everyone.test
    assert len(result) == len(test) * everyone.train.has_both_labels
    if len(result):
        result = result.loc[test.ids]
        exact = everyone.train.fit(model)
        assert (result.label == test.labels).all()
        assert (result.prediction == (result.margin > 0)).all()
        assert np.mean(result.prediction == (test.margins(exact) > 0)) > 0.995
        if model == "logreg":
            np.testing.assert_allclose(
                result.probability, test.probabilities(exact), atol=1e-4
            )


def test_saved_model_scoring(spark, data_dir, everyone):
    result = group_rows(
        models.saved_model_scoring(spark, data_dir), "model", "message_id"
    )
    messages = {
        row["message_id"]: row for row in brute_force.read(data_dir, "response_feed")
    }
    for model in ("logreg", "svm") if everyone.train.has_both_labels else ():
        coefficients, intercept = everyone.train.fit(model)
        errors = []
        for message_id, message in messages.items():
            (row,) = result.pop((model, message_id))
            codes = [
                vocab.get(message[rating])
                for rating, vocab in zip(RATINGS, everyone.codes)
            ]
            if None in codes:
                status = (
                    "unseen_rating"
                    if brute_force.complete([message])
                    else "null_rating"
                )
                assert row[2:] == (status, None, None)
            else:
                assert (row.status, row.prediction) == ("scored", row.margin > 0)
                errors.append(abs(row.margin - coefficients @ codes - intercept))
        assert np.mean(errors) < {"logreg": 1e-4, "svm": 0.02}[model]
    assert not result


def test_ordinal_drivers(spark, data_dir, responses):
    result = group_rows(
        segments.ordinal_drivers(spark, data_dir).sort("rank"), "cohort"
    )
    for cohort, members in group_by_cohort(filter_valid_ratings(responses)).items():
        train = Sample.of(members, by_value=True).train
        if train.has_both_labels:
            rows = result.pop(cohort)
            fitted = brute_force.model_from_rows(rows)
            brute_force.assert_minimises("logreg", train, fitted)
            ranks = list(enumerate(brute_force.rank_features(fitted), 1))
            assert [(row.rank, row.feature) for row in rows] == ranks
            for row in rows:
                std_dev = train.x[:, RATINGS.index(row.feature)].std(ddof=1)
                assert_fields(
                    row, n_train=len(train), standardized=row.coefficient * std_dev
                )
                assert row.odds_ratio == pytest.approx(np.exp(row.coefficient))
    assert not result


def test_coefficient_intervals(spark, data_dir, responses):
    result = group_rows(
        segments.coefficient_intervals(spark, data_dir), "cohort", "feature"
    )
    for cohort, members in group_by_cohort(filter_valid_ratings(responses)).items():
        train = Sample.of(members, by_value=True).train
        if not train.has_both_labels:
            continue
        exact = train.fit()
        for rating, coefficient, std_err in zip(
            RATINGS, exact[0], train.standard_errors(exact)
        ):
            (row,) = result.pop((cohort, rating))
            if np.isnan(std_err):
                assert_fields(row, coefficient=0, std_error=None, is_significant=None)
            else:
                lower = coefficient - 1.95996 * std_err
                upper = coefficient + 1.95996 * std_err
                assert_fields(
                    row, 1e-4, std_error=std_err, lower_bound=lower, upper_bound=upper
                )
                assert row.is_significant == (lower * upper > 0)
    assert not result


def test_service_uplift(spark, data_dir, responses):
    result = group_rows(segments.service_uplift(spark, data_dir).sort("rank"), "cohort")
    for cohort, members in group_by_cohort(filter_valid_ratings(responses)).items():
        sample = Sample.of(members, by_value=True)
        if sample.has_both_labels:
            rows, fitted = result.pop(cohort), sample.fit()
            baseline = sample.probabilities(fitted).mean()
            assert [row.rank for row in rows] == list(range(1, 15))
            assert rows == sorted(
                rows, key=lambda row: (-row.uplift, RATINGS.index(row.feature))
            )
            for row in rows:
                position = RATINGS.index(row.feature)
                below_max = sample.x[:, position] < 5
                probs = 1 / (
                    1
                    + np.exp(-sample.margins(fitted) - below_max * fitted[0][position])
                )
                assert_fields(row, n_rows=len(sample), n_raised=below_max.sum())
                assert_fields(
                    row, 1e-5, base_share=baseline, uplift=probs.mean() - baseline
                )
    assert not result


def test_encoding_comparison(spark, data_dir, responses):
    result = group_rows(
        segments.encoding_comparison(spark, data_dir), "cohort", "encoding"
    )
    members_by_cohort = group_by_cohort(filter_valid_ratings(responses))
    for cohort, encoding in product(members_by_cohort, ("ordinal", "frequency")):
        sample = Sample.of(members_by_cohort[cohort], by_value=encoding == "ordinal")
        if sample.train.has_both_labels:
            (row,) = result.pop((cohort, encoding))
            assert_holdout_metrics(row, sample)
    assert not result


def test_pooled_versus_cohort_models(spark, data_dir, responses, everyone):
    result = group_rows(segments.pooled_versus_cohort_models(spark, data_dir), "cohort")
    for cohort, members in group_by_cohort(responses).items():
        sample = Sample.of(members)
        if cohort != "all" and sample.train.has_both_labels and len(sample.test):
            (row,) = result.pop(cohort)
            cohort_model = sample.train.fit()
            pooled_model = everyone.train.fit()
            pooled_test = everyone.where(np.isin(everyone.ids, sample.test.ids))
            assert_fields(
                row,
                1e-4,
                n_train=len(sample.train),
                n_test=len(sample.test),
                own_accuracy=sample.test.accuracy(cohort_model),
                own_log_loss=sample.test.log_loss(cohort_model),
                pooled_accuracy=pooled_test.accuracy(pooled_model),
                pooled_log_loss=pooled_test.log_loss(pooled_model),
            )
    assert not result


def matches_rule(row, rule):
    cabin = row["travel_class"]
    distance = brute_force.parse_integer(row["flight_distance"])
    predicates = {
        "class_is": lambda expected: cabin == expected,
        "class_not": lambda excluded: cabin not in (None, excluded),
        "distance_over": lambda limit: distance is not None and distance > limit,
        "distance_upto": lambda limit: distance is not None and distance <= limit,
        "travel_type": lambda expected: row["travel_type"] == expected,
        "customer_type": lambda expected: row["customer_type"] == expected,
    }
    return all(
        rule[name] is None or matches(rule[name])
        for name, matches in predicates.items()
    )


def test_rule_cohort_drivers(spark, data_dir, responses, tmp_path):
    result = group_rows(
        cohorts.rule_cohort_drivers(spark, data_dir, tmp_path), "cohort"
    )
    statuses = dict(
        Releases(spark, tmp_path).read("cohorts").select("cohort", "status").collect()
    )
    for rule in brute_force.read(data_dir, "cohort_rules"):
        train = Sample.of([row for row in responses if matches_rule(row, rule)]).train
        assert (
            statuses.pop(rule["cohort"])
            == ["empty", "one_label", "ok"][len(set(train.labels))]
        )
        if train.has_both_labels:
            brute_force.assert_ranked_model(result.pop(rule["cohort"]), train)
    assert not result and not statuses


def test_route_drivers(spark, data_dir, responses):
    result = group_rows(segments.route_drivers(spark, data_dir), "route_id")
    for route_id in {row["route_id"] for row in responses} - {None}:
        sample = Sample.of([row for row in responses if row["route_id"] == route_id])
        if np.bincount(sample.train.labels, minlength=2).min() >= 30:
            rows = result.pop(route_id)
            fitted = brute_force.assert_ranked_model(rows, sample.train)
            assert_fields(
                rows[0], n_test=len(sample.test), accuracy=sample.test.accuracy(fitted)
            )
    assert not result


def test_monthly_backtest(spark, data_dir, responses, monkeypatch):
    monkeypatch.setattr(segments, "MONTHS_PER_FIT", 6)
    result = group_rows(segments.monthly_backtest(spark, data_dir), "test_month")
    dated_rows = [row for row in responses if row["submitted_at"]]
    sample = Sample.of(dated_rows)
    months = np.array([row["submitted_at"].date().replace(day=1) for row in dated_rows])
    for month in set(months):
        train = sample.where(months < month)
        test = sample.where(months == month)
        if train.has_both_labels:
            (row,), fitted = result.pop(month), train.fit()
            assert_fields(row, n_train=len(train), n_test=len(test))
            assert_fields(
                row,
                1e-4,
                accuracy=test.accuracy(fitted),
                log_loss=test.log_loss(fitted),
            )
            assert row.top_feature == brute_force.rank_features(fitted)[0]
    assert not result


def test_backward_elimination(spark, data_dir, everyone):
    result = group_rows(selection.backward_elimination(spark, data_dir), "n_features")
    remaining = set(RATINGS) if everyone.train.has_both_labels else set()
    while len(remaining) >= 5:
        rows, exact = (
            result.pop(len(remaining)),
            everyone.train.only(list(remaining)).fit(),
        )
        least_important = [
            name for name in brute_force.rank_features(exact) if name in remaining
        ][-1]
        dropped = {
            name: name == least_important and len(remaining) > 5 for name in remaining
        }
        assert {row.feature: row.dropped for row in rows} == dropped
        np.testing.assert_allclose(
            brute_force.model_from_rows(rows)[0], exact[0], atol=1e-4
        )
        assert_fields(
            rows[0], 1e-4, intercept=exact[1], accuracy=everyone.test.accuracy(exact)
        )
        remaining.remove(least_important)
    assert not result


def test_top_k_refit_curve(spark, data_dir, everyone):
    rows = selection.top_k_refit_curve(spark, data_dir).sort("k").collect()
    ranking = (
        brute_force.rank_features(everyone.train.fit())
        if everyone.train.has_both_labels
        else []
    )
    assert [(row.k, row.added_feature) for row in rows] == list(enumerate(ranking, 1))
    for row in rows:
        assert_holdout_metrics(row, everyone.only(ranking[: row.k]))


def test_drop_one_importance(spark, data_dir, everyone):
    rows = selection.drop_one_importance(spark, data_dir).collect()
    train = everyone.train
    rows.sort(key=lambda row: (-row.log_loss, RATINGS.index(row.feature)))
    assert [row.rank for row in rows] == list(range(1, 15)) * train.has_both_labels
    for row in rows:
        refitted = train.only([name for name in RATINGS if name != row.feature]).fit()
        assert_fields(row, 1e-6, log_loss=everyone.test.log_loss(refitted))
        assert_fields(row, 1e-6, full_log_loss=everyone.test.log_loss(train.fit()))


def test_cross_validated_penalty(spark, data_dir, everyone):
    result = group_rows(selection.cross_validated_penalty(spark, data_dir), "model")
    train = everyone.train
    folds = [train.buckets % 3 == fold for fold in range(3)]
    for model in (
        ("logreg", "svm") if all(train.where(f).has_both_labels for f in folds) else ()
    ):
        rows = sorted(result.pop(model), key=lambda row: (row.accuracy, row.exponent))
        assert sorted(row.exponent for row in rows) == [-5, -4, -2, -1]
        assert [row.is_best for row in rows] == [False, False, False, True]
        for row in rows:
            fits = [train.where(~fold).fit(model, 10.0**row.exponent) for fold in folds]
            accuracy = np.mean(
                [train.where(fold).accuracy(fit) for fold, fit in zip(folds, fits)]
            )
            assert_fields(row, 0.005, n_train=len(train), accuracy=accuracy)
    assert not result


def test_driver_stability(spark, data_dir, everyone):
    rows = selection.driver_stability(spark, data_dir).collect()
    assert (
        sorted(row.feature for row in rows)
        == sorted(RATINGS) * everyone.has_both_labels
    )
    assert sum(row.times_top_five for row in rows) == 150 * everyone.has_both_labels
    if rows:
        exact = everyone.fit()
        std_errors = np.nan_to_num(everyone.standard_errors(exact))
        for row in rows:
            position = RATINGS.index(row.feature)
            assert row.n_rows == len(everyone)
            assert (
                abs(row.mean_coefficient - exact[0][position]) <= std_errors[position]
            )
            assert (
                0.5 * std_errors[position]
                <= row.sd_coefficient
                <= 1.8 * std_errors[position]
            )


def test_resamples_without_a_positive_label_are_redrawn(spark, tables, tmp_path):
    responses = [
        {**row, "satisfaction": "no" if index else "Satisfied"}
        for index, row in enumerate(brute_force.responses(tables("awkward"))[:80])
    ]
    data_dir = made_up.write_tables(tmp_path, survey_responses=responses)
    rows = selection.driver_stability(spark, data_dir, n_resamples=10).collect()
    assert sum(row.times_top_five for row in rows) == 50


@pytest.mark.usefixtures("low_limits")
def test_large_table_code_paths_match_reference_models(spark, tables):
    responses = brute_force.responses(tables("awkward"))
    test_route_drivers(spark, tables("awkward"), responses)
    test_saved_model_scoring(spark, tables("awkward"), Sample.of(responses))


@pytest.mark.usefixtures("low_limits")
def test_weighted_models_match_reference_with_multi_pass_training(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(training, "MODELS_PER_WAVE", 2000)
    responses = brute_force.responses(tables("awkward"))
    test_monthly_backtest(spark, tables("awkward"), responses, monkeypatch)
    test_cross_validated_penalty(spark, tables("awkward"), Sample.of(responses))
    test_driver_stability(spark, tables("awkward"), Sample.of(responses))
