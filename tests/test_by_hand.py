"""Test jobs on small synthetic inputs against hand-computed results."""

import math
from datetime import datetime

import pytest

from cabinpulse.operators.cohorts import MAX_COHORTS
from cabinpulse.plans import cohorts, encoding, profiles, score_log, scorecards
from cabinpulse.survey import RATINGS
from tests import brute_force, made_up
from tests.comparing import assert_fields, group_rows, collect_sorted_rows

OUTCOMES = ("Neutral or Dissatisfied", "Satisfied")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, made_up.write_tables(tmp_path, **tables))


def make_response(response_id, label=0, **overrides):
    defaults = {"response_id": response_id, "satisfaction": OUTCOMES[label]}
    return defaults | dict.fromkeys(RATINGS, "3") | overrides


def make_score_log(*entries):
    """Build score log rows from (scorer, response_id, margin, label) tuples given in log order."""
    return [
        {"log_id": log_id, "scorer": scorer, "scored_at": datetime(2025, 1, 1)}
        | {
            "response_id": response_id,
            "margin": margin,
            "satisfaction": OUTCOMES[label],
        }
        for log_id, (scorer, response_id, margin, label) in enumerate(entries)
    ]


def test_best_threshold_breaks_ties_by_higher_threshold(run):
    # By descending threshold, F1 is 2/3, 2/4, 2/5, 4/6 and 4/7.
    # A threshold of 0 classifies the first three rows as positive.
    scores = zip([3.0, 2.0, 1.0, -1.0, -2.0, math.inf], [1, 0, 0, 1, 0, 1])
    result_df = run(
        score_log.best_threshold,
        score_log=make_score_log(*[("a", 1, *score) for score in scores]),
    )
    assert result_df.collect() == [("a", 3.0, 1, 0, 1, 3, 2 / 3, 2 / 5)]


def test_cohort_metrics_handle_ties_across_cabins_and_count_duplicates(run):
    responses = [
        make_response(1, travel_class="Business"),
        make_response(3),
        make_response(None),
    ]
    responses += [make_response(2, travel_class="Economy")] * 2
    entries = make_score_log(
        *[("a", 1, 0.0, 1)] * 2,
        *[("a", 1, -1.0, 0), ("a", 2, -0.0, 0), ("a", 3, 2.0, 0), (None, 3, 1.0, 1)],
        *[
            ("a", None, 1.0, 1),
            ("a", 9, 1.0, 1),
            ("a", 1, None, 1),
            ("a", 1, math.nan, 1),
        ],
    )
    result_df = run(
        score_log.cohort_score_metrics, survey_responses=responses, score_log=entries
    )
    # In the 'all' cohort, each positive for 'a' ranks above one negative, ties with two and ranks below one.
    assert collect_sorted_rows(
        result_df.select("scorer", "cohort", "n", "tp", "fp", "fn", "tn", "auc")
    ) == [
        ("a", "all", 6, 0, 1, 2, 3, 0.5),
        ("a", "business", 3, 0, 0, 2, 1, 1.0),
        ("a", "economy", 2, 0, 0, 0, 2, None),
        (None, "all", 1, 1, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("n_open_rules", [0, MAX_COHORTS - 1])
def test_counts_distinct_non_null_passengers_per_rule(run, n_open_rules):
    unfiltered_cohorts = [f"open {i:02d}" for i in range(n_open_rules)]
    rules = [{"cohort": name} for name in unfiltered_cohorts]
    rules += [
        {"cohort": name, "class_is": name} for name in ("Business", "Economy", "First")
    ]
    responses = [
        *[make_response(1, 1, passenger_id=0, travel_class="Business")] * 2,
        make_response(2, 0, passenger_id=0, travel_class="Economy"),
        make_response(None, 1, passenger_id=5, travel_class="Economy"),
        make_response(3, travel_class="Business", satisfaction=None),
        make_response(4, 1, travel_class="Economy"),
        make_response(5, 0, passenger_id=6),
        make_response(6, 0),
    ]
    result_df = run(
        cohorts.rule_cohort_summary, survey_responses=responses, cohort_rules=rules
    )
    assert collect_sorted_rows(result_df) == [
        ("Business", 3, 2, 1, 2 / 3, 2 / 5),
        ("Economy", 3, 2, 2, 2 / 3, 2 / 5),
        ("First", 0, 0, 0, None, 4 / 8),
        *[(name, 8, 4, 3, 4 / 8, None) for name in unfiltered_cohorts],
    ]


def test_equal_margins_share_a_decile(run):
    log_odds = math.log(3)
    entries = make_score_log(
        ("a", 1, -log_odds, 0),
        ("a", 2, 0.0, 0),
        ("a", 3, 0.0, 1),
        ("a", 4, log_odds, 1),
    )
    rows = run(score_log.calibration_bins, score_log=entries).sort("decile").collect()
    assert [tuple(row) for row in rows] == [
        ("a", 1, 1, -log_odds, -log_odds, pytest.approx(0.25), 0.0, 0.0),
        ("a", 3, 2, 0.0, 0.0, 0.5, 0.5, 1.0),
        ("a", 8, 1, log_odds, log_odds, pytest.approx(0.75), 1.0, 2.0),
    ]


def test_scorer_comparison_uses_latest_entries(run):
    entries_a = [
        ("a", response_id, margin, 1)
        for response_id, margin in enumerate([1.0, 1, 1, 1, -1, -1, 1])
    ]
    entries_b = [
        ("b", response_id, margin, 1)
        for response_id, margin in enumerate([1.0, 0, -1, 1, 1, -1])
    ]
    result_df = run(
        score_log.scorer_comparison,
        score_log=make_score_log(*entries_a, *entries_b, ("b", 3, -1.0, 1)),
    )
    assert result_df.collect() == [("a", "b", 6, 1, 3, 1, 1, 2 / 6, 1.0)]


def test_scorecards_apply_weights_to_frequency_ordered_indices(run):
    ratings = ["5", "5", "1", None]
    responses = [
        make_response(n, route_id=8, leg_room=rating)
        for n, rating in enumerate(ratings)
    ]
    terms = [("leg_room_indexed", 0.25), ("leg_room", 0.5)]
    scorecard = {
        "scorecard_id": 1,
        "route_id": 8,
        "kind": "logreg",
        "intercept": 0.0,
        "terms": terms,
    }
    result_df = run(
        scorecards.scorecard_predict, survey_responses=responses, scorecards=[scorecard]
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 0.0, 0.5, 0),
        (1, 1, 0.0, 0.5, 0),
        (2, 1, 0.75, pytest.approx(0.6791787), 1),
        (3, 1, None, None, None),
    ]


def test_category_indexing_can_reduce_auc_of_predictive_rating(run):
    # Ratings 3, 1 and 5 map to indices 0, 1 and 2. Of four pairs, 3.5 are concordant by value, 2.5 by index.
    labelled_ratings = zip("1335", [0, 0, 1, 1])
    responses = [
        make_response(n, label, leg_room=rating)
        for n, (rating, label) in enumerate(labelled_ratings)
    ]
    rows_by_feature = group_rows(
        run(profiles.single_rating_auc, survey_responses=responses), "feature"
    )
    assert rows_by_feature["leg_room"] == [
        ("all", "leg_room", 4, 3.5 / 4, 2.5 / 4, False)
    ]
    assert rows_by_feature["food_drink"] == [("all", "food_drink", 4, 0.5, 0.5, True)]


def test_correlations_of_three_responses(run):
    labelled_ratings = zip("123", "132", [0, 0, 1])
    responses = [
        make_response(n, label, leg_room=a, food_drink=b)
        for n, (a, b, label) in enumerate(labelled_ratings)
    ]
    rows = (
        run(profiles.rating_correlations, survey_responses=responses).dropna().collect()
    )
    assert {(row.variable_a, row.variable_b): row.correlation for row in rows} == {
        ("leg_room", "food_drink"): pytest.approx(0.5),
        ("leg_room", "label"): pytest.approx(math.sqrt(3) / 2),
        ("food_drink", "label"): pytest.approx(0),
    }


def test_drift_deduplicates_redelivered_messages(run):
    responses = [
        make_response(n, leg_room=rating) for n, rating in enumerate("1112234")
    ]
    feed = [
        make_response(n, message_id=n, leg_room=rating)
        for n, rating in enumerate("1135")
    ]
    result_df = run(
        encoding.vocabulary_drift,
        survey_responses=responses,
        response_feed=feed + feed[3:],
    )
    assert collect_sorted_rows(
        result_df.where("feature = 'leg_room'").drop("feature")
    ) == [
        ("1", 3, 2, 3 / 7, 0.5, 0, 0, "same"),
        ("2", 2, 0, 2 / 7, 0.0, 1, None, "gone"),
        ("3", 1, 1, 1 / 7, 0.25, 2, 1, "moved"),
        ("4", 1, 0, 1 / 7, 0.0, 3, None, "gone"),
        ("5", 0, 1, 0.0, 0.25, None, 2, "new"),
    ]


def test_leakage_requires_duplicate_in_training_split(run):
    train_ids = [n for n in range(40) if brute_force.split_bucket(n) < 7000]
    test_ids = [n for n in range(40) if n not in train_ids]
    ids_by_rating = {
        "1": [train_ids[0], *test_ids[:2]],
        "2": test_ids[2:4],
        "4": train_ids[1:3],
        "5": [test_ids[4]],
    }
    responses = [
        make_response(n, leg_room=rating)
        for rating, ids in ids_by_rating.items()
        for n in ids
    ]
    (row,) = run(cohorts.split_leakage, survey_responses=responses).collect()
    assert_fields(
        row, cohort="all", n_rows=8, n_resent=4, n_test=5, n_leaked=2, leaked_share=0.4
    )
