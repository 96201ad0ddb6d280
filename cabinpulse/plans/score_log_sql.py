"""DuckDB SQL equivalents of the exact (non-approximate) ``score_log`` jobs."""

from cabinpulse.plans.common_sql import LABEL, explode_cohorts

SCORES = f"""(
    SELECT * REPLACE (margin + 0 AS margin), {LABEL} AS label, (margin > 0)::INTEGER AS prediction
    FROM score_log WHERE isfinite(margin))"""

CONFUSION_CELLS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

RATES = """
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""


def _with_mid_ranks(source: str, partition_by: str) -> str:
    return f"""(
        SELECT *,
            rank() OVER (PARTITION BY {partition_by} ORDER BY margin)
                + (count(*) OVER (PARTITION BY {partition_by}, margin) - 1) / 2 AS mid_rank
        FROM {source})"""


_RANK_SUM_AUC = """
    (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc"""

_THRESHOLD_COUNTS = f"""(
    SELECT DISTINCT scorer, dense_rank() OVER falling AS point, margin AS threshold,
        (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
        (sum(label) OVER whole)::BIGINT AS n_pos, (sum(1 - label) OVER whole)::BIGINT AS n_neg
    FROM {SCORES}
    WINDOW falling AS (PARTITION BY scorer ORDER BY margin DESC), whole AS (PARTITION BY scorer))"""

CONFUSION_MATRIX = f"""
    SELECT scorer, label, prediction, count(log_id) AS n
    FROM (
        SELECT scorer, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
        FROM (SELECT DISTINCT scorer FROM {SCORES}))
    LEFT JOIN {SCORES} USING (scorer, label, prediction)
    GROUP BY scorer, label, prediction"""

CLASSIFICATION_METRICS = f"""
    SELECT scorer, count(label) AS n, n_logged - count(label) AS n_skipped, {CONFUSION_CELLS}, {RATES}
    FROM (SELECT scorer, count(*) AS n_logged FROM score_log GROUP BY scorer)
    LEFT JOIN {SCORES} USING (scorer)
    GROUP BY scorer, n_logged"""

EXCHANGED_METRICS = f"""
    SELECT scorer, ("precision" + tn / nullif(tn + fn, 0)) / 2 AS printed_auc, accuracy,
        recall AS printed_precision, "precision" AS printed_recall, f1,
        tn AS m00, fn AS m01, fp AS m10, tp AS m11
    FROM (SELECT scorer, {CONFUSION_CELLS}, {RATES} FROM {SCORES} GROUP BY scorer)"""

ROC_AUC = f"""
    SELECT scorer, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
        {_RANK_SUM_AUC},
        (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2
            AS hard_auc
    FROM {_with_mid_ranks(SCORES, "scorer")}
    GROUP BY scorer"""

ROC_CURVE = f"""
    SELECT scorer, point, threshold, tp, fp, tp / nullif(n_pos, 0) AS tpr,
        fp / nullif(n_neg, 0) AS fpr, tp / (tp + fp) AS "precision"
    FROM {_THRESHOLD_COUNTS}"""

BEST_THRESHOLD = f"""
    WITH best AS (
        SELECT scorer, threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn,
            2 * tp / (tp + fp + n_pos) AS f1
        FROM {_THRESHOLD_COUNTS} WHERE n_pos > 0
        QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold DESC) = 1),
    at_zero AS (SELECT scorer, {CONFUSION_CELLS}, {RATES} FROM {SCORES} GROUP BY scorer)
    SELECT best.*, at_zero.f1 AS default_f1 FROM best JOIN at_zero USING (scorer)"""

CALIBRATION_BINS = f"""
    WITH binned AS (
        SELECT *, avg(label) OVER (PARTITION BY scorer) AS overall,
            (10 * (rank() OVER (PARTITION BY scorer ORDER BY margin) - 1)
                // count(*) OVER (PARTITION BY scorer) + 1)::INTEGER AS decile
        FROM {SCORES})
    SELECT scorer, decile, count(*) AS n, min(margin) AS min_margin, max(margin) AS max_margin,
        avg(1 / (1 + exp(-margin))) AS mean_probability, avg(label) AS satisfied_share,
        avg(label) / nullif(max(overall), 0) AS lift
    FROM binned GROUP BY scorer, decile"""

_COHORT_SCORES = f"""(
    SELECT scorer, cohort, margin, label, prediction
    FROM {SCORES} JOIN {explode_cohorts("survey_responses")} USING (response_id))"""

COHORT_SCORE_METRICS = f"""
    SELECT scorer, cohort, count(*) AS n, {CONFUSION_CELLS}, {RATES}, {_RANK_SUM_AUC}
    FROM {_with_mid_ranks(_COHORT_SCORES, "scorer, cohort")}
    GROUP BY scorer, cohort"""

SCORER_COMPARISON = f"""
    WITH latest AS (
        SELECT scorer, response_id, label = prediction AS hit
        FROM {SCORES}
        QUALIFY row_number() OVER (
            PARTITION BY scorer, response_id ORDER BY scored_at DESC, log_id DESC) = 1)
    SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n_shared,
        count(*) FILTER (a.hit AND b.hit) AS both_right,
        count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
        count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
        count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
        (only_a_right - only_b_right) / n_shared AS accuracy_gap,
        (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS chi_square
    FROM latest a JOIN latest b ON a.response_id = b.response_id AND a.scorer < b.scorer
    GROUP BY a.scorer, b.scorer"""
