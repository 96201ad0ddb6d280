"""Online learning of per-cohort models with daily prequential (test-then-train) evaluation.

Each cohort has a logistic regression on numeric ratings, since frequency codes would change meaning
as data arrives. Past data is summarized by the Hessian of its loss, so one Newton step per day
approximates a full refit without rereading any messages.

A step covers one calendar day of ``received_at``. Its statistics accumulate until the cohort gets a
message from another day, so a feed in arrival order yields the same steps regardless of batch
boundaries. Messages that arrive after their day was finalized are scored and trained on in an
additional step.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass, field
from datetime import date
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count_if, expr, to_date
from pyspark.sql.streaming import StreamingQuery

from cabinpulse import survey
from cabinpulse.functions.text import all_not_null
from cabinpulse.operators.cohorts import MEMBERSHIP
from cabinpulse.operators.models import LOGREG
from cabinpulse.operators.newton import Totals
from cabinpulse.operators.training import Trainer
from cabinpulse.plans.experiments import build_numeric_experiment
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.scratch import create_local_dataframe
from cabinpulse.sources.tables import read_stream
from cabinpulse.streaming.runner import for_each_batch
from cabinpulse.streaming.state import deduplicate_stream

DAILY_RETENTION = 0.95
"""Forgetting factor: the fraction of the accumulated Hessian retained per elapsed day."""

_SIZE = len(survey.RATINGS) + 1
# The prior and the step size limit keep a few early messages or outliers from destabilizing a model.
_PRIOR = np.diag([10.0] * len(survey.RATINGS) + [0.01])
_MAX_MARGIN_SHIFT = 2.0

_LEARNER_COLUMNS = (
    "cohort string, parameters array<double>, memory array<double>, step bigint, day date, "
    "latest_day date, counts array<bigint>, sums array<double>, is_trained boolean"
)
_STEP_COLUMNS = (
    "cohort string, step bigint, day date, n_messages bigint, n_null_rating bigint, "
    "n_off_scale bigint, accuracy double, log_loss double, top_features array<string>"
)


@dataclass
class LearnerState:
    """A model's ``parameters`` and accumulated Hessian (``memory``) before the current step,
    plus that step's running ``counts`` and ``sums``."""

    parameters: np.ndarray = field(default_factory=lambda: np.zeros(_SIZE))
    memory: np.ndarray = field(default_factory=lambda: np.zeros(_SIZE * _SIZE))
    step: int = 0
    day: date | None = None
    latest_day: date = date.min
    counts: np.ndarray | None = None
    sums: np.ndarray | None = None
    is_trained: bool = False

    def turn_to(self, day: date, retention: float) -> None:
        """If the day changed, apply the pending update, decay the Hessian and start a new step."""
        if day == self.day:
            return
        self.parameters, hessian = self._after_step()
        self.memory = hessian * retention ** max((day - self.latest_day).days, 0)
        self.is_trained |= self.sums is not None
        self.step, self.day, self.latest_day = (
            self.step + 1,
            day,
            max(day, self.latest_day),
        )
        self.counts, self.sums = np.zeros(3, np.int64), None

    def add(self, counts: tuple[int, int, int], totals: Totals | None) -> None:
        """Accumulate message counts and the valid messages' totals, evaluated at ``parameters``."""
        self.counts = self.counts + counts
        if totals:
            self.sums = totals.sums if self.sums is None else self.sums + totals.sums

    def report(self) -> tuple:
        """Return the current step as a row of the ``steps`` table, without the cohort column."""
        totals = (
            Totals(self.sums) if self.is_trained and self.sums is not None else None
        )
        metrics = (totals.accuracy, totals.loss) if totals else (None, None)
        coefficients = self._after_step()[0][:-1]
        top_indices = np.argsort(-np.abs(coefficients), kind="stable")[
            : survey.TOP_SERVICES
        ]
        top_features = (
            [survey.RATINGS[i] for i in top_indices] if coefficients.any() else None
        )
        return self.step, self.day, *self.counts.tolist(), *metrics, top_features

    def _after_step(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the parameters and Hessian after one Newton update on the current step's rows."""
        if self.sums is None:
            return self.parameters, self.memory
        totals = Totals(self.sums)
        hessian = self.memory + totals.n * totals.hessian.ravel()
        delta = -np.linalg.solve(
            hessian.reshape(_SIZE, _SIZE) + _PRIOR, totals.n * totals.gradient
        )
        margin_shift = math.hypot(
            delta @ totals.means, np.linalg.norm(delta * totals.deviations)
        )
        return (
            self.parameters + delta / max(1.0, margin_shift / _MAX_MARGIN_SHIFT),
            hessian,
        )


def start_online_drivers(
    feed: DataFrame,
    output: Releases,
    interval: str | None = None,
    retention: float = DAILY_RETENTION,
) -> StreamingQuery:
    """Maintain ``learners`` and append each cohort's metrics and top features to ``steps``.

    A step that spans batches gets one row per batch; the latest ``batch`` supersedes the others.
    """

    def evaluate_and_train(batch_df: DataFrame, batch_id: int) -> None:
        saved = output.read("learners", batch_id - 1).collect() if batch_id else []
        learners = {name: LearnerState() for name in survey.COHORTS.names} | dict(
            map(_deserialize_learner, saved)
        )
        messages = survey.prepare(batch_df).withColumn("day", to_date("received_at"))
        steps_df = _train_on_batch(learners, messages, retention).selectExpr(
            "*", f"{batch_id}L AS batch"
        )
        state_df = create_local_dataframe(
            output.spark,
            list(map(_serialize_learner, learners.items())),
            _LEARNER_COLUMNS,
        )
        output.publish(
            {"steps": steps_df.coalesce(1), "learners": state_df.coalesce(1)}, batch_id
        )

    answer_cols = ("satisfaction", "travel_class", "flight_distance", *survey.RATINGS)
    answers = feed.select("message_id", "received_at", "response_id", *answer_cols)
    messages = deduplicate_stream(answers, "message_id")
    return for_each_batch(messages, output, evaluate_and_train, interval=interval)


def stream_online_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each cohort's model on incoming messages, then train on them; return the history.

    Returns one row per cohort and ``step``. ``n_messages`` counts messages scored and trained on;
    ``n_null_rating`` and ``n_off_scale`` count those excluded for a missing or off-scale rating.
    ``accuracy`` and ``log_loss`` are computed before the update, so they are null until a model
    exists. ``top_features`` is computed after it, and ``n_new_in_top`` counts the features that
    were not in the previous step's list.
    """
    output = Releases(spark, output_dir)
    feed = read_stream(spark, data_dir, "response_feed", whole_backlog=True)
    start_online_drivers(feed, output).awaitTermination()
    window = "OVER (PARTITION BY cohort ORDER BY step)"
    n_scored = f"sum(if(accuracy IS NULL, 0, n_messages)) {window}"
    return (
        output.read_all("steps")
        .selectExpr(
            "*", "batch = max(batch) OVER (PARTITION BY cohort, step) AS is_last"
        )
        .where("is_last")
        .selectExpr(
            "* EXCEPT (batch, is_last)", f"lag(top_features) {window} AS earlier"
        )
        .selectExpr(
            "* EXCEPT (top_features, earlier)",
            f"try_divide(sum(accuracy * n_messages) {window}, {n_scored}) AS running_accuracy",
            "array_join(top_features, ',') AS top_features",
            "array_size(array_except(top_features, earlier)) AS n_new_in_top",
        )
    )


def _serialize_learner(item: tuple[str, LearnerState]) -> tuple:
    cohort, learner = item
    return cohort, *[
        x.tolist() if isinstance(x, np.ndarray) else x for x in astuple(learner)
    ]


def _deserialize_learner(saved: Row) -> tuple[str, LearnerState]:
    cohort, *fields = saved
    return cohort, LearnerState(
        *[np.array(x) if isinstance(x, list) else x for x in fields]
    )


def _train_on_batch(
    learners: dict[str, LearnerState], messages: DataFrame, retention: float
) -> DataFrame:
    """Train on a batch grouped by cohort and day, evaluating all cohorts in one pass per day."""
    is_complete = all_not_null(survey.RATINGS)
    is_valid = survey.has_valid_ratings()
    tagged_df = survey.COHORTS.tag(messages)
    counts = tagged_df.groupBy(MEMBERSHIP, "day").agg(
        count_if(is_valid).alias("n_messages"),
        count_if(~is_complete).alias("n_null_rating"),
        count_if(is_complete & ~is_valid).alias("n_off_scale"),
    )
    group_key = expr("concat(string(day), ' ', cohort) AS lesson")
    # Safe to collect: there is one row per cohort and day, regardless of message volume.
    groups = (
        survey.COHORTS.roll_up(counts, ["day"])
        .select(group_key, "*")
        .sort("day")
        .collect()
    )
    steps = []
    with Trainer(
        build_numeric_experiment(messages).rows.select(group_key, "*"),
        survey.RATINGS,
        by="lesson",
    ) as trainer:
        for day, day_groups in groupby(groups, key=lambda row: row.day):
            active = [(row, learners[row.cohort]) for row in day_groups]
            for _, learner in active:
                learner.turn_to(day, retention)
            params = {
                row.lesson: learner.parameters
                for row, learner in active
                if row.n_messages
            }
            totals = trainer.measure(LOGREG, params)
            for row, learner in active:
                learner.add(row[-3:], totals.get(row.lesson))
                steps.append((row.cohort, *learner.report()))
    return create_local_dataframe(messages.sparkSession, steps, _STEP_COLUMNS)
