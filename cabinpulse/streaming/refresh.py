"""Refit the overall logistic regression on each micro-batch to match a batch run on the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabinpulse import survey
from cabinpulse.operators.bundles import ModelBundle
from cabinpulse.operators.models import LOGREG
from cabinpulse.operators.versions import get_latest_versions
from cabinpulse.plans.experiments import build_frequency_experiment, top_rank
from cabinpulse.plans.ingest import RESPONSE_VERSION
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.tables import read_stream
from cabinpulse.streaming.runner import for_each_batch

_ANSWER_COLUMNS = ("satisfaction", "flight_distance", *survey.RATINGS)


def start_model_refresh(
    feed: DataFrame, output: Releases, interval: str | None = None
) -> StreamingQuery:
    """After each batch, publish ``coefficients``, a ``ModelBundle`` and the current ``versions``.

    Each batch is upserted into the previous release's versions, so superseded ones are never
    reread. One message can change a frequency code and affect every row, so each refresh is a full
    refit. Process the whole backlog as one batch, or see ``online`` for a single-pass learner.
    """

    def refresh_model(df: DataFrame, batch_id: int) -> None:
        combined_df = (
            df.unionByName(output.read("versions", batch_id - 1)) if batch_id else df
        )
        latest_df = get_latest_versions(
            combined_df, ["response_id"], RESPONSE_VERSION
        ).persist()
        try:
            experiment = build_frequency_experiment(survey.prepare(latest_df))
            bundle = ModelBundle(experiment.vocabulary, experiment.fit(LOGREG))
            coefficients = bundle.models.coefficients().select(
                "feature", "coefficient", top_rank(), "intercept", "n_train"
            )
            tables = {
                "coefficients": coefficients,
                "versions": latest_df,
                **bundle.tables(),
            }
            output.publish(tables, batch_id)
        finally:
            latest_df.unpersist()

    answers = feed.selectExpr("response_id", *RESPONSE_VERSION, *_ANSWER_COLUMNS)
    return for_each_batch(answers, output, refresh_model, interval=interval)


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the logistic regression and its top five services as messages arrive."""
    output = Releases(spark, output_dir)
    feed = read_stream(spark, data_dir, "response_feed", whole_backlog=True)
    start_model_refresh(feed, output).awaitTermination()
    return output.read("coefficients")
