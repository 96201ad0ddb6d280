"""Persist models together with the vocabulary used to encode their features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cabinpulse.functions.scores import prediction
from cabinpulse.functions.text import all_not_null
from cabinpulse.operators.models import Models
from cabinpulse.operators.vocabulary import Vocabulary
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.scratch import create_local_dataframe


@dataclass(frozen=True)
class ModelBundle:
    """The vocabulary and fitted models needed to score raw string features."""

    vocabulary: Vocabulary
    models: Models

    def tables(self) -> dict[str, DataFrame]:
        """Return the ``vocabulary``, ``models`` and ``layout`` tables to publish together."""
        layout_df = create_local_dataframe(
            self.models.table.sparkSession,
            [(self.models.by, list(self.models.features))],
            "group_column string, features array<string>",
        )
        return {
            "vocabulary": self.vocabulary.table,
            "models": self.models.table,
            "layout": layout_df,
        }

    def save(self, path: str) -> None:
        """Publish the bundle as the next release under ``path``."""
        Releases(self.models.table.sparkSession, path).publish(self.tables())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        """Load the latest bundle, pinning its version so a concurrent publish is not mixed in."""
        releases = Releases(spark, path)
        version = releases.latest()
        group_col, features = releases.read("layout", version).first()
        vocabulary = Vocabulary(
            releases.read("vocabulary", version), features, group_col
        )
        return cls(
            vocabulary, Models(releases.read("models", version), features, group_col)
        )

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``status``, ``margin`` and ``prediction`` per raw row and model in its group.

        The status is 'scored' on success, or 'null_rating' or 'unseen_rating' with a null margin.
        """
        flagged_df = df.withColumn("_is_complete", all_not_null(self.models.features))
        scored_df = self.models.score(
            self.vocabulary.encode(flagged_df, key, suffix="")
        )
        status = expr(
            """CASE WHEN NOT _is_complete THEN 'null_rating'
                    WHEN margin IS NULL THEN 'unseen_rating' ELSE 'scored' END AS status"""
        )
        return scored_df.select(
            key,
            self.models.by,
            "model",
            status,
            "margin",
            prediction().alias("prediction"),
        )
