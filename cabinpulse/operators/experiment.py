"""Encode features per cohort, fit models on the training set and evaluate on the test set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cabinpulse.functions.text import all_not_null
from cabinpulse.operators.cohorts import Cohorts
from cabinpulse.operators.metrics import (
    CONFUSION_CELLS,
    RATES,
    accuracy_and_loss,
    margin_metrics,
)
from cabinpulse.operators.models import Models, ModelSpec
from cabinpulse.operators.shared_codes import SharedEncoding
from cabinpulse.operators.training import Trainer, fit_models
from cabinpulse.operators.vocabulary import Vocabulary
from cabinpulse.sources.scratch import create_local_dataframe

METRIC_COLUMNS = ("status", "n_train", "n_test", *CONFUSION_CELLS, *RATES, "auc")


@dataclass(frozen=True)
class Experiment:
    """A modelling dataset with group column ``by``, ``label``, ``is_train`` and numeric
    ``features``. ``vocabulary`` holds the encoding, if any. For overlapping cohorts, training
    reads the unencoded ``texts`` through ``shared`` so that each row is packed only once.
    """

    rows: DataFrame
    features: Sequence[str]
    by: str = "cohort"
    vocabulary: Vocabulary | None = None
    texts: DataFrame | None = None
    shared: SharedEncoding | None = None

    @classmethod
    def coded(
        cls, df: DataFrame, features: Sequence[str], groups: Cohorts | str, key: str
    ) -> Experiment:
        """Encode string features as frequency-based codes, fitted per group on all its rows.

        ``groups`` is a set of cohorts or a column name, and ``key`` uniquely identifies a row.
        Rows with a null feature are dropped.
        """
        members_df = complete_df = df.where(all_not_null(features))
        shared_encoding = None
        if isinstance(groups, Cohorts):
            vocabulary = Vocabulary.fit_cohorts(complete_df, features, groups)
            members_df = groups.assign(complete_df)
            if len(groups.names) > 1:
                shared_encoding = SharedEncoding(vocabulary, groups, key)
        else:
            vocabulary = Vocabulary.fit(complete_df, features, groups)
        code_type = "bigint" if vocabulary.has_rare_codes else "tinyint"
        encoded_df = vocabulary.encode(members_df, key, suffix="", data_type=code_type)
        return cls(
            encoded_df,
            features,
            vocabulary.by,
            vocabulary,
            complete_df,
            shared_encoding,
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.where("is_train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("NOT is_train")

    def trainer(self) -> Trainer:
        """Create a trainer on the training set, for fits that depend on earlier results."""
        if self.shared:
            return Trainer(
                self.texts.where("is_train"), self.features, shared=self.shared
            )
        return Trainer(self.train, self.features, self.by)

    def fit(self, *specs: ModelSpec, **options: Any) -> Models:
        """Fit every spec on each group's training rows."""
        if any(spec.weight for spec in specs):
            return fit_models(self.train, self.features, specs, self.by, **options)
        with self.trainer() as trainer:
            return trainer.fit(specs, **options)

    def held_out(self, models: Models) -> DataFrame:
        """Return the fitted models with ``n_test`` and test set ``accuracy`` and ``log_loss``."""
        keys = [self.by, "model"]
        metrics_df = accuracy_and_loss(models.score(self.test), keys)
        return (
            models.table.where("status = 'ok'")
            .join(metrics_df, keys, "left")
            .selectExpr("* EXCEPT (n)", "coalesce(n, 0) AS n_test")
        )

    def metrics(
        self, models: Models, expected: Sequence[tuple[Any, str]] = ()
    ) -> DataFrame:
        """Compute ``METRIC_COLUMNS`` on the test set for each group and fitted model.

        ``expected`` lists all requested (group, model name) pairs. Pairs without a fitted model
        are reported with status 'unfit' and row counts only.
        """
        keys = [self.by, "model"]
        fitted_df = models.table.where("status = 'ok'")
        report_df = (
            fitted_df.join(margin_metrics(models.score(self.test), keys), keys, "left")
            .fillna(0, list(CONFUSION_CELLS))
            .withColumn("n_test", expr(" + ".join(CONFUSION_CELLS)))
            .select(*keys, *METRIC_COLUMNS)
        )
        if len(expected) <= models.n_fitted:
            return report_df
        split_counts_df = self.rows.groupBy(self.by).agg(
            expr("count_if(is_train) AS n_train"),
            expr("count_if(NOT is_train) AS n_test"),
        )
        unfit_df = (
            create_local_dataframe(
                report_df.sparkSession, expected, report_df.select(*keys).schema
            )
            .join(fitted_df, keys, "anti")
            .join(split_counts_df, self.by, "left")
            .fillna(0, ["n_train", "n_test"])
            .withColumn("status", lit("unfit"))
        )
        return report_df.unionByName(unfit_df, allowMissingColumns=True)
