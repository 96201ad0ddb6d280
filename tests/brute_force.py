"""In-memory reference implementation of the survey modelling steps, used to verify the jobs."""

import csv
import hashlib
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from cabinpulse.survey import EXPORT_HEADERS, RATINGS
from tests import exact_models


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def responses(data_dir):
    """Load the survey responses that have no null ratings."""
    return complete(read(data_dir, "survey_responses"))


def complete(rows):
    return [row for row in rows if all(row[rating] is not None for rating in RATINGS)]


def filter_valid_ratings(rows):
    return [
        row for row in rows if all(row[rating] in list("012345") for rating in RATINGS)
    ]


def read_valid_export_records(data_dir):
    """Parse the CSV exports, keeping records with an integer ID and no missing ratings."""
    headers, rows = {}, []
    for line in sorted(
        read(data_dir, "csv_lines"), key=lambda r: (r["line_no"], r["line_id"])
    ):
        if line["line_text"].strip(" "):
            fields = next(csv.reader([line["line_text"]]))
            header = headers.setdefault(line["file_name"], fields)
            record = dict(zip(header, fields))
            row = {
                column: record.get(name) or None
                for column, name in EXPORT_HEADERS.items()
            }
            rows.append({**row, "response_id": parse_integer(row["id"], 64)})
    return complete([row for row in rows if row["response_id"] is not None])


def parse_integer(text, bits=32):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def group_by_cohort(rows):
    cabins = {
        "business": lambda cabin: cabin == "Business",
        "economy": lambda cabin: cabin not in (None, "Business"),
    }
    hauls = {
        "short": lambda d: d is not None and d <= 3000,
        "long": lambda d: (d or 0) > 3000,
    }
    cohorts = {"all": rows}
    for haul, predicate in hauls.items():
        cohorts[haul] = [
            row for row in rows if predicate(parse_integer(row["flight_distance"]))
        ]
    for parent, parent_rows in list(cohorts.items()):
        for cabin, predicate in cabins.items():
            name = f"{parent}_{cabin}".removeprefix("all_")
            cohorts[name] = [
                row for row in parent_rows if predicate(row["travel_class"])
            ]
    return cohorts


def split_bucket(response_id):
    return int(hashlib.md5(f"10:{response_id}".encode()).hexdigest()[:8], 16) % 10000


@dataclass
class Sample:
    x: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    buckets: np.ndarray
    codes: list | None = None

    @classmethod
    def of(cls, rows, by_value=False):
        codes = []
        for rating in RATINGS:
            counts = Counter(row[rating] for row in rows).items()
            ranked = sorted(counts, key=lambda item: (-item[1], item[0].encode()))
            codes.append(
                {
                    text: int(text) if by_value else i
                    for i, (text, _) in enumerate(ranked)
                }
            )
        x = [
            [code[row[rating]] for rating, code in zip(RATINGS, codes)] for row in rows
        ]
        return cls(
            np.array(x, float).reshape(-1, len(RATINGS)),
            np.array([row["satisfaction"] == "Satisfied" for row in rows], int),
            np.array([row["response_id"] for row in rows], np.int64),
            np.array([split_bucket(row["response_id"]) for row in rows], int),
            codes,
        )

    def __len__(self):
        return len(self.labels)

    def where(self, mask):
        return Sample(
            self.x[mask], self.labels[mask], self.ids[mask], self.buckets[mask]
        )

    def only(self, features):
        """Return the sample with every feature not in ``features`` set to zero."""
        return Sample(
            self.x * np.isin(RATINGS, features), self.labels, self.ids, self.buckets
        )

    @property
    def train(self):
        return self.where(self.buckets < 7000)

    @property
    def test(self):
        return self.where(self.buckets >= 7000)

    @property
    def has_both_labels(self):
        return len(set(self.labels)) == 2

    def fit(self, model="logreg", penalty=None):
        return exact_models.fit_exact_model(model, self.x, self.labels, penalty)

    def objective(self, model, fitted):
        return exact_models.objective(model, self.x, self.labels, *fitted)

    def margins(self, fitted):
        coefficients, intercept = fitted
        return (self.x * coefficients).sum(axis=1) + intercept

    def probabilities(self, fitted):
        return np.exp(-np.logaddexp(0, -self.margins(fitted)))

    def accuracy(self, fitted):
        return np.mean((self.margins(fitted) > 0) == self.labels)

    def log_loss(self, fitted):
        return np.logaddexp(0, (1 - 2 * self.labels) * self.margins(fitted)).mean()

    def metrics(self, fitted):
        margins = self.margins(fitted)
        tn, fp, fn, tp = np.bincount(
            2 * self.labels + (margins > 0), minlength=4
        ).tolist()
        return {
            **{"tp": tp, "fp": fp, "fn": fn, "tn": tn},
            "accuracy": ratio(tp + tn, len(self)),
            "precision": ratio(tp, tp + fp),
            "recall": ratio(tp, tp + fn),
            "f1": ratio(2 * tp, 2 * tp + fp + fn),
            "auc": auc(margins, self.labels),
        }

    def standard_errors(self, fitted):
        """Compute coefficient standard errors from the Hessian; NaN for constant features."""
        variances = self.x.var(axis=0, ddof=1)
        varying = np.flatnonzero(variances)
        design = np.column_stack([self.x[:, varying], np.ones(len(self))])
        probs = self.probabilities(fitted)
        ridge = np.diag(
            [*len(self) * exact_models.PENALTIES["logreg"] * variances[varying], 0]
        )
        covariance = np.linalg.inv(design.T * (probs * (1 - probs)) @ design + ridge)
        errors = np.full(len(RATINGS), np.nan)
        errors[varying] = np.sqrt(np.diag(covariance)[:-1])
        return errors


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def auc(margins, labels):
    n_pos = int(np.sum(labels))
    rank_sum = pd.Series(margins).rank().to_numpy() @ labels
    return ratio(rank_sum - n_pos * (n_pos + 1) / 2, n_pos * (len(labels) - n_pos))


def rank_features(fitted):
    """Return the rating names sorted by descending absolute coefficient."""
    return [RATINGS[i] for i in np.argsort(-np.abs(fitted[0]), kind="stable")]


def model_from_rows(rows):
    """Extract the coefficients and intercept from a job's output rows for one model."""
    coefficients = {row.feature: row.coefficient for row in rows}
    assert len(coefficients) == len(rows)
    (intercept,) = {row.intercept for row in rows}
    return np.array([coefficients.get(rating, 0.0) for rating in RATINGS]), intercept


def assert_minimises(model, train, fitted):
    """Assert that the fit reaches the objective's exact minimum, within the trainer's tolerance."""
    tolerance = {"logreg": 1e-8, "svm": 2e-4}[model]
    minimum = train.objective(model, train.fit(model))
    assert train.objective(model, fitted) <= minimum * (1 + tolerance)
    assert not fitted[0][train.x.std(axis=0) == 0].any()


def assert_ranked_model(rows, train, model="logreg"):
    """Assert that one model's rows hold an optimal fit and correct ``n_train`` and ``top_rank``."""
    fitted = model_from_rows(rows)
    assert_minimises(model, train, fitted)
    assert {row.n_train for row in rows} == {len(train)}
    expected_ranks = dict(zip(rank_features(fitted), [1, 2, 3, 4, 5, *[None] * 9]))
    assert {row.feature: row.top_rank for row in rows} == expected_ranks
    return fitted
