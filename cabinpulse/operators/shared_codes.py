"""Encoding a row once for all its cohorts, even though each cohort has its own codes."""

from __future__ import annotations

from collections import Counter
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, expr

from cabinpulse.functions.text import literal, quoted
from cabinpulse.operators.cohorts import MEMBERSHIP, Cohorts
from cabinpulse.operators.vocabulary import Vocabulary

SHARED_TEXTS = 256
"""Maximum number of shared IDs per feature. Bounds the data collected per cohort."""


class SharedEncoding:
    """Shared IDs for each feature's frequent values, with a per-cohort mapping from ID to code.

    Rows with a rare value are still encoded once per cohort. ``key`` uniquely identifies a row.
    """

    def __init__(self, vocabulary: Vocabulary, cohorts: Cohorts, key: str):
        self._vocabulary = vocabulary
        self._cohorts = cohorts
        self._key = key

    @cached_property
    def codes(self) -> dict[str, np.ndarray]:
        """Each cohort's codes by feature and shared ID; -1 if rare or absent in that cohort."""
        features = self._vocabulary.features
        shared_ids = self._numbers
        shape = len(features), max(1, *map(len, shared_ids.values()))
        codes = {cohort: np.full(shape, -1, np.int16) for cohort in self._cohorts.names}
        for cohort, feature, value, _, code in self._entries:
            if value in shared_ids[feature]:
                codes[cohort][
                    features.index(feature), shared_ids[feature][value]
                ] = code
        return codes

    def number(self, rows: DataFrame) -> DataFrame:
        """Replace the feature values of complete rows with shared IDs and add ``membership``.

        A row encoded per cohort gets that cohort's codes, and its negated bit as the membership.
        """
        features = self._vocabulary.features
        tagged = self._cohorts.tag(rows).where(f"{MEMBERSHIP} <> 0")
        dtype = (
            "tinyint" if max(map(len, self._numbers.values())) <= 128 else "smallint"
        )
        id_cols = [
            expr(
                f"{dtype}(find_in_set(hex(string({quoted(feature)})), '{','.join(values)}') - 1)"
            )
            for feature, values in self._numbers.items()
        ]
        has_code = np.array([codes >= 0 for codes in self.codes.values()])
        if has_code.sum() == self._vocabulary.size:
            return tagged.withColumns(dict(zip(features, id_cols)))

        bits = {cohort: 1 << bit for bit, cohort in enumerate(self._cohorts.names)}
        masks = np.tensordot(list(bits.values()), has_code, axes=1).tolist()
        coverage_mask = " & ".join(
            f"coalesce(get(from_json('{value_masks}', 'array<bigint>'), _numbers[{position}]), 0)"
            for position, value_masks in enumerate(masks)
        )
        cohorts = ", ".join(
            f"struct({literal(c)} cohort, {bit}L _bit)" for c, bit in bits.items()
        )
        row_cohorts = f"filter(array({cohorts}), one -> one._bit & {MEMBERSHIP} > 0)"
        explode_expr = f"inline_outer(if({coverage_mask} & {MEMBERSHIP} = {MEMBERSHIP}, NULL, {row_cohorts}))"
        exploded = tagged.withColumn("_numbers", array(*id_cols)).selectExpr(
            "*", explode_expr
        )
        encoded = self._vocabulary.encode(
            exploded, self._key, suffix="", data_type="bigint"
        )
        columns = {
            feature: expr(f"if(_bit IS NULL, _numbers[{position}], {quoted(feature)})")
            for position, feature in enumerate(features)
        }
        return encoded.withColumns(
            {**columns, MEMBERSHIP: expr(f"coalesce(-_bit, {MEMBERSHIP})")}
        )

    def deal(self, packed: DataFrame) -> DataFrame:
        """Explode blocks by cohort, replacing the membership mask in ``group`` with the cohort."""
        tagged = packed.selectExpr(
            "* EXCEPT (group)", f"abs(group) AS {MEMBERSHIP}", "group > 0 AS is_shared"
        )
        return self._cohorts.expand(tagged).withColumnRenamed("cohort", "group")

    @cached_property
    def _entries(self) -> list[Row]:
        """The most frequent vocabulary entries, hex-encoded as ``find_in_set`` splits on commas."""
        top_df = self._vocabulary.table.where(f"code < {SHARED_TEXTS}")
        entries = top_df.selectExpr(
            "cohort", "feature", "hex(string(value)) AS text", "n", "code"
        )
        return entries.where("length(text) <= 128").collect()

    @cached_property
    def _numbers(self) -> dict[str, dict[str, int]]:
        counts = {feature: Counter() for feature in self._vocabulary.features}
        for _, feature, value, n, _ in self._entries:
            counts[feature][value] += n
        return {
            feature: {
                value: i
                for i, (value, _) in enumerate(counter.most_common(SHARED_TEXTS))
            }
            for feature, counter in counts.items()
        }
