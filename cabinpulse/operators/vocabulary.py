"""Frequency encoding: each feature's values are indexed from 0 by descending frequency."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, expr

from cabinpulse.functions.text import CODE_SUFFIX, literal, name_at, quoted
from cabinpulse.operators.cohorts import MEMBERSHIP, Cohorts
from cabinpulse.operators.joins import LookupTable
from cabinpulse.operators.ordering import number_rows

COMMON_CODES = 128
"""Codes below this fit in a byte and are looked up in an inline list; the rest need a join."""


def count_values(
    rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Compute the count ``n`` and any extra aggregates per ``keys``, ``feature`` and ``value``.

    Null values are included. All features must have the same type and are counted in a single
    scan. Also supports streaming DataFrames.
    """
    unpivot_expr = (
        f"posexplode(array({', '.join(map(quoted, features))})) AS (_position, _value)"
    )
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    counts = (
        rows.selectExpr("*", unpivot_expr)
        .groupBy(*keys, "_position", "_value")
        .agg(expr("count(*) AS n"), *aggregates)
    )
    feature = name_at("_position", features).alias("feature")
    return counts.select(*keys, feature, expr("_value AS value"), "n", *measures)


def count_cohort_values(
    rows: DataFrame, features: Sequence[str], cohorts: Cohorts, **sums: Column
) -> DataFrame:
    """Run ``count_values`` per ``cohort``, excluding nulls. Extra aggregates must be additive."""
    counts = count_values(cohorts.tag(rows), features, [MEMBERSHIP], **sums)
    return cohorts.roll_up(counts.where("value IS NOT NULL"), ["feature", "value"])


def assign_codes(
    counts: DataFrame,
    keys: Sequence[str] = (),
    count_col: str = "n",
    code: str = "code",
) -> DataFrame:
    """Assign zero-based codes to each feature's values by descending count.

    Ties are broken by the values' string byte order. A value with count 0 gets a null code.
    """
    order = [f"-{quoted(count_col)}", "string(value)"]
    numbered = number_rows(counts, [*keys, "feature"], order, code)
    return numbered.withColumn(code, expr(f"if({count_col} > 0, {code}, NULL)"))


class Vocabulary:
    """A mapping from feature values to codes for each group of column ``by``.

    ``table`` has the columns ``by``, ``feature``, ``value``, ``n`` and ``code``. It can be saved
    and passed back to the constructor. It is never collected, so it can be arbitrarily large.
    """

    def __init__(self, table: DataFrame, features: Sequence[str], by: str = "cohort"):
        self.table = table
        self.features = tuple(features)
        self.by = by

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str], by: str) -> Vocabulary:
        """Fit each group of column ``by`` separately. Rows with a null group are ignored."""
        counts = count_values(rows, features, [by]).dropna(subset=[by, "value"])
        return cls(assign_codes(counts, [by]), features, by)

    @classmethod
    def fit_cohorts(
        cls, rows: DataFrame, features: Sequence[str], cohorts: Cohorts
    ) -> Vocabulary:
        """Fit each cohort separately, using a single scan for all cohorts."""
        return cls(
            assign_codes(count_cohort_values(rows, features, cohorts), ["cohort"]),
            features,
        )

    @property
    def has_rare_codes(self) -> bool:
        """Whether any code is at least ``COMMON_CODES``."""
        return bool(self._common.measures["has_rare"])

    @property
    def size(self) -> int:
        """The number of rows in the vocabulary table."""
        return self._common.measures["size"] or 0

    def encode(
        self,
        rows: DataFrame,
        key: str,
        suffix: str = CODE_SUFFIX,
        data_type: str = "double",
        strict: bool = False,
    ) -> DataFrame:
        """Add each feature's code as ``<feature><suffix>``; an empty suffix overwrites the feature.

        ``key`` uniquely identifies a row within its group. A null or unseen value gets a null code
        or, with ``strict``, fails the query with an error that names the column.
        """

        def with_codes(df: DataFrame, index_exprs: Sequence[str]) -> DataFrame:
            columns = {}
            for feature, index_expr in zip(self.features, index_exprs):
                code = f"cast(nullif({index_expr}, 0) - 1 AS {data_type})"
                error = (
                    f"raise_error({literal(feature + ' holds a null or unseen value')})"
                )
                columns[feature + suffix] = expr(
                    f"nvl({code}, {error})" if strict else code
                )
            return df.withColumns(columns).drop(
                "_common", "_has_rare", "_size", "_places"
            )

        feature_cols = [quoted(feature) for feature in self.features]
        index_exprs = [
            f"find_in_set(hex(string({col})), _common.{col})" for col in feature_cols
        ]
        with_common = self._common.join_to(rows, [self.by], "left")
        if not self.has_rare_codes:
            return with_codes(with_common, index_exprs)
        if self._rare.is_small:
            joined, names = self._join_rare(with_common)
            for position, name in names.items():
                index_exprs[position] = f"coalesce({name} + 1, {index_exprs[position]})"
            return with_codes(joined, index_exprs).drop(*names.values())

        # Too many rare values to broadcast: scan twice so that only unmatched rows are shuffled.
        # The explode evaluates the array once; Spark would inline a plain alias into each filter.
        indexed = with_common.selectExpr(
            "* EXCEPT (_common)",
            f"explode(array(array({', '.join(index_exprs)}))) AS _places",
        )
        needs_join = expr("(_has_rare AND array_contains(_places, 0)) <=> true")
        resolved = indexed.where(~needs_join).unionByName(
            self._find_rare(indexed.where(needs_join), key)
        )
        return with_codes(
            resolved, [f"get(_places, {i})" for i in range(len(index_exprs))]
        )

    @cached_property
    def _common(self) -> LookupTable:
        """Each feature's frequent values per group, sorted by code so that searches exit early.

        Values are stored as comma-separated lists for ``find_in_set``, which takes half the time
        of a map or array lookup. They are hex-encoded because they may contain commas.
        """
        entries = "collect_list(struct(code, hex(string(value)) AS text))"
        common = f"sort_array({entries} FILTER (WHERE code < {COMMON_CODES})).text"
        fields = ", ".join(
            f"lists[{literal(name)}] AS {quoted(name)}" for name in self.features
        )
        groups = (
            self.table.groupBy(self.by, "feature")
            .agg(
                expr(f"array_join({common}, ',') AS texts"),
                expr("max(code) AS last_code"),
            )
            .groupBy(self.by)
            .agg(
                expr("map_from_entries(collect_list(struct(feature, texts))) AS lists"),
                expr(f"max(last_code) >= {COMMON_CODES} AS _has_rare"),
                expr("sum(last_code + 1) AS _size"),
            )
            .selectExpr(
                quoted(self.by), f"struct({fields}) AS _common", "_has_rare", "_size"
            )
        )
        return LookupTable(groups, has_rare=bool_or("_has_rare"), size=F.sum("_size"))

    @cached_property
    def _rare(self) -> LookupTable:
        rare = self.table.where(f"code >= {COMMON_CODES}")
        has_rare = {
            f"_rare_{position}": bool_or(F.col("feature") == feature)
            for position, feature in enumerate(self.features)
        }
        return LookupTable(rare.select(self.by, "feature", "value", "code"), **has_rare)

    def _join_rare(self, rows: DataFrame) -> tuple[DataFrame, dict[int, str]]:
        """Broadcast-join a code column for each feature that has rare values.

        Returns the joined rows and the new column names, keyed by feature position.
        """
        names = {
            position: f"_rare_{position}" for position in range(len(self.features))
        }
        names = {
            position: name
            for position, name in names.items()
            if self._rare.measures[name]
        }
        for position, name in names.items():
            feature = self.features[position]
            codes = self._rare.table.where(F.col("feature") == feature).drop("feature")
            condition = expr(
                f"{quoted(self.by)} = _group AND {quoted(feature)} = _text"
            )
            joined = rows.join(
                broadcast(codes.toDF("_group", "_text", name)), condition, "left"
            )
            rows = joined.drop("_group", "_text")
        return rows, names

    def _find_rare(self, rows: DataFrame, key: str) -> DataFrame:
        """Look up rare codes for unmatched entries of ``_places`` (code + 1, or 0 if unmatched)."""
        exploded = rows.selectExpr(
            "*", "struct(*) AS _row", "posexplode(_places) AS (_index, _place)"
        )
        unmatched = exploded.where("_place = 0").select(
            self.by,
            "_row",
            "_index",
            name_at("_index", self.features).alias("feature"),
            expr(f"array({', '.join(map(quoted, self.features))})[_index] AS value"),
        )
        filled = "transform(_places, (place, i) -> coalesce(try_element_at(_codes, i) + 1, place))"
        return (
            self._rare.join_to(unmatched, [self.by, "feature", "value"], "left")
            .groupBy(self.by, F.col(f"_row.{quoted(key)}"))
            .agg(
                expr("first(_row) AS _row"),
                expr("map_from_entries(collect_list(struct(_index, code))) AS _codes"),
            )
            .select("_row.*", "_codes")
            .selectExpr("* EXCEPT (_places, _codes)", f"{filled} AS _places")
        )


def feature_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into one ``array<double>``, in the given order."""
    return expr(
        f"array({', '.join(f'double({quoted(column)})' for column in columns)})"
    )
