"""Helpers for querying Parquet tables with DuckDB and comparing results."""

from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cabinpulse.sources.tables import SCHEMAS


def run_sql(data_dir, sql):
    """Run a SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_table(df, expected, key):
    """Assert that ``df`` matches the Arrow table's schema and rows, and that ``key`` is unique."""
    sort_keys = [(name, "ascending") for name in key.split()]
    actual = df.toArrow().sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    assert actual.num_rows == actual.group_by(key.split()).aggregate([]).num_rows
    for name in actual.column_names:
        column = actual[name]
        expected_col = expected[name]
        assert column.type == expected_col.type or pa.types.is_list(column.type), name
        assert column.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(column.type):
            np.testing.assert_allclose(
                column, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert column.cast(expected_col.type).equals(expected_col), name


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def group_rows(df, *keys):
    """Collect rows into lists keyed by one column's value, or by a tuple for multiple columns."""
    groups = {}
    for row in df.collect():
        groups.setdefault(itemgetter(*keys)(row), []).append(row)
    return groups


def assert_fields(row, tolerance=1e-9, **expected):
    """Assert that a row has the expected values, comparing numbers within ``tolerance``."""
    assert {name: row[name] for name in expected} == pytest.approx(
        expected, abs=tolerance
    )
