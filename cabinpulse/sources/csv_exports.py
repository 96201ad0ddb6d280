"""Read CSV files with headers whose columns vary between files.

Spark's CSV reader applies one header to all files by position, and exposes neither a record's raw
text nor its field count. Files are therefore loaded as a DataFrame of lines (``line_id``,
``file_name``, ``line_no``, ``line_text``), and each line is joined to its own file's header. Each
line is one record: quoted fields may contain commas but not line breaks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, coalesce, col, count, expr, lit

from cabinpulse.functions.text import literal, quoted
from cabinpulse.operators.joins import LookupTable

# Matches a field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD = r'((?:"[^"]*+")++|[^,]*+),'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, directory or glob, with per-file and global line numbers.

    One read-only pass counts the lines in each input split. Only these counts, one row per split,
    are sorted and materialized; the text is never copied.
    """
    split_keys = ["file_name", "split_start"]
    text_df = spark.read.text(str(path)).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    # Spark replans input splits for each query based on the available cores. A round trip through
    # the JVM RDD pins the partitioning, so each line gets the same ID in every later pass.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        text_df._jdf.rdd(), text_df._jdf.schema()
    )
    lines = DataFrame(pinned_jdf, spark)
    preceding_window = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_offset(window: WindowSpec) -> Column:
        return coalesce(F.sum("size").over(window), lit(0)) + 1 - col("first_place")

    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.min("place").alias("first_place"), count("*").alias("size"))
        .select(
            *split_keys,
            compute_offset(preceding_window).alias("to_id"),
            compute_offset(preceding_window.partitionBy("file_name")).alias(
                "to_number"
            ),
        )
    )
    return (
        LookupTable(offsets)
        .join_to(lines, split_keys)
        .selectExpr(
            "place + to_id AS line_id",
            "file_name",
            "place + to_number AS line_no",
            "line_text",
        )
    )


class CsvExports:
    """Parser for a DataFrame of CSV lines; ``columns`` maps output columns to CSV header names.

    Lines that are empty or only spaces are skipped; a file's first remaining line is its header.
    Header names must match exactly, and values are not trimmed or cast. ``fingerprint`` changes
    when any line's text, file or line number changes.
    """

    def __init__(self, lines: DataFrame, columns: Mapping[str, str]):
        self.lines, self.columns = lines, dict(columns)
        first_line = "min(struct(line_no, line_id, line_text)) FILTER (WHERE trim(line_text) <> '')"
        required = f"array({', '.join(map(literal, columns.values()))})"
        checksum = (
            "bit_xor(xxhash64(line_id, file_name, line_no, line_text)) AS checksum"
        )
        self._headers = LookupTable(
            lines.groupBy("file_name")
            .agg(
                expr(f"{first_line} AS first"),
                expr("count(*) AS n_lines"),
                expr(checksum),
            )
            .withColumn("names", coalesce(_parse_fields("first.line_text"), array()))
            .selectExpr(
                "file_name",
                "first.line_id AS header_id",
                "first.line_text AS header_text",
                "bigint(size(names)) AS n_columns",
                f"sort_array(array_except({required}, names)) AS missing",
                f"transform({required}, name -> int(array_position(names, name)) - 1) AS places",
                "n_lines",
                "checksum",
            ),
            n_lines=F.sum("n_lines"),
            checksum=bit_xor("checksum"),
        )
        self.fingerprint = "{n_lines} lines, checksum {checksum}".format(
            **self._headers.measures
        )

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, columns: Mapping[str, str]
    ) -> CsvExports:
        """Read the CSV files at ``path``."""
        return cls(read_lines(spark, path), columns)

    def files(self) -> DataFrame:
        """Return the header's ``n_columns`` and sorted ``missing`` names per ``file_name``."""
        return self._headers.table.select("file_name", "n_columns", "missing")

    def records(self) -> DataFrame:
        """Parse data lines into the requested string columns; empty or missing fields are null.

        ``surplus`` is the line's field count minus the header's. ``header_ok`` is true if the file
        has all required headers, and ``repeats_header`` if the line equals the header line.
        """
        non_blank_df = self.lines.where("trim(line_text) <> ''")
        return (
            self._headers.join_to(non_blank_df, ["file_name"])
            .where("line_id <> header_id")
            .withColumn("fields", _parse_fields("line_text"))
            .selectExpr(
                *self.lines.columns,
                "size(fields) - n_columns AS surplus",
                "size(missing) = 0 AS header_ok",
                "line_text = header_text AS repeats_header",
                *[
                    f"get(fields, places[{i}]) AS {quoted(c)}"
                    for i, c in enumerate(self.columns)
                ],
            )
        )


def _parse_fields(line_col: str) -> Column:
    """Split and unquote CSV fields, mapping empty ones to null. Only quoted lines use ``_FIELD``."""
    fields_expr = f"""
        CASE WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
        ELSE transform(regexp_extract_all({line_col} || ',', {literal(_FIELD)}), field ->
            if(startswith(field, '"'), replace(substr(field, 2, len(field) - 2), '""', '"'), field))
        END"""
    return expr(f"transform({fields_expr}, text -> if(text = '', NULL, text))")
