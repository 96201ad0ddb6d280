"""Test CSV ingestion, published outputs and the shared scratch directory."""

import csv
import gzip
import io
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabinpulse.plans import encoding, ingest
from cabinpulse.sources import scratch
from cabinpulse.sources.csv_exports import CsvExports, read_lines
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.scratch import shared_folder, create_local_dataframe
from cabinpulse.sources.tables import SCHEMAS, read_table
from cabinpulse.survey import EXPORT_HEADERS, RATINGS
from tests import made_up
from tests.comparing import collect_sorted_rows

FIELDS = st.text(st.sampled_from('ab ,"\\\t#é😀 \x00'), max_size=6)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(st.lists(FIELDS, min_size=2, max_size=5), min_size=80, max_size=80)
)
def test_csv_round_trip(spark, records):
    records = [*records, ['"long", ' * 20_000, "end"]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["c", 'the "b", really', "a"], *records[::2]])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records[1::2])
    lines = [
        (i, "file", i, line) for i, line in enumerate(buffer.getvalue().split("\r\n"))
    ]
    columns = {"first": "c", "second": 'the "b", really', "third": "a", "absent": "A"}
    exports = CsvExports(
        create_local_dataframe(spark, lines, SCHEMAS["csv_lines"]), columns
    )
    assert exports.records().sort("line_id").select(*columns, "surplus").collect() == [
        (*[field or None for field in (*record, "")[:3]], None, len(record) - 3)
        for record in records[::2] + records[1::2]
    ]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "".join(f"{n}\n" for n in range(1, 3001)), "utf-8-sig"
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"1\r\n2\r\n3"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_lines(session, tmp_path)
    # Change the input splits after counting, as replanning after executor loss would.
    session.conf.set("spark.sql.files.maxPartitionBytes", "1700")
    lines = lines_df.sort("line_id").collect()
    assert [line.line_id for line in lines] == list(range(1, 3004))
    assert [line.line_text for line in lines] == [str(line.line_no) for line in lines]
    assert Path(lines[-1].file_name).name == "b.csv.gz"


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_reading_and_ingesting_files_leaves_no_copy_in_scratch(
    spark, csv_files, tmp_path, own_scratch, monkeypatch
):
    captured, checkpoint = [], scratch.checkpoint
    monkeypatch.setattr(
        scratch, "checkpoint", lambda df: captured.append(df) or checkpoint(df)
    )
    exports = ingest.exports_from_path(spark, csv_files)
    assert (
        ingest.check_exports(exports).collect()
        and ingest.read_exports(exports).collect()
    )
    ingest.ingest_exports(exports, tmp_path)
    assert not get_file_mtimes(own_scratch)
    assert max(df.count() for df in captured) == len(get_file_mtimes(csv_files))


def test_changed_exports_are_reingested_and_empty_tables_are_allowed(
    spark, tmp_path, dying_writer
):
    def load(rating):
        record = ["7", "Satisfied", "Business", "900", *[rating] * len(RATINGS)]
        lines = [
            (1, "a", 1, ",".join(EXPORT_HEADERS.values())),
            (2, "a", 2, ",".join(record)),
        ]
        exports = CsvExports(
            create_local_dataframe(spark, lines, SCHEMAS["csv_lines"]), EXPORT_HEADERS
        )
        output = ingest.ingest_exports(exports, tmp_path)
        return (
            output.latest(),
            output.read("responses").count(),
            output.read("quarantine").count(),
        )

    assert load("3") == (0, 1, 0)
    with dying_writer(after=0), pytest.raises(OSError):
        load("9")
    assert load("9") == (1, 0, 1)


def test_file_ingest_is_idempotent_and_matches_table_ingest(
    spark, tables, csv_files, tmp_path
):
    def collect_tables(output, *drop_cols):
        return [
            collect_sorted_rows(output.read(name).drop(*drop_cols))
            for name in ("responses", "quarantine")
        ]

    output = ingest.ingest_exports(ingest.exports_from_path(spark, csv_files), tmp_path)
    first_run = collect_tables(output)
    mtimes = get_file_mtimes(tmp_path)
    ingest.ingest_exports(ingest.exports_from_path(spark, csv_files), tmp_path)
    assert (collect_tables(Releases(spark, tmp_path)), get_file_mtimes(tmp_path)) == (
        first_run,
        mtimes,
    )
    n_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert n_written == sum(map(len, first_run))

    lineage_cols = ("line_id", "file_name", "line_no")
    table_output = ingest.ingest_exports(
        ingest.exports_from_table(spark, tables("awkward"))
    )
    assert collect_tables(output, *lineage_cols) == collect_tables(
        table_output, *lineage_cols
    )
    reasons = (
        output.read("quarantine")
        .where("line_text IS NOT NULL")
        .select("reason")
        .distinct()
    )
    assert reasons.count() == 5


def test_release_is_published_atomically(spark, tmp_path, dying_writer):
    def make_tables(n):
        return {"a": spark.range(n), "b": spark.range(n)}

    output = Releases(spark, tmp_path / "odd [name] {here}")
    with pytest.raises(FileNotFoundError):
        output.read("a")
    output.publish(make_tables(1))
    with dying_writer(after=1), pytest.raises(OSError):
        output.publish(make_tables(2))
    assert (output.latest(), output.read("a").count()) == (0, 1)
    output.publish(make_tables(4)).publish(make_tables(8), number=1)
    counts = (
        output.read("a").count(),
        output.read("a", 0).count(),
        output.read_all("b").count(),
    )
    assert counts == (4, 1, 5)


def test_incremental_merge_is_idempotent_and_recovers_from_failure(
    spark, tables, tmp_path, dying_writer
):
    target_df = read_table(spark, tables("awkward"), "survey_responses")
    feed_df = read_table(spark, tables("awkward"), "response_feed")
    expected = ingest.merge_feed(target_df, feed_df)
    assert set(target_df.columns) < set(expected.columns)

    partial_rows = collect_sorted_rows(
        ingest.merge_feed(target_df, feed_df.where("message_id > 5000"), tmp_path)
    )
    with dying_writer(after=0), pytest.raises(OSError):
        ingest.merge_feed(target_df, feed_df, tmp_path)
    assert (
        collect_sorted_rows(Releases(spark, tmp_path).read("responses")) == partial_rows
    )
    assert collect_sorted_rows(
        ingest.merge_feed(target_df, feed_df, tmp_path)
    ) == collect_sorted_rows(expected)


def test_strict_modes_fail_only_on_invalid_values(spark, tmp_path):
    valid = {"response_id": 1, "message_id": 1, **dict.fromkeys(RATINGS, "3")}
    valid_dir = made_up.write_tables(
        tmp_path / "good", survey_responses=[valid], response_feed=[valid]
    )
    assert len(ingest.typed_responses(spark, valid_dir, strict=True).collect()) == 1
    assert len(encoding.category_encode(spark, valid_dir, strict=True).collect()) == 1

    for index, rating in enumerate([None, "7"]):
        invalid_dir = made_up.write_tables(
            tmp_path / str(index),
            survey_responses=[{**valid, "flight_distance": "3000.5"}],
            response_feed=[{**valid, "leg_room": rating}],
        )
        with pytest.raises(Exception, match="leg_room holds a null or unseen value"):
            encoding.category_encode(spark, invalid_dir, strict=True).collect()
    with pytest.raises(Exception, match="flight_distance is not an integer: 3000.5"):
        ingest.typed_responses(spark, invalid_dir, strict=True).collect()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf, dirs):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=dirs.append
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}, dirs))
    assert (
        shared_folder(mock_cluster_session({"spark.checkpoint.dir": "/shared"}, dirs))
        == "/shared"
    )
    assert dirs == ["/shared"]
