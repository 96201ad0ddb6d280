"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from cabinpulse.operators import joins, ordering, shared_codes, training, vocabulary
from cabinpulse.session import session_builder
from cabinpulse.sources import scratch
from tests import brute_force, made_up

DEFAULT_TABLES = "sf0.01,awkward"
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# On a local disk, the default manager starts several processes for each file that it renames.
CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="folders under TEST_DATA_DIR, or the made-up sets awkward, one_label and empty",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables", DEFAULT_TABLES).split(",")
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a non-UTC time zone to expose time zone bugs."""
    return (
        session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILE_MANAGER
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Resolve a dataset directory by name, generating synthetic datasets on first use."""
    root = tmp_path_factory.mktemp("tables")

    def get_dataset_dir(name):
        if name not in made_up.DATASET_BUILDERS:
            if not os.environ.get("TEST_DATA_DIR"):
                pytest.fail(
                    "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
                )
            return str(Path(os.environ["TEST_DATA_DIR"]) / name)
        if not (root / name).exists():
            made_up.write_tables(root / name, **made_up.DATASET_BUILDERS[name]())
        return str(root / name)

    return get_dataset_dir


@pytest.fixture(scope="session")
def data_dir(request, tables):
    return tables(request.param)


@pytest.fixture
def low_limits(monkeypatch):
    """Lower size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 25)
    monkeypatch.setattr(vocabulary, "COMMON_CODES", 4)
    monkeypatch.setattr(shared_codes, "SHARED_TEXTS", 6)
    monkeypatch.setattr(training, "SAMPLE_ROWS_PER_LABEL", 100)
    monkeypatch.setattr(training, "MODELS_PER_WAVE", 4)


@pytest.fixture
def own_scratch(spark, tmp_path_factory, monkeypatch):
    """Replace the shared scratch directory, which other jobs may be using, with an empty one."""
    scratch.shared_folder(spark)
    scratch_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
    return scratch_dir


@pytest.fixture(scope="session")
def csv_files(tables, tmp_path_factory):
    """Write the ``awkward`` edge-case dataset's CSV exports to disk and return the directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    lines = brute_force.read(tables("awkward"), "csv_lines")
    for line in sorted(lines, key=lambda line: (line["line_no"], line["line_id"])):
        with open(
            export_dir / line["file_name"], "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line["line_text"] + "\r\n")
    return str(export_dir)


@pytest.fixture
def dying_writer(monkeypatch):
    """Return a context manager that allows ``after`` Parquet writes and fails all later ones."""

    @contextmanager
    def inject_write_failures(after):
        original_write = DataFrameWriter.parquet
        call_counter = count()

        def write_or_fail(writer, path):
            if next(call_counter) >= after:
                raise OSError("made-up storage failure")
            original_write(writer, path)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_or_fail)
            yield

    return inject_write_failures
