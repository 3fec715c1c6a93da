"""Shared pytest fixtures, including the Spark session and sample tables."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from subledger import build_session
from subledger.operators.windows import MIN_SLICE_ROWS_SETTING
from subledger.plans.catalog import set_default_options
from subledger.sources.inputs import Inputs
from subledger.storage.table import Table
from tests.awkward import generate_edge_case_tables
from tests.builders import CLOCK, write_tables

# The reference SQL queries assume these options.
set_default_options(clock=CLOCK, only_app="marlowisp chat")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, which only adds overhead to the suite's thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        # Use a zone far from both UTC and the reporting zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, nulls, duplicates and one heavily skewed key."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables, leaving the other tables empty."""

    def write_inputs(**tables: list[dict]) -> Inputs:
        return Inputs(spark, write_tables(tmp_path_factory.mktemp("inputs"), tables))

    return write_inputs


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the minimum slice size so that window operators split small partitions as if they were skewed."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def stopped_before(monkeypatch):
    """Inject and expect a failure just before a job commits to the table with the given path suffix."""
    original_write = Table._write

    @contextmanager
    def interrupt_before_commit(path_suffix: str) -> Iterator[None]:
        def write_or_fail(table: Table, *args):
            if table.path.endswith(path_suffix):
                raise InterruptedError(path_suffix)
            return original_write(table, *args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_write", write_or_fail)
            yield

    return interrupt_before_commit


@pytest.fixture
def bytes_read(spark):
    """Measure the bytes the JVM reads during an action. Spark's own metrics miss Parquet's vectored reads."""
    io_stats_path = Path(f"/proc/{spark._jvm.ProcessHandle.current().pid()}/io")
    if not io_stats_path.exists():
        pytest.skip("this system does not count the reads of a process")

    def measure(action: Callable[[], object]) -> int:
        # Warm up first so that class loading is excluded from the measurement.
        action()
        bytes_before = int(io_stats_path.read_text().split()[1])
        action()
        return int(io_stats_path.read_text().split()[1]) - bytes_before

    return measure
