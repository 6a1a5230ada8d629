import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cinelake.operators import overlap, skew
from cinelake.session import overridden
from tests.awkward import generate_edge_case_tables
from tests.support import write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # This zone has a DST transition during the synthetic history, which exposes accidental time zone conversions.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_catalogue() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_catalogue() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_catalogue(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_catalogue(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small inputs trigger salting, slicing and large-group handling."""
    monkeypatch.setattr(skew, "LANE_ROWS", 16)
    monkeypatch.setattr(skew, "TILE_ROWS", 16)
    monkeypatch.setattr(overlap, "MAX_PAIRS_PER_GROUP", 30)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default thresholds and with the large-input code paths forced."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def written(monkeypatch) -> dict[Path, int]:
    """Record the row count of each Parquet directory written during the test, in write order."""
    row_counts = {}
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        output_dir = Path(urlparse(path).path)
        row_counts[output_dir] = ds.dataset(output_dir).count_rows()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


@pytest.fixture
def shuffled_by(spark, monkeypatch) -> Iterator[Callable[[Callable], int]]:
    """Yield a function that runs an action and returns the bytes shuffled. Automatic broadcast joins are disabled."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def tally_shuffle_bytes() -> int:
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum(file_sizes.values())

    def write_and_record_shuffle(writer, *args, **kwargs):
        """Record shuffle file sizes after each write, as Spark deletes the files some time after their last use."""
        original_write(writer, *args, **kwargs)
        tally_shuffle_bytes()

    def measure_shuffle_bytes(action: Callable) -> int:
        bytes_before = tally_shuffle_bytes()
        action()
        return tally_shuffle_bytes() - bytes_before

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_shuffle)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield measure_shuffle_bytes
