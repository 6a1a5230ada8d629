from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cinelake.session import run_concurrently
from cinelake.sources.scratch import ScratchTable, create_scratch_folder, scratch_scope

SCHEMA = "id int, value string"


def test_scratch_table_reports_totals_and_can_be_discarded(spark):
    scratch_table = ScratchTable(spark.range(5), total=F.sum("id"))
    folder = Path(urlparse(scratch_table.rows.inputFiles()[0]).path).parent
    assert (scratch_table.totals, scratch_table.rows.count()) == ({"total": 10}, 5)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.parent == Path(urlparse(checkpoint_dir).path)
    scratch_table.discard()
    assert not folder.exists() and folder.parent.exists()


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    def create_folder() -> Path:
        return Path(urlparse(create_scratch_folder(spark, "test")).path)

    existing_folder = create_folder()
    with pytest.raises(KeyError), scratch_scope():
        scoped_folders = [create_folder(), *run_concurrently(spark, [create_folder])]
        raise KeyError
    assert existing_folder.exists() and create_folder().exists()
    assert not any(folder.exists() for folder in scoped_folders)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "anything")
