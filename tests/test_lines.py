from cinelake.jobs.archive import read_lines
from cinelake.quality.lines import quarantine_bad_lines
from cinelake.session import overridden
from cinelake.sources.datasets import DATASETS, RAW_SCHEMAS
from tests.support import assert_rows_equal, select, write_lines


def test_each_validated_line_is_written_to_exactly_one_output(
    spark, awkward_catalogue, tmp_path
):
    output_line_ids = (
        quarantine_bad_lines(spark, awkward_catalogue, str(tmp_path))
        .select("line_id")
        .collect()
    )
    for dataset in DATASETS:
        valid_df = spark.read.parquet(str(tmp_path / dataset.name))
        assert valid_df.drop("lineId").schema == dataset.schema
        output_line_ids += valid_df.select("lineId").collect()
    assert_rows_equal(
        output_line_ids,
        select(
            awkward_catalogue, "SELECT lineId FROM dump_lines WHERE lineNumber <> 1"
        ),
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    uncompressed_lines = [f"line {i}" for i in range(1, 1001)]
    (tmp_path / "title.crew.tsv").write_text("\n".join(uncompressed_lines))
    write_lines(tmp_path / "title.akas.tsv.gz" / "part-0.gz", ["head", "", "last"])
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.schema.simpleString() == RAW_SCHEMAS["dump_lines"].simpleString()
    assert_rows_equal(
        lines_df.select("sourceName", "lineNumber", "lineText"),
        [("title.crew", *line) for line in enumerate(uncompressed_lines, 1)]
        + [("title.akas", *line) for line in enumerate(["head", "", "last"], 1)],
    )
    assert_rows_equal(
        lines_df.selectExpr("count(DISTINCT lineId)", "count(DISTINCT fileId)"),
        [(1003, 2)],
    )
