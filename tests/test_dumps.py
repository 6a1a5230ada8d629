import pytest
from pyspark.sql.functions import spark_partition_id

from cinelake.jobs.explore import describe_table, preview_credits, read_people
from cinelake.sources.datasets import DATASETS, find_dataset
from cinelake.sources.dumps import get_dump_options, read_dump, read_full_dump
from tests.awkward import generate_edge_case_tables
from tests.deliveries import SAMPLE_LINES, write_dump
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, write_lines

RATINGS_DATASET = find_dataset("title_ratings")


def test_find_dataset_accepts_dotted_and_underscored_names():
    assert find_dataset("title.akas") is find_dataset("title_akas")
    assert find_dataset("title_akas").file_name == "title.akas.tsv.gz"
    assert find_dataset("title_akas").key == ["titleId", "ordering"]


def test_maps_fields_by_position_and_reads_malformed_values_as_null(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "WRONG|HEADER",
        "tt1|7.5|3|extra",
        "tt2",
        "tt3|n/a|12.5",
        "tt4|| 3",
        "tt5|\\N|2147483648",
        "",
    ]
    assert_rows_equal(
        read_dump(
            spark, write_lines(tmp_path / "dump.tsv.gz", lines), RATINGS_DATASET.schema
        ),
        [("tt1", 7.5, 3), *((f"tt{i}", None, None) for i in range(2, 6))],
    )


def test_parses_quoted_fields_unless_quoting_is_disabled(spark, tmp_path):
    path = write_lines(
        tmp_path / "dump.tsv.gz", ["a|b|c", '1|"Open|x', '2|"Both\\"|x', '3|12"|x']
    )
    verbatim_rows = [("1", '"Open', "x"), ("2", '"Both\\"', "x"), ("3", '12"', "x")]
    assert_rows_equal(read_dump(spark, path, quoted=False), verbatim_rows)
    assert_rows_equal(
        read_dump(spark, path),
        [("1", "Open\tx", None), ("2", "Both\\", "x"), ("3", '12"', "x")],
    )


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_reads_header_columns_as_strings_without_schema(spark, tmp_path, dataset):
    df = read_dump(spark, write_dump(tmp_path, dataset.name), quoted=False)
    assert df.dtypes == [(name, "string") for name in dataset.schema.names]
    assert_rows_equal(df, [line.split("|") for line in SAMPLE_LINES[dataset.name]])


@pytest.mark.parametrize("quoted", [True, False])
@pytest.mark.parametrize(
    "dataset",
    [RATINGS_DATASET, find_dataset("title_basics")],
    ids=lambda dataset: dataset.name,
)
def test_malformed_line_parsing_matches_spark_csv_reader(
    spark, tmp_path, either_size, dataset, quoted
):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        text or "" for *_, text in generate_edge_case_tables()["dump_lines"]
    ]
    path = write_lines(
        tmp_path / "dump.tsv.gz",
        ["", " ", dataset.header, *malformed_lines, "||", '#1|"a"b"|"c', "x" * 99_999],
    )
    expected_df = spark.read.options(**get_dump_options(quoted)).csv(
        path, schema=dataset.schema
    )
    actual_df = read_full_dump(spark, path, dataset.schema, quoted=quoted)
    assert actual_df.schema == dataset.schema
    assert_rows_equal(actual_df, expected_df)


def test_large_gzip_file_is_distributed_evenly_across_partitions(
    spark, tmp_path, as_if_large
):
    path = write_dump(tmp_path, "title_ratings", ["tt1|5.0|7"] * 800)
    rows_per_partition = (
        read_full_dump(spark, path, RATINGS_DATASET.schema)
        .groupBy(spark_partition_id())
        .count()
    )
    assert_rows_equal(
        rows_per_partition, [(partition_id, 100) for partition_id in range(8)]
    )


def test_skips_header_in_every_part_file_of_large_dump(spark, tmp_path, as_if_large):
    for part in range(3):
        write_lines(
            tmp_path / f"part-{part}.gz", [RATINGS_DATASET.header, f"tt{part}|5.0|7"]
        )
    assert_rows_equal(
        read_full_dump(spark, str(tmp_path), RATINGS_DATASET.schema),
        [(f"tt{part}", 5.0, 7) for part in range(3)],
    )


def test_read_people_preserves_null_tokens_and_adds_year_statement(spark, tmp_path):
    people = read_people(spark, write_dump(tmp_path, "name_basics"))
    assert_rows_equal(
        people.select("primary_name", "year_statement"),
        [("Ann Example", "The year is 1970"), ("\\N", None)],
    )
    summary = describe_table(people, preview_rows=1)
    assert (summary.schema, len(summary.preview), summary.row_count) == (
        people.schema,
        1,
        2,
    )


def test_preview_returns_twenty_unmodified_rows(spark, awkward_catalogue):
    _, credits = run_sql(awkward_catalogue, "FROM title_principals")
    preview = collect_sorted_rows(preview_credits(spark, awkward_catalogue))
    assert len(preview) == 20
    assert all(preview.count(row) <= credits.count(row) for row in preview)
