"""Tests for reading CSV files from disk with per-file headers."""

import gzip

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, regexp_extract, when

from quayside.operators import joins
from quayside.session import session_settings
from quayside.sources.csv_files import (
    CsvFiles,
    parse_headerless_lines,
    open_csv,
    read_with_inferred_schema,
    scan_lines,
    weighted_records,
)
from tests.building import write_csv_files
from tests.comparison import assert_rows, executed_plan

COLUMNS = {"state": "State", "count": "Count"}
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "1000"}


def with_file_stem(df):
    return df.withColumn("file_id", regexp_extract("file_id", r"(\w+)\.csv", 1))


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path / "odd [name] *",
        usual='State,Count\nCA,1\n\n" a ""b"", c ",""\nState,Count\nNV',
        swapped='\ufeff\r\n  \r\n"Count",Extra,State\r\n2,x,TX,surplus\r\n',
        misnamed="state,Count,Count\nCA,3,4\n",
        bare="State,Count\n",
    )
    files = CsvFiles(scan_lines(spark, input_dir))
    expected = [
        ("usual", 2, "CA", "1"),
        ("usual", 4, ' a "b", c ', None),
        ("usual", 5, "State", "Count"),
        ("usual", 6, "NV", None),
        ("swapped", 4, "TX", "2"),
        ("misnamed", 2, None, "4"),
    ]
    assert_rows(with_file_stem(files.records(COLUMNS).drop("line")), expected)
    assert_rows(
        with_file_stem(files.files().drop("header")),
        [("usual", 4), ("swapped", 1), ("misnamed", 1), ("bare", 0)],
    )
    assert files.record_count == len(expected)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_preserves_header_and_line_numbers_across_splits(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    lines = (
        [" " * 99] * 30
        + ["Count,State"]
        + [f"{line_no},CA" for line_no in range(32, 2000)]
    )
    input_dir = write_csv_files(tmp_path, large="\n".join(lines))
    with session_settings(
        spark, {**SMALL_SPLITS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lines_df = scan_lines(spark, input_dir)
        assert lines_df.select("split").distinct().count() > 10
        files = CsvFiles(lines_df)
        records_df = files.records(COLUMNS).select("line_no", "state", "count")
        assert_rows(
            records_df, [(line_no, "CA", str(line_no)) for line_no in range(32, 2000)]
        )
    assert files.record_count == 2000 - 32


def test_line_separator_defaults_to_line_feed_and_is_configurable(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, facts='\ufeff\ufeffa\r\nCA,"Re\rd",5\n\ufeffb\r\r\n'
    )
    assert_rows(
        scan_lines(spark, input_dir).select("line"),
        [("\ufeffa",), ('CA,"Re\rd",5',), ("\ufeffb\r",)],
    )
    assert_rows(
        parse_headerless_lines(scan_lines(spark, input_dir), ["c0", "c1"]).select("c1"),
        [(None,), ("Re\rd",), (None,)],
    )
    assert scan_lines(spark, input_dir, "\n").first().line == "\ufeffa\r"
    assert scan_lines(spark, input_dir, "\r").count() == 5


def test_reading_leaves_session_config_unchanged(spark, tmp_path):
    original_settings = spark.conf.getAll
    lines_df = scan_lines(spark, write_csv_files(tmp_path, facts="State,Count\nCA,1\n"))
    with open_csv(lines_df) as files:
        assert files.record_count == 1
    weighted_records(lines_df, COLUMNS)
    assert spark.conf.getAll == original_settings


def test_weights_sum_to_record_counts_in_single_scan(spark, tmp_path):
    large_csv = "\n \nState,Count\n" + "CA,1\n" * 500 + "State,Count"
    contents = {"large": large_csv, "swapped": "Count,State\n1,CA", "blank": " "}
    with session_settings(spark, SMALL_SPLITS):
        records_df = weighted_records(
            scan_lines(spark, write_csv_files(tmp_path, **contents)), COLUMNS
        )
        totals_df = records_df.groupBy(*COLUMNS).sum("weight")
        assert_rows(totals_df, [("CA", "1", 501), ("State", "Count", 1)])
        assert executed_plan(totals_df).count("FileScan") == 1


def test_weighted_records_are_empty_when_no_header_is_found(spark, tmp_path):
    for contents in ({}, {"blank": " \n"}):
        assert_rows(
            weighted_records(
                scan_lines(spark, write_csv_files(tmp_path, **contents)), COLUMNS
            ),
            [],
        )


def test_header_detection_avoids_full_file_scan(spark, tmp_path):
    lines_df = scan_lines(
        spark,
        write_csv_files(
            tmp_path, large="State,Count\n" + "CA,1\n" * 5_000_000 + "the end"
        ),
    )
    guarded_line = when(
        col("line") == "the end", raise_error(lit("read too far"))
    ).otherwise(col("line"))
    assert weighted_records(
        lines_df.withColumn("line", guarded_line), COLUMNS
    ).columns == [*COLUMNS, "weight"]


def test_headers_are_not_collected_to_driver(spark, tmp_path, monkeypatch):
    lines_df = scan_lines(
        spark,
        write_csv_files(
            tmp_path, unbroken="x" * 1_000_000, facts="State,Count\nCA,1\n"
        ),
    )
    result_sizes = [0]

    def track_result_size(fetch):
        def wrapper(source):
            result = fetch(source)
            result_sizes.append(len(repr(result)))
            return result

        return wrapper

    monkeypatch.setattr(
        Observation, "get", property(track_result_size(Observation.get.fget))
    )
    monkeypatch.setattr(
        type(lines_df), "collect", track_result_size(type(lines_df).collect)
    )
    totals_df = (
        weighted_records(lines_df, COLUMNS)
        .groupBy(*COLUMNS)
        .agg(F.sum("weight").alias("records"))
    )
    assert_rows(totals_df.filter("records != 0"), [("CA", "1", 1)])
    assert max(result_sizes) < 1000


def test_files_in_same_partition_use_their_own_headers(spark, tmp_path):
    contents = {
        "one": "State,Count\nCA,1\n",
        "two": "\nCount,State\n1,CA\n",
        "three": "State,x,Count\nCA,,1\n",
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        records_df = weighted_records(
            scan_lines(spark, write_csv_files(tmp_path, **contents)), COLUMNS
        )
        assert_rows(
            records_df.groupBy(*COLUMNS).sum("weight"),
            [("CA", "1", 3), ("State", "Count", 0)],
        )


def test_raises_when_input_splits_change(spark, tmp_path):
    files = CsvFiles(
        scan_lines(
            spark, write_csv_files(tmp_path, large="State,Count\n" + "CA,1\n" * 500)
        )
    )
    with session_settings(spark, SMALL_SPLITS), pytest.raises(
        Exception, match="changed"
    ):
        files.records(COLUMNS).collect()


def test_reads_compressed_files_in_subdirectories(spark, tmp_path):
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "facts.csv.gz").write_bytes(
        gzip.compress(b"State,Count\nCA,1\n")
    )
    assert_rows(
        CsvFiles(scan_lines(spark, str(tmp_path))).records(COLUMNS).select(*COLUMNS),
        [("CA", "1")],
    )


def test_headerless_parsing_treats_first_line_as_data(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, facts='State,Count\n  \n#a\\,"b, ""c""",surplus\n""\n'
    )
    records_df = parse_headerless_lines(
        scan_lines(spark, input_dir), ["first", "second"]
    ).drop("file_id")
    assert_rows(records_df, [("State", "Count"), ("#a\\", 'b, "c"'), (None, None)])


def test_infers_schema_from_all_files(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, one="State,Count,Price\nCA,1,2\n", two="State,Count,Price\nTX,3,4.5\n"
    )
    assert read_with_inferred_schema(spark, input_dir).dtypes == [
        ("State", "string"),
        ("Count", "int"),
        ("Price", "double"),
    ]


def test_raises_when_directory_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        scan_lines(spark, str(tmp_path / "absent"))
