"""Tests for line validation and source file reading. All malformed lines here are synthetic."""

import calendar
import gzip
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import substring_index

from starmart import schemas
from starmart.sources.extracts import FILE_LINES
from starmart.sources.files import SourceFiles, SourceFilesError
from starmart.sources.lines import parse_accepted_lines, with_verdict
from tests.made_up import as_file_lines
from tests.support import assert_same_rows, create_df, write_source_files

PRODUCT_VERDICTS = {
    ",,,,,,": "accepted",
    "007,K,N,-0,R ,0001-01-01,2024-02-29 23:59:59\r": "accepted",
    f"-9223372036854775808,K,{'𐐀' * 50},2147483647,R,,": "accepted",
    f"{'0' * 60}1,K,N,1,R,,": "accepted",
    '1,K,26" wheel\rrim,1,R,,': "accepted",
    "": "skipped",
    "\r": "skipped",
    " ": "field_count",
    "\r\r": "field_count",
    '1,K,"a,b",1,R,,': "field_count",
    "1;K;N;1;R;;": "field_count",
    "+1,K,N,1,R,,": "bad_value",
    " 1,K,N,1,R,,": "bad_value",
    "-,K,N,1,R,,": "bad_value",
    "١,K,N,1,R,,": "bad_value",
    "\ufeff1,K,N,1,R,,": "bad_value",
    "9223372036854775808,K,N,1,R,,": "bad_value",
    "1,K,N,2147483648,R,,": "bad_value",
    "1,K,N,1.0,R,,": "bad_value",
    "1,K,N,1,R,2023-02-29,": "bad_value",
    "1,K,N,1,R,0000-01-01,": "bad_value",
    "1,K,N,1,R,2024-1-5,": "bad_value",
    "1,K,N,1,R,2024-01-05T10:00:00,": "bad_value",
    "1,K,N,1,R,2024-01-05 24:00:00,": "bad_value",
    "1,K,N,1,R,2024-01-05 23:59:60,": "bad_value",
    "1,K,N,1,R,,2024-01-05\r\r": "bad_value",
    f"x,K,{'N' * 51},1,R,,": "bad_value",
    f"1,K,{'N' * 51},1,R,,": "too_long",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_assigns_first_matching_verdict(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    lines = [
        ("f", n, schemas.PRODUCTS, text)
        for n, text in enumerate(PRODUCT_VERDICTS, start=2)
    ]
    validated_df = with_verdict(create_df(spark, FILE_LINES, lines))
    assert (
        dict(validated_df.select("line_text", "verdict").collect()) == PRODUCT_VERDICTS
    )


def test_validates_calendar_dates_and_integer_ranges(spark):
    years = [*range(0, 2500, 100), *range(1895, 2005), 4, 9999]
    date_parts = {(year, 2, 29) for year in years}
    date_parts |= {
        (year, month, day)
        for year in (0, 2023)
        for month in range(14)
        for day in range(33)
    }
    boundary_values = {
        sign * (2**bits + offset * 10**exponent)
        for sign, bits, offset, exponent in product(
            (1, -1), (31, 63), (-1, 0, 1), range(20)
        )
    }

    def is_valid_date(year: int, month: int, day: int) -> bool:
        return (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )

    expected = {
        ",,,,,{:04d}-{:02d}-{:02d},".format(*parts): is_valid_date(*parts)
        for parts in date_parts
    }
    expected |= {
        f"{value},,,,,,": -(2**63) <= value < 2**63 for value in boundary_values
    }
    expected |= {
        f",,,{value:025d},,,": -(2**31) <= value < 2**31 for value in boundary_values
    }
    lines = [
        ("f", n, schemas.PRODUCTS, text) for n, text in enumerate(expected, start=2)
    ]
    validated_rows = with_verdict(create_df(spark, FILE_LINES, lines)).collect()
    assert {
        row.line_text: row.verdict == "accepted" for row in validated_rows
    } == expected


def test_headers_and_unknown_sources_are_skipped(spark):
    lines = [
        ("f", 1, schemas.LOCATIONS, "a,b"),
        ("g", 2, "ERP_LOC_A101", "a,b"),
        ("h", 2, "", ""),
    ]
    validated_df = with_verdict(create_df(spark, FILE_LINES, lines))
    assert {row.verdict for row in validated_df.collect()} == {"skipped"}


def test_parsing_preserves_source_values(spark):
    lines = [
        ("c", 2, schemas.CUSTOMERS, '0012, K1 ,\tÍñigo,"Bo",NULL, ,2024-02-29\r'),
        ("p", 2, schemas.PRODUCTS, "1,,,-5,,2024-01-05,1999-12-31 23:59:59"),
    ]
    lines_df = create_df(spark, FILE_LINES, lines)
    assert_same_rows(
        parse_accepted_lines(lines_df, schemas.CUSTOMERS),
        [(12, " K1 ", "\tÍñigo", '"Bo"', "NULL", " ", date(2024, 2, 29))],
    )
    assert_same_rows(
        parse_accepted_lines(lines_df, schemas.PRODUCTS),
        [
            (
                1,
                None,
                None,
                -5,
                None,
                datetime(2024, 1, 5),
                datetime(1999, 12, 31, 23, 59, 59),
            )
        ],
    )


@pytest.mark.parametrize("block_bytes", ["300", "134217728"])
def test_file_lines_round_trip_regardless_of_split_size(
    spark, settings, tmp_path, messy_tables, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    settings({"spark.sql.files.openCostInBytes": "0"})
    lines = messy_tables[FILE_LINES]
    source_dir = write_source_files(tmp_path / "a [b]+c%20d", lines)
    actual_df = SourceFiles.find(spark, source_dir).lines()
    relative_path = substring_index("file_name", f"{source_dir}/", -1)
    lines_without_bom = [
        (*metadata, text.removeprefix("\ufeff")) for *metadata, text in lines
    ]
    assert_same_rows(
        actual_df.withColumn("file_name", relative_path), lines_without_bom
    )


def test_file_discovery_ignores_case_and_includes_compressed_files(spark, tmp_path):
    (tmp_path / "LOC_A101.CSV").write_bytes(
        b"CID,CNTRY\r\nK1,DE\r\nCID,CNTRY\r\nK2,no line feed"
    )
    (tmp_path / "loc_a101_2.csv.gz").write_bytes(gzip.compress(b"cid,cntry\nK3,US\n"))
    (tmp_path / "loc_a101_3.csv").write_bytes(b"")
    (tmp_path / "loc_a101.csv.bak").write_bytes(b"cid,cntry\nK4,US\n")
    write_source_files(
        tmp_path, [("_unfinished/loc_a101.csv", n, "", "K5,US") for n in (1, 2)]
    )
    lines_df = SourceFiles.find(spark, tmp_path, complete=False).lines()
    assert_same_rows(
        parse_accepted_lines(lines_df, schemas.LOCATIONS),
        [("K1", "DE"), ("CID", "CNTRY"), ("K2", "no line feed"), ("K3", "US")],
    )


def test_error_identifies_missing_folder_or_source(spark, tmp_path):
    with pytest.raises(SourceFilesError, match="nowhere does not exist"):
        SourceFiles.find(spark, tmp_path / "nowhere")
    headers = [
        line for line in as_file_lines({}, damaged=False) if line[2] != schemas.SALES
    ]
    with pytest.raises(SourceFilesError, match=r"no file named sales_details\*.csv$"):
        SourceFiles.find(spark, write_source_files(tmp_path, headers))
