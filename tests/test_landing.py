"""Tests for reading and landing CSV files. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from landfall.loading.landing import Extracts
from landfall.profiling.columns import profile_files
from landfall.retail import PRODUCTS, RETAIL
from landfall.sources.csv_records import read_lines, to_records
from tests.support import LOAD_TIME, assert_rows_equal, session_with, write_files

SOURCE_FILES = {
    "products_a b+%.csv": (
        'currency,note,"product_id"\r\n\r\nusd,x, P1 \r\n,"two\r\nlines",""\r\nEUR\r\n,,P3,surplus\r\n'
    ),
    "products.csv": 'product_id,Category,product_name\nP4,toys,"a ""b"", c\\"',
    "products_header_only.csv": ",".join(PRODUCTS.field_names) + "\n",
    "suppliers_1.csv": 'ignored,"never closed\n',
}


def random_csv(seed: int) -> str:
    rng = random.Random(seed)
    unquoted_values = ["", " ", "x", "é😀", "\\", '5" disk', "#", "\x85", " "]
    quoted_tokens = ["a", ",", '""', "\n", "\r", "\r\n", "\n\n", " ", "y" * 90]

    def random_field() -> str:
        if rng.random() < 0.6:
            return rng.choice(unquoted_values)
        return (
            '"'
            + "".join(rng.choices(quoted_tokens, k=rng.randint(0, 8)))
            + '"'
            + rng.choice(["", "", "", 'z"'])
        )

    line_endings = ["\n", "\n", "\r\n", "\r", "\n\n", "\r\r\n"]
    return "".join(
        ",".join(random_field() for _ in range(rng.randint(1, 4)))
        + rng.choice(line_endings)
        for _ in range(150)
    )


@pytest.mark.parametrize("split_bytes", [150, 1 << 20])
def test_records_match_python_csv_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    files = {f"{seed}.csv": random_csv(seed) for seed in range(3)}
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }
    settings["spark.sql.execution.arrow.maxRecordsPerBatch"] = 7
    lines = read_lines(session_with(spark, settings), write_files(tmp_path, files))
    expected = [
        (name, row_number, fields)
        for name, text in files.items()
        for row_number, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline=""))), start=1
        )
    ]
    assert (lines.select("split_start").distinct().count() > 20) == (split_bytes == 150)
    assert_rows_equal(to_records(lines), expected)


def test_file_with_cr_line_endings_is_splittable(spark, tmp_path):
    records = [[str(i), "x" if i % 70 else "a\r\nb\rc\n"] for i in range(1, 301)]
    text = "".join(f'{key},"{value}"\r' for key, value in records)
    session = session_with(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 200,
            "spark.sql.files.openCostInBytes": 1,
        },
    )
    lines = read_lines(
        session, write_files(tmp_path, {"old mac%.csv": text, "small.csv": "x\n"})
    )
    assert lines.select("split_start").distinct().count() >= len(text) // 200
    expected = [
        ("old mac%.csv", row_number, fields)
        for row_number, fields in enumerate(records, start=1)
    ]
    assert_rows_equal(to_records(lines), [*expected, ("small.csv", 1, ["x"])])


def test_unterminated_quote_raises_error_with_file_name(spark, tmp_path):
    lines = read_lines(
        spark, write_files(tmp_path, {"cut_off.csv": 'a,b\n1,"two\n3,4\n'})
    )
    with pytest.raises(Exception, match="never closed in cut_off.csv"):
        to_records(lines).collect()


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    return Extracts.in_folder(
        spark,
        write_files(tmp_path_factory.mktemp("delivery"), SOURCE_FILES),
        RETAIL.entities,
    )


def test_staging_maps_columns_by_name_and_preserves_raw_values(extracts):
    staged_df = extracts.staged(PRODUCTS, LOAD_TIME)
    assert staged_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PRODUCTS.staging_schema
    ]
    assert_rows_equal(
        staged_df.select(
            "_source_file",
            "_source_row",
            "product_id",
            "product_name",
            "category",
            "currency",
        ),
        [
            ("products_a b+%.csv", 2, " P1 ", None, None, "usd"),
            ("products_a b+%.csv", 3, "", None, None, ""),
            ("products_a b+%.csv", 4, None, None, None, "EUR"),
            ("products_a b+%.csv", 5, "P3", None, None, ""),
            ("products.csv", 2, "P4", 'a "b", c\\', None, None),
        ],
    )


def test_structure_check_reports_schema_drift_and_ragged_rows(extracts):
    assert_rows_equal(
        extracts.check_structure().drop("entity"),
        [
            (
                "products_a b+%.csv",
                "product_name,category,unit_price,active,launch_date",
                "note",
                True,
                4,
                1,
                1,
            ),
            (
                "products.csv",
                "category,unit_price,currency,active,launch_date",
                "Category",
                False,
                1,
                0,
                0,
            ),
            ("products_header_only.csv", "", "", False, 0, 0, 0),
        ],
    )


def test_files_are_profiled_by_their_own_headers(extracts):
    empty_profiles = [
        (name, position, 0, 0, 0, 0.0, 0, 0, 0, "")
        for position, name in enumerate(PRODUCTS.field_names, start=1)
    ]
    assert_rows_equal(
        profile_files(extracts)
        .filter("file_name != 'products.csv'")
        .drop("entity", "file_name"),
        [
            ("currency", 1, 4, 2, 2, 50.0, 2, 3, 3, "EUR, usd"),
            ("note", 2, 4, 2, 2, 50.0, 2, 1, 10, "two\r\nlines, x"),
            ("product_id", 3, 4, 2, 2, 50.0, 2, 2, 2, "P1, P3"),
            *empty_profiles,
        ],
    )
