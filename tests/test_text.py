"""Tests for reading text files. All input lines, including the malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import lit

from starcast.sources.text import (
    RATING_FIELDS,
    MalformedLineError,
    TextOptions,
    load_ratings,
    load_test_pairs,
    parse_lines,
)
from tests.support import collect_tuples

EXPECTED_STATUS_BY_LINE = {
    "1,10,5.0,1700000000": "loaded",
    " +01 , -10 , .5e1 ": "loaded",
    '1,10,99,"a stray quote, and \\': "loaded",
    "9223372036854775807,-9223372036854775808,3.": "loaded",
    "": "skipped",
    "   ": "skipped",
    "user,item,rating": "skipped",
    "USER,ITEM,RATING": "bad_user_id",
    "1,10": "too_few_fields",
    "1;10;5.0": "too_few_fields",
    ",,": "bad_user_id",
    '"1",10,5.0': "bad_user_id",
    "9223372036854775808,10,5.0": "bad_user_id",
    "1,\t10,5.0": "bad_item_id",
    "1,10.0,5.0": "bad_item_id",
    "1,\N{FULLWIDTH DIGIT ONE},5.0": "bad_item_id",
    "1,10,": "bad_rating",
    "1,10,NaN": "bad_rating",
    "1,10,1e999": "bad_rating",
    "1,10,5d": "bad_rating",
    "1,10,0x1p2": "bad_rating",
}


def test_each_line_gets_first_matching_status(spark):
    lines = spark.createDataFrame(
        [(line,) for line in EXPECTED_STATUS_BY_LINE], "line string"
    )
    parsed = parse_lines(lines, RATING_FIELDS, lit("user,item,rating"))
    assert (
        dict(collect_tuples(parsed.select("line", "status"))) == EXPECTED_STATUS_BY_LINE
    )


def test_directory_load_uses_header_of_first_file(tmp_path, folder):
    source = tmp_path / "ratings"
    source.mkdir()
    (source / "0 empty.csv").write_text("")
    (source / "a [1]+%.csv").write_bytes(b"9,9,9\r\n1,10,5.0\r\n9,9,9\r\n1,x,5.0\r\n")
    (source / "b.csv.gz").write_bytes(gzip.compress(b"1,10,5.0\n9,9,9\n\n2,20,-1"))
    assert sorted(collect_tuples(load_ratings(str(source), folder))) == [
        (1, 10, 5.0),
        (1, 10, 5.0),
        (2, 20, -1.0),
    ]
    assert collect_tuples(folder.read("quarantine/ratings")) == [
        ("a [1]+%.csv", 4, "1,x,5.0", "bad_item_id")
    ]


def test_line_numbers_are_correct_across_file_splits(tmp_path, folder, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    source = tmp_path / "ratings.csv"
    source.write_text(
        "\n".join(f"{n},1,3.5" if n % 97 else f"line {n}" for n in range(1, 501))
    )
    assert load_ratings(str(source), folder, TextOptions(header=False)).count() == 495
    quarantined = folder.read("quarantine/ratings").select("line_no", "line")
    assert sorted(collect_tuples(quarantined)) == [
        (n, f"line {n}") for n in range(97, 501, 97)
    ]


def test_pairs_are_deduplicated_by_numeric_value(tmp_path, folder):
    source = tmp_path / "pairs.csv"
    source.write_text("user,item\n007,1\n+7,1,not a rating\n8,1\n")
    assert sorted(
        collect_tuples(load_test_pairs(str(source), folder, TextOptions(strict=True)))
    ) == [(7, 1, 2), (8, 1, 1)]


def test_strict_mode_reports_first_malformed_line_and_loads_nothing(tmp_path, folder):
    source = tmp_path / "pairs.csv"
    source.write_text("user,item\n1,1\n2\nx,3\n")
    with pytest.raises(MalformedLineError, match="pairs.csv, line 3: too_few_fields"):
        load_test_pairs(str(source), folder, TextOptions(strict=True))
    assert folder.read("quarantine/test_pairs").count() == 2
    assert not folder.finished("test_pairs")
