"""Tests for the file-to-file jobs, prediction export and CLI."""

from pathlib import Path

import pytest

from starcast import cli
from starcast.plans import inputs
from starcast.sources.export import read_predictions, write_predictions
from starcast.sources.text import TextOptions, read_test_pairs
from tests.support import SMALL_TEST, SMALL_TRAIN, collect_tuples


def write_inputs(tmp_path, test=SMALL_TEST) -> list[str]:
    # The last two ratings are intentionally invalid.
    ratings = [
        ("userId", "movieId", "rating"),
        *SMALL_TRAIN,
        *test,
        (1, "x", 3),
        (1, 50, 99),
    ]
    files = {
        "ratings.csv": ratings,
        "pairs.csv": [("userId", "movieId"), *[row[:2] for row in test], (2, 77)],
    }
    for name, rows in files.items():
        (tmp_path / name).write_text(
            "".join(",".join(map(str, row)) + "\n" for row in rows)
        )
    return [str(tmp_path / name) for name in files]


def read_exported_files(folder) -> list[list[str]]:
    return [
        file.read_text().splitlines()
        for file in sorted(Path(folder.path, "predictions").glob("*.csv"))
    ]


def test_export_is_sorted_numerically_and_round_trips_exactly(
    spark, folder, as_if_large, configure
):
    rows = [
        (user, item, user / 7 * 10.0**item)
        for user in (-(2**63), -3, 2, 10, 2**40)
        for item in range(-9, 12)
    ]
    predictions_df = spark.createDataFrame(
        rows[::-1], "user_id long, item_id long, prediction double"
    )
    write_predictions(predictions_df, folder)
    files = read_exported_files(folder)
    assert len(files) > 1 and {lines[0] for lines in files} == {
        "UserId,MovieId,Pred_rating"
    }
    assert [
        tuple(map(int, line.split(",")[:2])) for lines in files for line in lines[1:]
    ] == [row[:2] for row in rows]

    write_predictions(predictions_df, folder, single_file=True)
    configure("spark.sql.files.maxPartitionBytes", 600)
    assert len(read_exported_files(folder)) == 1
    expected = [
        (user, item, row_number, value)
        for row_number, (user, item, value) in enumerate(rows, 1)
    ]
    assert sorted(collect_tuples(read_predictions(folder))) == expected


def test_cli_runs_knn_job(tmp_path, folder, capsys):
    Path(folder.claim("predictions")).mkdir()
    Path(folder.path, "predictions/part-of-a-stopped-run.csv").write_text("1,1,1.0\n")
    Path(folder.path, "notes.txt").write_text("not the job's")
    cli.main(["knn", *write_inputs(tmp_path), folder.path, "--single-file"])

    *histogram, rmse = capsys.readouterr().out.splitlines()
    assert histogram == [
        ">=0 and <1: 3",
        ">=1 and <2: 1",
        ">=2 and <3: 1",
        ">=3 and <4: 1",
        ">=4: 1",
    ]
    assert float(rmse.removeprefix("RMSE = ")) == pytest.approx(2.274658)
    ((header, *lines),) = read_exported_files(folder)
    assert header == "UserId,MovieId,Pred_rating"
    assert [line.rpartition(",")[0] for line in lines] == [
        f"{user},{item}" for user, item, _ in SMALL_TEST
    ]
    assert lines[0] == "1,99,3.3333333333333335"
    assert sorted(collect_tuples(folder.read("quarantine/ratings"))) == [
        ("ratings.csv", 24, "1,x,3", "bad_item_id"),
        ("ratings.csv", 25, "1,50,99", "off_scale"),
    ]
    assert Path(folder.path, "notes.txt").exists()


def test_strict_mode_fails_on_invalid_input_before_predicting(tmp_path, folder):
    with pytest.raises(SystemExit, match="ratings.csv, line 24"):
        cli.main(["als", *write_inputs(tmp_path), folder.path, "--strict"])
    assert not read_exported_files(folder)


def test_generated_test_pairs_overwrite_previous_output_and_round_trip(
    spark, small_dir, odd_dir, folder
):
    inputs.make_test_pairs(spark, small_dir, folder.path)
    pairs_df = inputs.make_test_pairs(spark, odd_dir, folder.path).drop(
        "first_rated_at"
    )
    assert sorted(
        collect_tuples(
            read_test_pairs(f"{folder.path}/test_pairs", folder, TextOptions())
        )
    ) == sorted(collect_tuples(pairs_df))


def test_cli_runs_table_job(odd_dir, folder):
    cli.main(["holdout_split", odd_dir, folder.path])
    assert (
        folder.read("result").count()
        == folder.read("train").count() + folder.read("test").count()
        > 0
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.table_jobs())
