"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from starcast.operators import components, heavy_raters, joins, regression, retrieval
from starcast.session import session_setting

ID = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us")
TEXT = pa.string()
LINE_SCHEMA = {"line_no": ID, "file_name": TEXT, "line": TEXT}
SCHEMAS = {
    "ratings": {"user_id": ID, "item_id": ID, "rating": REAL, "rated_at": TIME},
    "test_pairs": {"user_id": ID, "item_id": ID},
    "rating_lines": LINE_SCHEMA,
    "test_pair_lines": LINE_SCHEMA,
    "rating_events": {
        "event_id": ID,
        "user_id": ID,
        "item_id": ID,
        "rating": REAL,
        "rated_at": TIME,
    },
    "score_requests": {
        "request_id": ID,
        "user_id": ID,
        "item_id": ID,
        "requested_at": TIME,
    },
}

# A rating matrix small enough to verify by hand. Its test pairs cover every prediction rule and error bucket.
SMALL_TRAIN = [
    *[(1, 10, 5.0), (2, 10, 3.0), (3, 10, 1.0)],
    *[(1, 20, 4.0), (2, 20, 3.0), (3, 20, 2.0), (4, 20, 5.0)],
    *[(1, 30, 1.0), (3, 30, 5.0), (4, 30, 2.0), (5, 30, 4.0)],
    *[(2, 40, 4.0), (6, 40, 4.0)],
    *[(7, 50, 2.0), (8, 50, 4.0)],
]
SMALL_TEST = [
    (1, 99, 3.0),
    (4, 10, 4.5),
    (5, 10, 2.0),
    (6, 10, 4.0),
    (7, 10, 3.5),
    (9, 20, 0.5),
    (9, 99, 5.0),
]


@contextmanager
def large_scale_paths(spark: SparkSession):
    """Lower size thresholds so that small inputs exercise the code paths for large and skewed tables."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        pytest.MonkeyPatch.context() as patch,
    ):
        patch.setattr(joins, "ROWS_PER_SALT", 8)
        patch.setattr(joins, "TILE_SIDE", 5)
        patch.setattr(heavy_raters, "HEAVY_HISTORY", 7)
        patch.setattr(regression, "MAX_BLOCK_NUMBERS", 180)
        patch.setattr(retrieval, "FIRST_TIER", 16)
        patch.setattr(retrieval, "TILE_SIDE", 20)
        patch.setattr(retrieval, "CONE_SIZE", 6)
        patch.setattr(retrieval, "MIN_CONES", 8)
        patch.setattr(components, "EDGES_PER_BATCH", 1)
        yield


def largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def ratings_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table("ratings", rows).drop_columns("rated_at"))


def pairs_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table("test_pairs", rows))


def arrow_table(table_name: str, rows) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def append_rows(data_dir: Path, table_name: str, rows) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def corrupt_files(files) -> int:
    """Deliberately corrupt files so that any read fails, and return the file count."""
    return len([file.write_bytes(b"wiped") for file in files])


def run_sql(query: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection.sql(query).to_arrow_table()


def _as_table(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in _as_table(data).to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 2e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding differences up to `tolerance`."""
    table = _as_table(actual)
    assert table.column_names == expected.column_names
    assert table.num_rows == expected.num_rows
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in table.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    table, expected = table.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in table.column_names:
        if name in float_cols:
            assert (
                table[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                table[name], expected[name], rtol=0, atol=tolerance, err_msg=name
            )
        else:
            assert table[name].to_pylist() == expected[name].to_pylist(), name


def edge_case_rows() -> dict[str, list[tuple]]:
    """Generate synthetic edge-case rows for each input table.

    Covers minimum and maximum 64-bit IDs, ratings with no exact floating-point representation, invalid
    ratings, duplicates, timestamp ties, a user who rates nearly every item and a user-item pair with many events.
    """
    rng = random.Random(7)
    users = [-(2**63), 2**63 - 1, -5, 0, *range(1, 40)]
    items = [-(2**63), 2**63 - 1, -3, 0, *range(1, 60)]
    rating_values = [0.0, 0.1, 1.0, 2.5, 3.3, 3.3, 4.0, 4.0, 4.75, 5.0] * 3 + [
        None,
        float("nan"),
        -1.0,
        5.5,
        float("inf"),
    ]
    start = datetime(2024, 3, 1)

    def sample_timestamp(days: int) -> datetime:
        return start + timedelta(
            days=rng.randrange(days), microseconds=rng.choice([0, 0, 1, 86_399_999_999])
        )

    rated_pairs = [(7, item) for item in items[:-4]] + [(user, 1) for user in users]
    rated_pairs += [
        (rng.choice(users), rng.choice(items[: rng.choice([12, 63])]))
        for _ in range(330)
    ]
    ratings = [
        (
            *pair,
            rng.choice(rating_values),
            rng.choice([None, *[sample_timestamp(150)] * 9]),
        )
        for pair in rated_pairs
    ]
    ratings += ratings[:25] + [
        (500, 600, 3.0, start),
        (501, 600, 3.0, start),
        (502, 601, 0.0, start),
    ]
    ratings += [(503, 602, 2.0, start)]
    held_out = [
        pair
        for pair in rated_pairs
        if rng.random() < 0.2 or pair[0] == 9 or pair[1] == 9
    ]

    def sample_pair() -> tuple[int, int]:
        return rng.choice(
            [
                (2, 1),
                rng.choice(rated_pairs),
                (rng.choice([*users, 900, 901]), rng.choice([*items, 950])),
            ]
        )

    events = [
        (
            event_id,
            *sample_pair(),
            rng.choice([*rating_values, None, None]),
            sample_timestamp(20),
        )
        for event_id in range(240)
    ]
    events += [
        (240, 502, 601, None, start),
        (241, 910, 960, 4.0, start),
        (242, 911, 1, 2.0, start),
    ]
    events += events[::6]
    rng.shuffle(events)
    requests = [
        (request_id, *sample_pair(), sample_timestamp(20)) for request_id in range(150)
    ]
    requests += [
        (150, None, 1, start),
        (151, None, 999, start),
        (152, 998, 999, start),
        (153, 1, 999, start),
    ]

    # Synthetic CSV lines that are deliberately malformed.
    malformed_lines = [
        "",
        "  ",
        "\t",
        "1",
        "1,",
        ",",
        "1,2,",
        "x,2,3",
        "1,2.0,3",
        "1,2,NaN",
        "1,2,1e999",
        "1,2,3d",
        "1;2;3",
    ]
    malformed_lines += [
        '"1","2","3"',
        "1\t,2,3",
        "\N{ARABIC-INDIC DIGIT ONE},2,3",
        "1,2,3\N{LINE SEPARATOR}",
    ]
    malformed_lines += ["9223372036854775808,1,1", "USER,ITEM", "user,item"]
    edge_case_lines = [
        " +007 , -0 , .5e1 ",
        '1,2,3.,"a, \\',
        "-9223372036854775808,00000000000000000000001,-1",
    ]
    csv_lines_by_table = {
        "rating_lines": [
            f"{user},{item},{rating}" for user, item, rating, _ in ratings
        ],
        "test_pair_lines": [f"{user},{item}" for user, item in held_out],
    }
    line_tables = {
        table_name: [
            (3 * index - 5, rng.choice(["z.csv", "a b+%.csv", "_c", ""]), line)
            for index, line in enumerate(
                ["user,item", *malformed_lines, *edge_case_lines, *csv_lines]
            )
        ][::-1]
        for table_name, csv_lines in csv_lines_by_table.items()
    }
    test_pairs = [*held_out, *held_out[:5], (503, 602), (777, 888)]
    return dict(
        ratings=ratings,
        test_pairs=test_pairs,
        rating_events=events,
        score_requests=requests,
        **line_tables,
    )
