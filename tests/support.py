"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from halfstar.session import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    ZONE_FOLDER_BYTES,
)
from halfstar.sources.tables import SCHEMAS, table_path

RATING_SCHEMA = SCHEMAS["ratings"]

# Force the large-scale code paths on small tables: broadcasts disabled, hot keys, many blocks.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: 0,
    HOT_KEY_ROWS.key: 60,
    BLOCK_ROWS.key: 200,
    ZONE_FOLDER_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def append_rows(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append rows to a table by writing a new Parquet file to its directory."""
    rows = list(rows)
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[sql_type])
        for i, (name, sql_type) in enumerate(fields)
    }
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns), table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(sql: str, data_dir: Path | str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir`` and any Arrow tables passed by keyword."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in tables:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        for name, rows in tables.items():
            connection.register(name, rows)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order (float tolerance 1e-9)."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    collected = [tuple(row) for row in rows.collect()]
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = Counter(
        row[-1] for row in rows.selectExpr("*", "spark_partition_id()").collect()
    )
    return max(sizes.values()) / sizes.total()


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text (the executed plan if the DataFrame has been collected)."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue().partition("\n+- == Initial Plan ==")[0]


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [col for col in table.columns if not pa.types.is_floating(col.type)]
    rounded_cols = [
        pc.round(col, 7) for col in table.columns if pa.types.is_floating(col.type)
    ]
    keys = pa.table(exact_cols + rounded_cols, names=table.column_names)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
