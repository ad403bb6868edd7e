"""Helpers for writing test tables and comparing results."""

import math
import os
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billsieve.sources.schemas import SCHEMAS


def get_dataset_dir(name):
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_rows(folder, name, rows, part=0):
    """Write dicts as one Parquet part file of an input table; missing columns are null."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"part-{part}.parquet"
    )


def written(folder, name):
    """Return the directory of an output's latest committed version, or None if there is none."""
    return max(
        (marker.parent for marker in Path(folder, name).glob("v*/_SUCCESS")),
        default=None,
    )


def read_rows(folder, name):
    """Read a table as a list of dicts."""
    return pq.read_table(
        written(folder, name) or Path(folder) / f"{name}.parquet"
    ).to_pylist()


def collect_rows(result):
    """Collect a DataFrame as a list of dicts, or convert any other iterable to a list."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def run_sql(sql, folder):
    """Run a DuckDB query over the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", sql):
                connection.register(table_path.stem, pq.read_table(table_path))
        return pa.table(connection.sql(sql))


def _row_sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(result, expected):
    """Assert that rows, columns and types match, ignoring row order and floating-point rounding error."""
    actual = collect_rows(result)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)
    if actual:
        assert set(actual[0]) == set(expected[0])
        expected = [{name: row[name] for name in actual[0]} for row in expected]
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {row}"


def assert_matches_sql(result, sql, folder):
    expected = run_sql(sql, folder)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


def group_rows(rows, *keys):
    """Group rows by the value of one key, or by a tuple of values for multiple keys."""
    groups = {}
    for row in rows:
        values = tuple(row[key] for key in keys)
        groups.setdefault(values if len(keys) > 1 else values[0], []).append(row)
    return groups


def sum_task_metric(events, group, metric):
    """Sum a task metric over the tasks that ``events`` has not reported yet."""
    return sum(
        event["Task Metrics"][group][metric] for event in events('"Task Metrics"')
    )


def sum_shuffle_bytes(events):
    return sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Bytes Written")


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
