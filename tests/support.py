"""Test helpers for building small input DataFrames and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from kinetrace.schema import CHANNELS, READINGS
from kinetrace.session import create_local_dataframe


@contextmanager
def session_settings(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def run_queries_concurrently(spark, data_dir, queries):
    """Return a mapping from each query to a completed future holding its Arrow table.

    Queries run concurrently because a single small query would leave most cores idle.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def read_pandas_table(data_dir, name) -> pd.DataFrame:
    """Read a Parquet table into pandas, representing missing and infinite numbers as NaN."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet").apply(
        lambda column: (
            column.where(np.isfinite(column)) if column.dtype == float else column
        )
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order.

    Null and NaN are distinct, and floats are compared within a tolerance.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-11,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def collect_sorted_tuples(df: DataFrame, *columns):
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def create_df(spark, rows, column_types, defaults):
    """Create a DataFrame from dicts.

    The first column is the ID and defaults to the row index. Other missing values come from ``defaults`` or are null.
    """
    id_column = next(iter(column_types))
    filled_rows = [
        {id_column: index, **defaults, **row} for index, row in enumerate(rows)
    ]
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return create_local_dataframe(
        spark, [[row.get(name) for name in column_types] for row in filled_rows], ddl
    )


def create_raw_samples_df(spark, rows):
    column_types = {
        "sample_id": "bigint",
        "folder": "string",
        "file_name": "string",
    } | dict.fromkeys(READINGS, "double")
    return create_df(
        spark,
        rows,
        column_types,
        {"folder": "train", "file_name": "walk.csv", "speed": 1.0},
    )


def cleaned_samples(spark, rows):
    column_types = {
        "sample_id": "bigint",
        "filename": "string",
        "activity": "string",
    } | dict.fromkeys(CHANNELS, "double")
    return create_df(
        spark,
        rows,
        column_types,
        {"filename": "walk_0", "activity": "walk"} | dict.fromkeys(CHANNELS, 1.0),
    )


def create_text_lines_df(spark, lines_by_file, folder="walking"):
    column_types = {
        "line_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "line_text": "string",
    }
    rows = [
        {"file_name": name, "line_text": line}
        for name, lines in lines_by_file.items()
        for line in lines
    ]
    return create_df(spark, rows, column_types, {"folder": folder})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
