"""Check that every query with a SQL definition matches it, on both regular and dirty, skewed data."""

import importlib
import inspect
import pkgutil
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import kinetrace.queries
from kinetrace.operators import groups
from tests.support import (
    assert_same_rows,
    run_queries_concurrently,
    run_sql,
    session_settings,
)


def discover_queries():
    module_names = {
        module.name for module in pkgutil.iter_modules(kinetrace.queries.__path__)
    }
    for module_name in sorted(
        module_name
        for module_name in module_names
        if f"{module_name}_sql" in module_names
    ):
        query_module, sql_module = (
            importlib.import_module(f"kinetrace.queries.{name}")
            for name in (module_name, f"{module_name}_sql")
        )
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


# Per table: the column to skew (a third of the rows get the same value) and the non-nullable columns.
HOT_KEYS = {
    "sensor_samples": ("file_name", {"folder", "received_at"}),
    "recording_lines": ("file_name", {"line_text"}),
    "export_lines": ("file_name", {"folder", "line_text"}),
    "archive_lines": ("file_name", {"folder", "line_text"}),
    "labelled_samples": ("file_name", {"folder"}),
    "feature_rows": ("filename", {"folder", "source_file"}),
    "cleaned_samples": ("filename", {"time_s", "sampling_interval", "speed"}),
    "frame_outputs": ("run_id", {"epoch_no", "split", "batch_no", "frame_id"}),
}


def corrupt_text(text, variant):
    """Return a synthetically corrupted variant of a name or text line."""
    prefixes = [
        "",
        " ",
        "_",
        ".",
        "../",
        "\ufeff",
        "a:b",
        "é😀%2",
        "x" * 3000,
        "\0",
        "\n",
        '"',
        "[*]{?}=#\\",
    ]
    suffixes = [" ", "\n", "\r", "\t", "\u00a0", "\u2028", ".gz", "'", ",", "_7"]
    return [
        "",
        text.upper(),
        *(prefix + text for prefix in prefixes),
        *(text + suffix for suffix in suffixes),
    ][variant % 25]


def inject_dirty_data(table, skew_column, non_nullable, rng):
    """Inject a hot key, malformed strings, nulls, NaNs and infinities, then shuffle. Duplicate rows stay identical."""
    unique_ids, id_indices = np.unique(table.column(0).to_numpy(), return_inverse=True)
    columns = table.to_pydict()
    for field in list(table.schema)[1:]:
        replacements = [] if field.name in non_nullable else [None]
        if field.name == skew_column:
            replacements = [columns[skew_column][0]] * 100
        elif pa.types.is_floating(field.type):
            replacements += [np.nan, np.inf, -np.inf, -0.0]
        elif pa.types.is_list(field.type):
            replacements += [
                [],
                [1.0, None, 2.0],
                [np.inf, 0.0, 0.0, 0.0],
                [5.0, 5.0, 5.0],
                [0.0] * 5,
            ]
        for row, draw in enumerate(rng.integers(300, size=len(unique_ids))[id_indices]):
            if draw < len(replacements):
                columns[field.name][row] = replacements[draw]
            elif draw >= 290 and isinstance(columns[field.name][row], str):
                columns[field.name][row] = corrupt_text(
                    columns[field.name][row], id_indices[row]
                )
    return pa.table(columns, table.schema).take(rng.permutation(len(table)))


@pytest.fixture(scope="module")
def hostile_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("hostile")
    rng = np.random.default_rng(5)
    for name, (skew_column, non_nullable) in HOT_KEYS.items():
        dirty_table = inject_dirty_data(
            pq.read_table(f"{data_dir}/{name}.parquet"), skew_column, non_nullable, rng
        )
        pq.write_table(
            dirty_table,
            output_dir / f"{name}.parquet",
            row_group_size=len(dirty_table) // 4,
        )
    shutil.copyfile(
        f"{data_dir}/model_weights.parquet", output_dir / "model_weights.parquet"
    )
    return str(output_dir)


def get_selected_queries(request):
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return [test.callspec.params["query"] for test in tests]


@pytest.fixture(scope="module")
def ordinary_results(request, spark, data_dir):
    return run_queries_concurrently(spark, data_dir, get_selected_queries(request))


@pytest.fixture(scope="module")
def hostile_results(request, spark, hostile_dir):
    large_table_conf = {
        "spark.kinetrace.blockRows": 97,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.files.maxPartitionBytes": 100_000,
    }
    with session_settings(
        spark, large_table_conf
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(groups, "MAX_BROADCAST_KEYS", 0)
        return run_queries_concurrently(
            spark, hostile_dir, get_selected_queries(request)
        )


@pytest.mark.parametrize(("query", "sql"), list(discover_queries()))
def test_query_matches_sql(ordinary_results, data_dir, query, sql):
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(ordinary_results[query].result(), expected)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries()))
def test_query_matches_sql_on_dirty_skewed_data_with_large_table_config(
    hostile_results, hostile_dir, query, sql
):
    assert_same_rows(hostile_results[query].result(), run_sql(hostile_dir, sql))
