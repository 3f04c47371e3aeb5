import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from kinetrace.operators.cleaning import CleaningRules, clean_samples
from kinetrace.operators.frames import split_into_frames
from kinetrace.session import create_local_dataframe
from kinetrace.sources.versions import VersionedStore
from kinetrace.streaming.recordings import SampleTable, WindowTable, read_line_stream
from tests.support import (
    get_executed_plan,
    create_raw_samples_df,
    collect_sorted_tuples,
)

TWO_SECOND_WINDOW_RULES = CleaningRules(window_s=2)


def process_available_data(table, stream):
    table.follow(stream).trigger(availableNow=True).start().awaitTermination()


def fail_next_batch(monkeypatch, table, stream, after_commit):
    """Run the table's next micro-batch with a failure injected just before or just after its rows are committed."""
    original_write = VersionedStore.write

    def failing_write(store, save, version=None):
        if not store.folder.endswith("/rows"):
            return original_write(store, save, version)
        if after_commit:
            original_write(store, save, version)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedStore, "write", failing_write)
        process_available_data(table, stream)


@pytest.fixture
def late_uploads(spark):
    """Return late-arriving samples and a column expression for their batch ID.

    Batch 0 contains three segments of one recording, batch 1 contains another recording, and batch 2 fills the gap
    between the first two segments.
    """
    steps_by_file = {
        "walk.csv": [*range(0, 6), *range(8, 14), *range(30, 36)],
        "run.csv": range(6),
        "walk.txt": [7],
    }
    rows = [
        {"file_name": name, "time_s": step / 2, "ax": step}
        for name, steps in steps_by_file.items()
        for step in steps
    ]
    return (
        create_raw_samples_df(spark, rows),
        F.array_position(F.lit(list(steps_by_file)), F.col("file_name")) - 1,
    )


def test_in_order_batches_do_not_rescan_old_samples(spark, tmp_path):
    samples_df = create_raw_samples_df(
        spark, [{"time_s": step / 2} for step in range(60)]
    )
    table = WindowTable(spark, str(tmp_path), rules=TWO_SECOND_WINDOW_RULES)
    for batch_id in range(2):
        table.upsert(samples_df.filter(f"sample_id div 20 = {batch_id}"), batch_id)
    third_batch_df = table.rows_to_store(
        table.prepare(samples_df.filter("sample_id >= 40")), 2
    )
    assert {
        int(path.split("/inputs/")[1][:10])
        for path in third_batch_df.inputFiles()
        if "/inputs/" in path
    } == {1, 2}
    assert collect_sorted_tuples(third_batch_df, "window_index") == [
        (index,) for index in range(9, 14)
    ]


def test_upsert_writes_only_changed_windows(spark, tmp_path):
    samples_df = create_raw_samples_df(
        spark, [{"time_s": step / 2} for step in range(200)]
    )
    table = WindowTable(spark, str(tmp_path), rules=TWO_SECOND_WINDOW_RULES)
    for batch_id in range(10):
        table.upsert(samples_df.filter(f"sample_id div 20 = {batch_id}"), batch_id)
    store = VersionedStore(spark, f"{tmp_path}/rows")
    assert store.read([1]).count() == store.read([9]).count() == 5
    assert collect_sorted_tuples(table.read(), "window_index") == [
        (index,) for index in range(49)
    ]
    assert {
        int(path.split("/rows/")[1][:10])
        for path in table.read().inputFiles()
        if "/rows/" in path
    } == {7, 8, 9}
    assert "EqualTo(_bucket," in get_executed_plan(
        table.rows_of(create_local_dataframe(spark, [("walk",)], "recording string"))
    )


def test_upsert_rejects_out_of_order_batch_id(spark, tmp_path, late_uploads):
    table = WindowTable(spark, str(tmp_path))
    table.upsert(late_uploads[0], 5)
    with pytest.raises(ValueError, match="comes after"):
        table.upsert(late_uploads[0], 4)


@pytest.mark.parametrize("after_commit", [False, True])
def test_files_are_ingested_exactly_once_after_failure_and_restart(
    spark, tmp_path, monkeypatch, after_commit
):
    input_dir = tmp_path / "inbox"
    table = SampleTable(spark, str(tmp_path / "table"))
    input_dir.mkdir()
    stream = read_line_stream(spark, str(input_dir))
    (input_dir / "walk 1.csv").write_text("time,gFx\n\n0.5,1\n0.5,1\n")
    process_available_data(table, stream)
    (input_dir / "run.csv").write_text("7\n")
    fail_next_batch(monkeypatch, table, stream, after_commit)
    process_available_data(table, stream)
    expected = [
        ("run.csv", 1, 7),
        ("walk%201.csv", 1, None),
        ("walk%201.csv", 2, 0.5),
        ("walk%201.csv", 3, 0.5),
    ]
    assert (
        collect_sorted_tuples(table.read(), "file_name", "row_index", "time_s")
        == expected
    )


@pytest.mark.parametrize("batches", [1, 2])
def test_same_file_name_in_different_subfolders_is_ingested_separately(
    spark, tmp_path, batches
):
    input_dir = tmp_path / "in box"
    table = SampleTable(spark, str(tmp_path / "table"))
    for folder in ("a", "b/c"):
        (input_dir / folder).mkdir(parents=True)
        (input_dir / folder / "walk.csv").write_text("1\n2\n")
        if batches == 2 or folder != "a":
            process_available_data(table, read_line_stream(spark, str(input_dir)))
    assert collect_sorted_tuples(table.read(), "folder", "row_index") == [
        ("a", 1),
        ("a", 2),
        ("b/c", 1),
        ("b/c", 2),
    ]
