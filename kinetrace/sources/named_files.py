"""Read and write files by exact name, which Spark's writers don't preserve and its readers don't always accept."""

import logging
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.functions.names import (
    hashed_name,
    is_invalid_filename,
    decode_filename,
    sanitize_filename,
)
from kinetrace.operators.groups import join_lookup
from kinetrace.session import create_local_dataframe, parallelism
from kinetrace.sources.lines import (
    relative_folder,
    escape_line_breaks,
    read_lines,
    with_line_numbers,
)
from kinetrace.storage import checkpointed, hadoop_path, make_folder, scratch_path

log = logging.getLogger(__name__)

MAX_LOGGED_NAMES = 20

# Spark's readers skip names that start with an underscore or a dot, and can't open paths containing a colon.
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|:"


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an existing folder's qualified Hadoop path to a PyArrow file system and path usable in tasks."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        if not os.path.exists(path):
            raise FileNotFoundError(
                f"this machine doesn't see {path}; use a folder that all executors share"
            )
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def read_files(
    spark: SparkSession, folder: str, suffix: str, subfolders: bool = False
) -> DataFrame:
    """Read the lines (``path, line_no, line_text``) of all files ending in ``suffix``, including hidden files.

    ``path`` is the decoded file path relative to ``folder``. Executors first copy any files that Spark can't
    read directly to a staging folder under numeric names.
    """

    def select_visible_lines(lines: DataFrame) -> DataFrame:
        path = decode_filename(
            F.concat_ws(
                "/", F.nullif(relative_folder(spark, folder), F.lit("")), "file_name"
            )
        )
        return lines.select(path.alias("path"), "line_id", "line_text").where(
            ~F.col("path").rlike(_HIDDEN_PATH_PATTERN)
        )

    lines = read_lines(
        spark, folder, suffix=suffix, subfolders=subfolders, parse=select_visible_lines
    )
    source_dir = hadoop_path(spark, folder)[1].toString()
    file_system, root = _open_folder(source_dir)
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=subfolders))
    paths = [
        posixpath.relpath(entry.path, root)
        for entry in entries
        if entry.is_file and entry.path.endswith(suffix)
    ]
    if hidden_paths := [
        path for path in paths if re.search(_HIDDEN_PATH_PATTERN, path)
    ]:
        lines = lines.unionByName(_read_staged_copies(spark, source_dir, hidden_paths))
    return with_line_numbers(lines, ["path"]).drop("line_id")


def _read_staged_copies(
    spark: SparkSession, source_dir: str, paths: list[str]
) -> DataFrame:
    staging_dir = make_folder(spark, scratch_path(spark, "renamed"))
    indexed_paths = [(str(index), path) for index, path in enumerate(paths)]
    manifest = create_local_dataframe(
        spark, indexed_paths, "file_name string, path string"
    )

    def copy_to_staging(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (staging_fs, staging_root) = _open_folder(
            source_dir
        ), _open_folder(staging_dir)
        for batch in batches:
            for name, path in zip(*batch.to_pydict().values(), strict=True):
                temp_path = f"{staging_root}/.draft-{uuid.uuid4().hex}"
                fs.copy_files(f"{source_root}/{path}", temp_path, source_fs, staging_fs)
                staging_fs.move(temp_path, f"{staging_root}/{name}")
            yield batch

    staged_files = checkpointed(
        manifest.repartition(parallelism(spark)).mapInArrow(
            copy_to_staging, manifest.schema
        )
    )
    lines = join_lookup(
        read_lines(spark, staging_dir), staged_files, ["file_name"], "line_id", "inner"
    )
    return lines.drop("folder", "file_name")


def with_paths(lines: DataFrame, *path_columns: str) -> DataFrame:
    """Concatenate ``path_columns`` into a ``path`` column, replacing invalid file names with hashed names.

    ``lines`` should already be materialized and must have a ``line_no`` column.
    """
    parts = [
        F.when(is_invalid_filename(name), hashed_name(name)).otherwise(F.col(name))
        for name in path_columns
    ]
    lines_with_path = lines.withColumn("path", F.concat_ws("/", *parts))
    renamed_files = lines_with_path.where("line_no = 1").where(
        F.col("path") != F.concat_ws("/", *path_columns)
    )
    for *folders, file_name, path in renamed_files.select(*path_columns, "path").take(
        MAX_LOGGED_NAMES
    ):
        log.warning(
            "no file can be called %.300r in %.300r; its copy is %s",
            file_name,
            "/".join(folders),
            path,
        )
    return lines_with_path


def write_files(lines: DataFrame, folder: str) -> int:
    """Write lines (``path, line_no, line_text``) to the files named by ``path``, and return the file count.

    Spark's writers generate their own file names. Instead, tasks stage chunks of consecutive lines in
    parallel, and each file is then assembled by copying bytes, so a large file's rows are never shuffled
    to a single task. Each file is written atomically and overwrites any file of the same name. Other
    files in ``folder`` are unchanged. Both steps are safe to retry if an executor is lost.
    """
    spark = lines.sparkSession
    staging_dir = make_folder(spark, scratch_path(spark, "runs"))
    target_dir = make_folder(spark, folder)

    def write_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        staging_fs, staging_root = _open_folder(staging_dir)
        pack_name = uuid.uuid4().hex
        with staging_fs.open_output_stream(f"{staging_root}/{pack_name}") as out:
            for batch in batches:
                chunks = []
                is_chunk_start = (batch["path"] != batch["path"].shift()) | (
                    batch["line_no"].diff() != 1
                )
                for _, chunk in batch.groupby(is_chunk_start.cumsum()):
                    offset = out.tell()
                    size = out.write(("\n".join(chunk["line_text"]) + "\n").encode())
                    chunks.append(
                        (
                            chunk["path"].iat[0],
                            chunk["line_no"].iat[0],
                            pack_name,
                            offset,
                            size,
                        )
                    )
                yield pd.DataFrame(chunks)

    def concatenate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (staging_fs, staging_root), (target_fs, target_root) = _open_folder(
            staging_dir
        ), _open_folder(target_dir)
        for path, chunks in groupby(
            (chunk for batch in batches for chunk in batch.to_pylist()),
            itemgetter("path"),
        ):
            if not {"", ".", ".."}.isdisjoint(path.split("/")):
                raise ValueError(f"{path!r} names no file inside the output folder")
            parent = posixpath.dirname(f"{target_root}/{path}")
            temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
            target_fs.create_dir(parent)
            with target_fs.open_output_stream(temp_path) as out:
                for chunk in chunks:
                    with staging_fs.open_input_file(
                        f"{staging_root}/{chunk['pack']}"
                    ) as pack_file:
                        out.write(pack_file.read_at(chunk["size"], chunk["offset"]))
            target_fs.move(temp_path, f"{target_root}/{path}")
            yield pa.record_batch({"path": [path]})

    return (
        lines.select("path", "line_no", "line_text")
        .sortWithinPartitions("path", "line_no")
        .mapInPandas(
            write_chunks,
            "path string, line_no bigint, pack string, offset bigint, size bigint",
        )
        .repartition(parallelism(spark), "path")
        .sortWithinPartitions("path", "line_no")
        .mapInArrow(concatenate_chunks, "path string")
        .count()
    )


def restore_files(
    archive: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write archived lines back to files, applying ``sanitize_filename`` to each ``file_name``."""
    sanitized_name = sanitize_filename("file_name")
    path = (
        sanitized_name
        if subfolder is None
        else F.concat_ws("/", subfolder, sanitized_name)
    )
    numbered_lines = with_line_numbers(archive, ["file_name"])
    write_files(
        escape_line_breaks(numbered_lines, "line_text").withColumn("path", path), folder
    )


def with_archived_names(df: DataFrame, archive: DataFrame, id_column: str) -> DataFrame:
    """Map the ``file_name`` of rows read from restored files back to its original value in the archive."""
    name_lookup = (
        archive.select("file_name")
        .distinct()
        .withColumn("on_disk", sanitize_filename("file_name"))
    )
    keyed_df = df.withColumn("on_disk", decode_filename("file_name")).drop("file_name")
    return join_lookup(
        keyed_df, checkpointed(name_lookup), ["on_disk"], id_column, "inner"
    ).select(df.columns)
