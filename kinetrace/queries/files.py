"""Queries that parse, validate and label recordings, exports and archived output files."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.plans.labelling import label_files_by_folder
from kinetrace.plans.preparation import audit_recordings
from kinetrace.queries.tables import table
from kinetrace.schema import FILE_KEY
from kinetrace.sources import headed, json_samples, recordings
from kinetrace.storage import scratch_path


def scan_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw recording files into typed samples, each with its recording name and row index."""
    return recordings.scan_recordings(table(spark, data_dir, "recording_lines"))


def scan_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports into one 17-column table, matching by header because column order varies between files."""
    return headed.parse_exports(table(spark, data_dir, "export_lines"))


def scan_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived feature CSV files into one table, aligning columns by name."""
    return headed.parse_features(table(spark, data_dir, "archive_lines"))


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived JSON Lines files into cleaned samples with all 31 columns, restoring omitted null fields."""
    return json_samples.parse_clean_samples(table(spark, data_dir, "archive_lines"))


def audit_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each recording file's lines by error type and quarantine the malformed ones."""
    return audit_recordings(
        table(spark, data_dir, "recording_lines"), scratch_path(spark, "quarantine")
    )


def label_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each export's folder name as a label, write one copy per file and return the labelled lines."""
    labelled_lines = label_files_by_folder(
        table(spark, data_dir, "export_lines"), scratch_path(spark, "labelled")
    )
    return labelled_lines.select(*FILE_KEY, "line_no", "line_text")
