"""Plans that run data quality checks on the inputs."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.jobs.attribution import keep_requests
from rangeloom.jobs.records import check_keys
from rangeloom.operators import quality
from rangeloom.plans.inputs import read_log, read_text_records
from rangeloom.sources.datasets import NUMBERED_FILES
from rangeloom.sources.tables import read_table, table_dataset
from rangeloom.workspace import new_scratch_path


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each file and the full load clean, degraded or failed (threshold: 90% integer keys)."""
    records = table_dataset(data_dir, "text_records")
    return check_keys(spark, [records], new_scratch_path(spark, "grades")).rows.drop(
        "file_path"
    )


def file_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log file's parse status: complete success, partial success or total failure."""
    log = table_dataset(data_dir, "access_log")
    return keep_requests(spark, [log], new_scratch_path(spark, "requests")).rows.drop(
        "file_path"
    )


def audit_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file as strictly typed integer pairs and report its first malformed line."""
    return quality.audit_pairs(read_text_records(spark, data_dir, "number_pairs"))


def audit_match_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, false matches and out-of-order lines in each archived result file."""
    archive_df = read_table(spark, data_dir, "match_archive")
    return quality.audit_matches(
        archive_df.where(archive_df.file_name.rlike(NUMBERED_FILES))
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected log lines, ranges and keys by reason, with per-stage and overall totals."""
    return quality.summarize_errors(
        {
            "log": quality.log_rejections(read_log(spark, data_dir)),
            "ranges": quality.range_rejections(
                read_table(spark, data_dir, "range_lines")
            ),
            "keys": quality.key_rejections(read_text_records(spark, data_dir)),
        }
    )
