"""File-based streaming sources for log tables."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelscore.plans.materialize import CODEC
from panelscore.sources import filesystem
from panelscore.sources.pinning import check_input_fingerprint


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files a week older than the newest, but late data must be processed.
    return reader.option("maxFileAge", "36500d").parquet(filesystem.escape_glob(path))


def replay_table(
    df: DataFrame, staging_dir: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored log in roughly ``num_batches`` micro-batches, to backfill or test a job.

    The log is split into files under ``staging_dir``. Later calls reuse the same files, so an
    interrupted job can resume.

    Raises:
        InputError: if ``staging_dir`` was created from a different log.
    """
    spark = df.sparkSession
    check_input_fingerprint(df, staging_dir)
    completed_attempts = filesystem.list_dir(spark, f"{staging_dir}/_finished")
    attempt_id = completed_attempts[0] if completed_attempts else uuid.uuid4().hex
    attempt_dir = f"{staging_dir}/{attempt_id}"
    if not completed_attempts:
        target_file_count = num_batches * spark.sparkContext.defaultParallelism
        rows_per_file = math.ceil(df.count() / target_file_count)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            attempt_dir, compression=CODEC
        )
        filesystem.create_file(spark, f"{staging_dir}/_finished/{attempt_id}")
    files_per_batch = math.ceil(
        len(filesystem.list_dir(spark, attempt_dir)) / num_batches
    )
    return read_parquet_stream(spark, attempt_dir, schema, files_per_batch)
