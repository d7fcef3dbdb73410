"""Input fingerprinting, to verify that a resumed job receives the same input it started with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.errors import InputError
from panelscore.sources import filesystem


def check_input_fingerprint(df: DataFrame, job_dir: str) -> None:
    """Record a fingerprint of ``df`` in the job's directory, or compare it with the stored one.

    Raises:
        InputError: if the directory was created from different input. Row order is ignored.
    """
    spark = df.sparkSession
    fingerprint_dir = f"{job_dir}/_input"
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38)"))
    ).first()
    fingerprint = f"rows-{row_count}-hash-{hash_sum}"
    stored_fingerprints = filesystem.list_dir(spark, fingerprint_dir)
    if not stored_fingerprints:
        filesystem.create_file(spark, f"{fingerprint_dir}/{fingerprint}")
    elif stored_fingerprints != [fingerprint]:
        raise InputError(
            f"{job_dir} was made from other input; choose a new output folder"
        )
