"""Streaming jobs that ingest ratings and forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators.cleaning import (
    Rosters,
    accepted,
    drop_incomplete,
    filter_rejected,
)
from panelscore.operators.forms import explode_form_entries, drop_remarks
from panelscore.plans.latest import get_latest_records
from panelscore.plans.materialize import checkpoint
from panelscore.plans.parallel import run_in_parallel
from panelscore.sources.batch_log import BatchLog, deduplicate_batch
from panelscore.sources.keyed_table import KeyedTable
from panelscore.sources.schemas import PAIR_KEY, RATING_LOG
from panelscore.sources.sinks import Output
from panelscore.streaming.job import StreamJob


class LatestRatings(StreamJob):
    """Maintains the latest score and the submission count for each rater-subject pair."""

    name = "latest_ratings"

    def __init__(self, spark: SparkSession, output: Output) -> None:
        super().__init__(spark, output)
        rating_schema = "rater_id string, subject_id bigint, seq bigint, score bigint"
        self.received = BatchLog(spark, self.output.path("received"), rating_schema)
        self.current = KeyedTable(
            spark,
            self.output.path("current"),
            f"{rating_schema}, submissions bigint",
            PAIR_KEY,
            combine={
                "seq": F.max("seq"),
                "score": F.max_by("score", "seq"),
                "submissions": F.sum("submissions"),
            },
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_incomplete(stream).select(*PAIR_KEY, "seq", "score")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_ratings = self.received.append_new(batch_id, batch)
        self.current.upsert(
            batch_id,
            get_latest_records(new_ratings, PAIR_KEY, submissions=F.count("*")),
        )

    def result(self) -> DataFrame:
        return self.current.read()


class RatingValidation(StreamJob):
    """Routes incoming ratings to ``passed`` or ``quarantine``, and reports the quarantined rows."""

    name = "rating_validation"

    def __init__(self, spark: SparkSession, output: Output, rosters: Rosters) -> None:
        super().__init__(spark, output)
        self.rosters = rosters
        path = self.output.path
        self.passed = BatchLog(spark, path("passed"), f"{RATING_LOG}, cohort string")
        self.quarantine = BatchLog(
            spark, path("quarantine"), f"{RATING_LOG}, reason string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        stored_ratings = self.passed.read(batch_id).unionByName(
            self.quarantine.read(batch_id), allowMissingColumns=True
        )
        new_ratings = deduplicate_batch(batch, stored_ratings, "seq")
        validated = checkpoint(
            self.rosters.vet(new_ratings, skewed_like=batch, drawn_from=batch)
        )
        run_in_parallel(
            self.spark,
            lambda: self.passed.append(batch_id, accepted(validated)),
            lambda: self.quarantine.append(batch_id, filter_rejected(validated)),
        )

    def result(self) -> DataFrame:
        return self.quarantine.read().drop("submitted_at")


class FormIntake(StreamJob):
    """Explodes incoming forms and appends each entry with its typed values and a status."""

    name = "form_intake"

    def __init__(self, spark: SparkSession, output: Output) -> None:
        super().__init__(spark, output)
        entry_schema = (
            "form_id bigint, entry_no int, rater_id string, subject_id bigint, score bigint, "
            "status string"
        )
        self.entries = BatchLog(
            spark, self.output.path("entries"), entry_schema, "form_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_remarks(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_forms = deduplicate_batch(batch, self.entries.read(batch_id), "form_id")
        self.entries.append(batch_id, explode_form_entries(new_forms))

    def result(self) -> DataFrame:
        return self.entries.read()
