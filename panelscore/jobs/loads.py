"""Incremental load jobs that maintain a table of current ratings."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.functions.clock import utc_day
from panelscore.functions.numbers import total
from panelscore.operators.cleaning import drop_incomplete
from panelscore.plans.latest import get_latest_records
from panelscore.plans.materialize import checkpoint, store
from panelscore.sources import filesystem
from panelscore.sources.keyed_table import KeyedTable
from panelscore.sources.schemas import PAIR_KEY, RATING_LOG
from panelscore.sources.sinks import Output

_MERGE_OUTCOMES = ("inserted", "updated", "stale")
_LOAD_LOG_SCHEMA = (
    "load_day date, inserted bigint, updated bigint, stale bigint, table_rows bigint, "
    "score_sum bigint, table_version bigint, last_seq bigint"
)


def get_merged_ratings_table(spark: SparkSession, output: Output) -> KeyedTable:
    """Return the target table for ``upsert_latest_ratings``."""
    schema = "rater_id string, subject_id bigint, score bigint, submitted_at timestamp"
    return KeyedTable(spark, output.path("merged_ratings"), schema, PAIR_KEY)


def upsert_latest_ratings(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert ratings, skipping any submitted earlier than the existing record.

    Return the merged table with the merge ``outcome`` for each rater-subject pair.
    """
    existing_df = table.read().select(
        *PAIR_KEY, F.col("submitted_at").alias("stored_at")
    )
    outcome = (
        F.when(F.col("stored_at").isNull(), "inserted")
        .when(F.col("submitted_at") >= F.col("stored_at"), "updated")
        .otherwise("stale")
    )
    joined_df = incoming_df.join(existing_df.hint("merge"), list(PAIR_KEY), "left")
    staged_df = checkpoint(joined_df.withColumn("outcome", outcome))
    table.upsert(table.next_version(), staged_df.filter(F.col("outcome") != "stale"))
    outcomes_df = staged_df.select(*PAIR_KEY, "outcome")
    return (
        table.read()
        .join(outcomes_df, list(PAIR_KEY), "left")
        .fillna({"outcome": "untouched"})
    )


class DailyLoad:
    """Incrementally loads a ratings log into ``current_ratings``, one UTC day at a time.

    A day is committed once ``load_log`` records it with the resulting table version. If a run is
    interrupted partway through a day, the next run reprocesses it against the same base version.

    The log also stores a ``seq`` high-water mark for each day. Late-arriving rows for a committed
    day are loaded by the next run under a separate log entry.
    """

    def __init__(self, spark: SparkSession, output: Output) -> None:
        self.spark = spark
        self.table = KeyedTable(
            spark, output.path("current_ratings"), RATING_LOG, PAIR_KEY
        )
        self.log_folder = output.path("load_log")

    def log(self) -> DataFrame:
        """Return each committed day's total outcome counts and table stats from its latest load."""
        outcome_sums = {outcome: F.sum(outcome) for outcome in _MERGE_OUTCOMES}
        return get_latest_records(
            self._entries(), ["load_day"], "table_version", **outcome_sums
        )

    def _entries(self) -> DataFrame:
        exists = filesystem.exists(self.spark, self.log_folder)
        paths = [filesystem.escape_glob(self.log_folder)] if exists else []
        return self.spark.read.schema(_LOAD_LOG_SCHEMA).json(paths)

    def run(self, raw_ratings_df: DataFrame, through: date = date.max) -> DataFrame:
        """Load new rows dated on or before ``through``, oldest day first, and return the load log.

        All pending days are classified in one pass, so a backfill reads the target table only once.
        """
        committed_entries = [entry.asDict() for entry in self.log().collect()]
        initial_entry = {"table_rows": 0, "score_sum": 0, "table_version": -1}
        last_entry = max(
            committed_entries,
            key=lambda entry: entry["table_version"],
            default=initial_entry,
        )

        load_day = F.col("load_day")
        watermarks_json = json.dumps(
            {str(entry["load_day"]): entry["last_seq"] for entry in committed_entries}
        )
        watermark = F.from_json(F.lit(watermarks_json), "map<string, bigint>")[
            load_day.cast("string")
        ]
        pending_df = (
            drop_incomplete(raw_ratings_df)
            .select(*self.table.schema.names, utc_day("submitted_at").alias("load_day"))
            .filter(load_day <= str(through))
            .filter(watermark.isNull() | (F.col("seq") > watermark))
        )
        staged_df = store(
            self._vet(pending_df, last_entry["table_version"]),
            partition_by=["load_day"],
        )
        counts = (
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in _MERGE_OUTCOMES
        )
        daily_stats_df = staged_df.groupBy("load_day").agg(
            *counts, total("gain").alias("gain"), F.max("seq").alias("last_seq")
        )
        for stats in sorted(daily_stats_df.collect()):
            version = self.table.next_version()
            changes_df = staged_df.filter(
                (load_day == str(stats.load_day)) & (F.col("outcome") != "stale")
            )
            self.table.upsert(version, changes_df)
            last_entry = {
                name: stats[name] for name in ("load_day", "last_seq", *_MERGE_OUTCOMES)
            } | {
                "table_rows": last_entry["table_rows"] + stats.inserted,
                "score_sum": last_entry["score_sum"] + stats.gain,
                "table_version": version,
            }
            path = f"{self.log_folder}/{stats.load_day}-{version}.json"
            filesystem.create_file(
                self.spark, path, json.dumps(last_entry, default=str)
            )
        return self.log().drop("table_version", "last_seq")

    def _vet(self, pending_df: DataFrame, table_version: int) -> DataFrame:
        """Return the latest row per pair and day with its ``outcome`` and score delta, ``gain``."""
        existing_df = self.table.read(
            before=table_version + 1, matching=pending_df.select(*PAIR_KEY)
        )
        # The existing row has a null load_day and sorts first. A pair has at most one row per day.
        pair_window = Window.partitionBy(*PAIR_KEY).orderBy("load_day")
        prev_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
        prev_seq = F.max("seq").over(prev_window)
        prev_score = F.max_by("score", "seq").over(prev_window)
        outcome = (
            F.when(prev_seq.isNull(), "inserted")
            .when(F.col("seq") > prev_seq, "updated")
            .otherwise("stale")
        )
        score_delta = F.when(
            outcome != "stale", F.col("score") - F.zeroifnull(prev_score)
        )
        return (
            get_latest_records(pending_df, [*PAIR_KEY, "load_day"])
            .unionByName(existing_df, allowMissingColumns=True)
            .withColumns({"outcome": outcome, "gain": score_delta})
            .filter(F.col("load_day").isNotNull())
        )
