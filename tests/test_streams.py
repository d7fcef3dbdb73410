"""Tests for streaming jobs under restarts, late-arriving rows and duplicate deliveries."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from panelscore.queries.loading import load_prior_weighting, load_rosters
from panelscore.queries.streams import stream_hourly_score_mix
from panelscore.sources import batch_log, schemas
from panelscore.sources.inputs import read_table, table_path
from panelscore.sources.sinks import Output
from panelscore.streaming.activity import (
    HourlyScoreStats,
    RaterSessions,
    RatingsAfterDiscussion,
)
from panelscore.streaming.feeds import read_parquet_stream
from panelscore.streaming.intake import FormIntake, LatestRatings, RatingValidation
from panelscore.streaming.scoring import LiveLeaderboard, RaterDeviation
from tests.compare import assert_rows, assert_same_table, stated, to_sorted_tuples
from tests.failures import stopping_at
from tests.seasons import at, write_season

# Query name -> (job class, static inputs, streaming source logs).
JOBS = {
    "stream_leaderboard": (LiveLeaderboard, ["rosters"], ["ratings"]),
    "stream_rater_deviation": (RaterDeviation, ["rosters", "norm"], ["ratings"]),
    "stream_latest_ratings": (LatestRatings, [], ["ratings"]),
    "stream_rating_validation": (RatingValidation, ["rosters"], ["ratings"]),
    "stream_form_intake": (FormIntake, [], ["rating_forms"]),
    "stream_hourly_score_mix": (HourlyScoreStats, ["subjects"], ["ratings"]),
    "stream_rater_sittings": (RaterSessions, [], ["ratings"]),
    "stream_ratings_after_discussion": (
        RatingsAfterDiscussion,
        [],
        ["ratings", "discussions"],
    ),
}


def write_stream_file(table, source_dir):
    """Atomically add a file to a stream's source directory by renaming a hidden temporary file."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(table, source_dir / ".draft")
    (source_dir / ".draft").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def read_log_stream(spark, source_dir, log):
    return read_parquet_stream(
        spark, str(source_dir), schemas.LOG_SCHEMAS[log], files_per_batch=1
    )


def run_with_restart(spark, data_dir, work_dir, create_job, logs):
    """Fail a job after it writes a batch but before Spark commits it, then restart the job.

    Half of each log arrives before the failure. An empty file, the remaining rows and some
    duplicates arrive after it. Return the result at the failure and the final result.
    """
    tables = {log: pq.read_table(table_path(data_dir, log)) for log in logs}
    for log, table in tables.items():
        write_stream_file(table[: len(table) // 4], work_dir / log)
        write_stream_file(table[len(table) // 4 : len(table) // 2], work_dir / log)
    streams = [read_log_stream(spark, work_dir / log, log) for log in logs]
    job = create_job()
    with stopping_at(job, "apply", lambda _, batch_id: batch_id == 1, afterwards=True):
        job.catch_up(*streams)
    result_at_failure = job.result().toArrow()
    for log, table in tables.items():
        write_stream_file(table[:0], work_dir / log)
        write_stream_file(table[len(table) // 3 :], work_dir / log)
    return result_at_failure, create_job().catch_up(*streams)


@pytest.fixture(scope="module")
def stopped_runs(spark, odd, tmp_path_factory):
    static_inputs = {
        "rosters": load_rosters(spark, odd.folder),
        "norm": load_prior_weighting(spark, odd.folder).norm,
        "subjects": read_table(spark, odd.folder, "subjects"),
    }

    def run_job(work_dir, job_class, inputs, logs):
        def create_job():
            return job_class(
                spark, Output(str(work_dir / "out")), *map(static_inputs.get, inputs)
            )

        return run_with_restart(spark, odd.folder, work_dir, create_job, logs)

    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            name: pool.submit(run_job, tmp_path_factory.mktemp(name), *JOBS[name])
            for name in JOBS
        }


@pytest.fixture(scope="module")
def first_half(odd, tmp_path_factory):
    data_dir = str(
        shutil.copytree(odd.folder, tmp_path_factory.mktemp("half") / "season")
    )
    for log in schemas.LOG_SCHEMAS:
        table = pq.read_table(table_path(odd.folder, log))
        pq.write_table(table[: len(table) // 2], table_path(data_dir, log))
    return data_dir


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(stopped_runs, odd, first_half, name):
    result_at_failure, final_result = stopped_runs[name].result()
    assert_same_table(result_at_failure, stated(name, first_half))
    assert_same_table(final_result, odd.stated(name))


def test_rerunning_completed_replay_is_idempotent(odd):
    name = "stream_hourly_score_mix"
    files_before = set(odd.output(name).rglob("*.parquet"))
    rerun_result = stream_hourly_score_mix(odd.spark, odd.folder, str(odd.output(name)))
    assert_same_table(rerun_result, odd.result(name))
    assert set(odd.output(name).rglob("*.parquet")) == files_before


@pytest.mark.parametrize("name", JOBS)
def test_replay_runs_multiple_micro_batches(odd, name):
    commits_dir = odd.output(name) / JOBS[name][0].name / "_progress" / "commits"
    assert len(list(commits_dir.glob("[0-9]*"))) >= 3


def test_each_rating_either_passes_or_is_quarantined(season):
    output = season.output("stream_rating_validation") / RatingValidation.name
    output_seqs = [
        to_sorted_tuples(pq.read_table(output / name), "seq")
        for name in ("passed", "quarantine")
    ]
    input_seqs = set(
        to_sorted_tuples(pq.read_table(table_path(season.folder, "ratings")), "seq")
    )
    assert sorted(output_seqs[0] + output_seqs[1]) == sorted(input_seqs)


def test_late_rating_merges_two_sessions_in_running_query(spark, tmp_path):
    def send_ratings(*minutes):
        rows = [
            (minute, "a", 1, 1 + minute // 30, at(minutes=minute)) for minute in minutes
        ]
        data_dir = write_season(tmp_path / "season", ratings=rows)
        write_stream_file(
            pq.read_table(table_path(data_dir, "ratings")), tmp_path / "log"
        )

    send_ratings(0, 60, 91)
    job = RaterSessions(spark, Output(str(tmp_path)))
    query = job.start(
        read_log_stream(spark, tmp_path / "log", "ratings"), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.result().count() == 3
        send_ratings(30)
        query.processAllAvailable()
    finally:
        query.stop()
    merged_session = ("a", at(minutes=0), at(minutes=60), 3, 2.0, 2)
    assert_rows(
        job.result(), [merged_session, ("a", at(minutes=91), at(minutes=91), 1, 4.0, 0)]
    )


def test_old_duplicate_in_each_batch_avoids_full_history_join(
    spark, tmp_path, monkeypatch
):
    history_counts = []
    original_lookup = batch_log.lookup

    def spy_lookup(history, *args):
        history_counts.append(history.count())
        return original_lookup(history, *args)

    monkeypatch.setattr(batch_log, "lookup", spy_lookup)
    log = batch_log.BatchLog(spark, str(tmp_path / "log[1]"), "seq bigint", fold=4)
    for batch_id in range(20):
        batch_df = spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=1)
        log.append_new(
            batch_id, batch_df.union(spark.range(1, numPartitions=1)).toDF("seq")
        )
    assert history_counts == [1] * 19
    assert to_sorted_tuples(log.read()) == to_sorted_tuples(spark.range(2000))
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 2
