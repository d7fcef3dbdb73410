"""Tests that large-input query plans limit shuffle and task sizes without changing results."""

import gzip
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.config import DEFAULT_TIERS
from panelscore.models import consensus, discussions, effects, graph
from panelscore.operators import cleaning, copiers, pairs, sensitivity
from panelscore.operators.extremes import extreme_columns
from panelscore.operators.sensitivity import sweep_schemes
from panelscore.operators.weighting import Weighting
from panelscore.panel import Panel
from panelscore.plans import joins, materialize, parcels, skew
from panelscore.sources import batch_log, schemas
from panelscore.sources.sinks import Output
from panelscore.streaming import activity, scoring
from tests.compare import assert_rows, assert_same_table, to_sorted_tuples

pytestmark = pytest.mark.together

ROWS, TASK_ROWS = 3_000, 500


def make_low_threshold_session(spark, max_task_rows=TASK_ROWS):
    """Create a session with thresholds low enough for the test data to use large-input plans."""
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_SETTING, "4000")
    session.conf.set(skew.MIN_HOT_ROWS_SETTING, "100")
    session.conf.set(skew.TASK_ROWS_SETTING, max_task_rows)
    return session


def make_rating_log(session):
    """Build a synthetic log with a hot rater, duplicates, resubmissions, nulls and unknown IDs."""
    df = session.range(ROWS, numPartitions=2).selectExpr("id - int(id % 97 = 1) AS seq")
    return df.selectExpr(
        "seq",
        "concat('r', if(seq % 7 = 0, 0, pmod(hash(seq), 205))) AS rater_id",
        "(pmod(xxhash64(seq), 204) - 100) * 7 AS subject_id",
        "if(seq % 50 = 3, NULL, 1 + pmod(xxhash64(seq, 1), 5)) AS score",
    )


def make_rosters(session, *extra_columns):
    base_df = session.range(200).selectExpr(
        "id AS seq", "string(id % 3) AS affiliation"
    )
    raters = base_df.selectExpr(
        "*", "concat('r', seq) AS rater_id", "'x' AS rater_name"
    )
    subjects = base_df.selectExpr(
        "*",
        "(seq - 100) * 7 AS subject_id",
        "'y' AS subject_name",
        "string(seq % 2) AS cohort",
    )
    return cleaning.Rosters(raters, subjects, extra_columns)


def make_accepted_ratings(session):
    return materialize.store(
        make_rosters(session).clean_and_accept(make_rating_log(session))
    )


def get_hash_exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((.*)\)", plan)


def with_a_large_subject(session):
    return session.range(600, numPartitions=1).selectExpr(
        "string(id % 200) AS rater_id",
        "if(id < 200, -1, id div 9) AS subject_id",
        "1 + pmod(xxhash64(id), 5) AS score",
    )


def test_screening_results_match_for_large_and_small_plans(spark):
    large, small = (
        cleaning.ScreenedRatings.of(make_rating_log(session), make_rosters(session))
        for session in (make_low_threshold_session(spark), spark)
    )
    assert len(get_hash_exchanges(large.quarantine())) == 1
    assert_same_table(large.quarantine(), small.quarantine())
    assert_same_table(large.accepted(), small.accepted())
    assert_same_table(large.counts(), small.counts())


def test_splitting_subject_across_tiles_preserves_dawid_skene_fit(spark):
    ratings = with_a_large_subject(make_low_threshold_session(spark, 30))
    with graph.rating_graph(ratings) as tiled_graph:
        assert tiled_graph.split == [-1]
        assert (
            tiled_graph.ratings.filter("subject_id = -1")
            .select("tile")
            .distinct()
            .count()
            == 4
        )
    expected = consensus.fit_dawid_skene(with_a_large_subject(spark), iterations=2)
    assert_same_table(consensus.fit_dawid_skene(ratings, iterations=2), expected)


def test_unskewed_ratings_are_paired_without_shuffling_on_derived_keys(spark):
    ratings = spark.range(400).selectExpr(
        "id div 10 AS rater_id", "id div 20 * 10 + id % 10 AS subject_id", "3L AS score"
    )
    raters = spark.range(40).selectExpr("id AS rater_id", "10L AS num_ratings")
    candidates = copiers.find_candidate_pairs(
        ratings.join(raters, "rater_id"), needed=9, crowd=64
    )
    assert not any(
        re.search("pair#|group#", keys) for keys in get_hash_exchanges(candidates)
    )
    expected_pairs = [(rater_id, rater_id + 1) for rater_id in range(0, 40, 2)]
    assert_rows(
        copiers.find_similar_raters(ratings, raters, 10, Fraction(9, 10)),
        expected_pairs,
    )


def test_cleaning_large_log_shuffles_once_by_rater(spark):
    clean_df = cleaning.clean_by_rater(
        make_rating_log(make_low_threshold_session(spark))
    )
    assert ["subject_id" in keys for keys in get_hash_exchanges(clean_df)] == [False]
    assert_same_table(clean_df, cleaning.clean_ratings(make_rating_log(spark)))


def test_large_batches_keep_ratings_and_counts_exact(spark, tmp_path):
    session = make_low_threshold_session(spark)
    job = scoring.LiveLeaderboard(session, Output(str(tmp_path)), make_rosters(session))
    for batch_id in range(3):
        job._take_in(
            make_rating_log(session).filter(f"seq % 3 = {batch_id} OR seq < 50"),
            batch_id,
        )
    expected = make_accepted_ratings(spark).select(*job.ratings.schema.names)
    assert [
        "subject_id" in keys for keys in get_hash_exchanges(job.ratings.read())
    ] == [False]
    assert_same_table(job.ratings.read(), expected)
    counts = expected.groupBy("rater_id", "cohort", "score").count()
    assert_rows(job.counts.read().filter("times != 0"), to_sorted_tuples(counts))


def test_predictions_are_independent_of_tiling(spark):
    split_df, unsplit_df = map(
        with_a_large_subject, (make_low_threshold_session(spark, 30), spark)
    )
    predictions = (
        effects.fit_effects(df, tolerance=0.1).predict(df)
        for df in (split_df, unsplit_df)
    )
    assert_same_table(*predictions)


def test_sweep_does_not_shuffle_or_sort_cached_ratings(spark):
    with graph.rating_graph(with_a_large_subject(spark)) as tiled_graph:
        result_df = tiled_graph._in_tiles(
            lambda ratings, messages: ratings, tiled_graph.ratings.schema, 1, None
        )
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange|Sort \[", plan[: plan.index("InMemoryTableScan")])


def test_large_lookup_join_bounds_partition_size(spark):
    session = make_low_threshold_session(spark)
    joined_df = joins.lookup(session.range(ROWS), session.range(ROWS), "id")
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 1.2 * TASK_ROWS


def test_batch_deduplication_shuffles_only_duplicate_rows(spark):
    batch = spark.range(100, numPartitions=1).selectExpr(
        "nullif(least(id, 97), 0) AS seq"
    )
    batch = batch.union(batch.filter("seq IS NULL")).coalesce(1)
    deduplicated_df = batch_log.deduplicate_batch(batch, batch.limit(0), "seq")
    assert_same_table(deduplicated_df, batch.distinct())
    assert "LeftAnti" in deduplicated_df._jdf.queryExecution().executedPlan().toString()


def test_ratings_outside_discussion_windows_are_filtered_before_join(spark, tmp_path):
    job = activity.RatingsAfterDiscussion(spark, Output(str(tmp_path)), horizon=10)
    ratings = spark.range(100).selectExpr("id", "timestamp_micros(id) AS submitted_at")
    discussions_df = spark.range(20, 80, 40).selectExpr(
        "timestamp_micros(id) AS discussed_at"
    )
    filtered_df = job._soon_after(ratings, discussions_df).select("id")
    assert_rows(filtered_df, [(i,) for i in (*range(20, 31), *range(60, 71))])


def test_pair_stats_partition_count_scales_with_number_of_pairs(spark):
    ratings = (
        make_low_threshold_session(spark)
        .range(100)
        .selectExpr("id AS rater", "1L AS subject_id")
    )
    indexed_df = ratings.selectExpr(
        "*", "3L score", "100L crowd", "0L num_held", "false is_held"
    )
    indexed_df = materialize.checkpoint(indexed_df)
    pair_stats = materialize.checkpoint(
        pairs._prefix_pair_stats(indexed_df, crowd=24, tile_size=10)
    )
    assert (pair_stats.count(), pair_stats.rdd.getNumPartitions()) == (4_950, 10)


def test_subject_features_are_aggregated_in_bounded_tasks(spark):
    ratings = make_accepted_ratings(make_low_threshold_session(spark))
    features = discussions.build_subject_features(ratings, Weighting.of(ratings))
    assert any(
        re.fullmatch(r"rater_id.*, [56]", keys) for keys in get_hash_exchanges(features)
    )


def test_shared_shuffle_preserves_extra_columns_and_aggregates(spark):
    score_changed = F.min("score") < F.max("score")
    large, small = (
        make_rosters(session, "affiliation").clean_and_accept(
            make_rating_log(session), changed=score_changed
        )
        for session in (make_low_threshold_session(spark), spark)
    )
    assert_same_table(large.select(*small.columns), small)


def test_batch_is_validated_against_large_rosters_without_shuffle(spark):
    session = make_low_threshold_session(spark)
    validated_df = make_rosters(session).vet(
        make_rating_log(session), drawn_from=make_rating_log(session)
    )
    assert not get_hash_exchanges(validated_df)
    assert_same_table(validated_df, make_rosters(spark).vet(make_rating_log(spark)))


def test_extremes_are_computed_in_bounded_tasks(spark):
    session = make_low_threshold_session(spark)
    scores = Panel(make_accepted_ratings(session), make_rosters(session)).scores(
        extreme_columns(0, "rater_id")
    )
    assert any(
        re.fullmatch(r"rater_id.*, [56]", keys) for keys in get_hash_exchanges(scores)
    )


def test_decompressed_archive_matches_plain_csv(spark, tmp_path):
    output = Output(str(tmp_path))
    df = make_rating_log(spark).coalesce(1)
    output.write_csv("plain", df)
    output.archive_csv("packed", df)
    (csv_path,), (gzip_path,) = tmp_path.glob("plain/part-*"), tmp_path.glob(
        "packed/part-*"
    )
    assert gzip.decompress(gzip_path.read_bytes()) == csv_path.read_bytes()


def test_clean_and_accept_shuffles_large_log_once(spark):
    session = make_low_threshold_session(spark)
    accepted_df = make_rosters(session).clean_and_accept(make_rating_log(session))
    log_keys, roster_keys = get_hash_exchanges(accepted_df)
    assert "subject_id" not in log_keys + roster_keys
    assert_same_table(accepted_df, make_accepted_ratings(spark))


def test_scores_for_many_schemes_are_ranked_in_bounded_tasks(spark):
    ratings = make_accepted_ratings(make_low_threshold_session(spark))
    schemes = dict.fromkeys("abcdefghij", DEFAULT_TIERS)
    result_df = sweep_schemes(ratings, Weighting.of(ratings).profiles(), schemes)
    assert any(
        re.fullmatch(r"_cell_of.*, 4", keys) for keys in get_hash_exchanges(result_df)
    )


def test_sweep_sends_one_vector_per_tile_stack(spark):
    sum_spec = graph.SweepSpec(
        to_subject=lambda values, scores: [scores],
        solve_subjects=lambda sums, counts: sums,
        to_rater=lambda values, scores: [scores],
        solve_raters=lambda sums, counts: (sums, sums, 0),
    )
    ratings = with_a_large_subject(make_low_threshold_session(spark, 10))
    with graph.rating_graph(ratings) as tiled_graph:
        assert tiled_graph.ratings.select("tile").distinct().count() == 12
        sweep_result = tiled_graph.sweep(sum_spec, None)
        totals = tiled_graph.memos(sweep_result, "total").select("rater_id", "total")
    assert_rows(sweep_result.blocks.select(F.size("masks")).distinct(), [(2,)])
    assert_rows(totals, to_sorted_tuples(ratings.groupBy("rater_id").sum("score")))


def test_stacking_packed_tiles_preserves_fitted_effects(spark):
    stacked_df, unsplit_df = map(
        with_a_large_subject, (make_low_threshold_session(spark, 7), spark)
    )
    with graph.rating_graph(stacked_df) as tiled_graph:
        assert_rows(
            tiled_graph.packed.groupBy("stack").count().select("count"), [(6,)] * 3
        )
    fits = (
        effects.fit_effects(df, tolerance=0.1).table()
        for df in (stacked_df, unsplit_df)
    )
    assert_same_table(*fits)


def large_and_small_panel(spark):
    """Return large- and small-plan panels on the same synthetic data. All raters rate subject 0."""
    ratings = (
        make_accepted_ratings(spark).filter("subject_id NOT IN (0, 7)").drop("seq")
    )
    hot_subject_df = spark.range(200).selectExpr(
        "concat('r', id) AS rater_id",
        "0L AS subject_id",
        "'0' AS cohort",
        "1 + id % 5 AS score",
    )
    files = materialize.store(ratings.unionByName(hot_subject_df)).inputFiles()

    def build_panel(session):
        rosters = make_rosters(session)
        name_col = F.upper("rater_id").alias("rater_name")
        rosters.rater_names = rosters.rater_names.selected("rater_id", name_col)
        return Panel(session.read.parquet(*files), rosters)

    return build_panel(make_low_threshold_session(spark)), build_panel(spark)


def is_shuffled_by_subject(df):
    return any(
        re.fullmatch(r"subject_id#\w+, 6", keys) for keys in get_hash_exchanges(df)
    )


def test_large_leaderboard_is_sorted_and_matches_small_plan(spark):
    large, small = (
        panel.leaderboard().toArrow() for panel in large_and_small_panel(spark)
    )
    assert large["subject_id"].to_pylist() == [i for i in range(-700, 700, 7) if i != 7]
    assert_same_table(large, small)


def test_features_are_aggregated_after_repartitioning_by_subject(spark):
    large, small = (
        discussions.build_subject_features(panel.ratings, panel.weighting)
        for panel in large_and_small_panel(spark)
    )
    assert is_shuffled_by_subject(large)
    assert_same_table(large, small)


def test_large_batches_are_cleaned_and_merged_with_state_in_one_shuffle(
    spark, tmp_path
):
    session = make_low_threshold_session(spark)
    expected = Weighting.of(make_accepted_ratings(spark))
    baseline = Weighting.of(make_accepted_ratings(session)).norm
    job = scoring.RaterDeviation(
        session, Output(str(tmp_path)), make_rosters(session), baseline
    )
    is_late = "seq % 2 = 0 AND rater_id < 'r2'"
    first_batch, second_batch = (
        job.prepare(make_rating_log(session).filter(condition))
        for condition in (f"NOT ({is_late})", is_late)
    )
    job.apply(first_batch, 0)
    rating_keys, roster_keys = get_hash_exchanges(
        job._cleaned_with_held(second_batch, 1)
    )
    assert "subject_id" not in rating_keys + roster_keys
    for _ in range(2):
        job.apply(second_batch.unionByName(first_batch.filter("seq < 500")), 1)
    columns = ("rater_id", "cohort", "num_ratings", "deviation")
    assert_same_table(
        job.result().select(*columns), expected.profiles().select(*columns)
    )
    assert (
        job.counts.changed_since(1, schemas.PROFILE_KEY)
        .filter("rater_id >= 'r2'")
        .isEmpty()
    )


def test_extremes_are_computed_after_repartitioning_by_subject(spark):
    panels = large_and_small_panel(spark)
    large, small = (panel.scores(extreme_columns(0, "rater_id")) for panel in panels)
    assert is_shuffled_by_subject(large)
    assert len(panels[0].probe.hot_keys(["subject_id"]).hashes) == 1
    assert_same_table(large, small)


def test_unused_columns_are_stored_only_for_rejected_ratings(spark):
    session = make_low_threshold_session(spark)
    duplicated_df = make_rating_log(session).union(make_rating_log(session))
    pruned = cleaning.ScreenedRatings.of(
        duplicated_df, make_rosters(session), keep=schemas.RATINGS
    )
    unpruned = cleaning.ScreenedRatings.of(make_rating_log(spark), make_rosters(spark))
    assert pruned.vetted.filter("reason IS NULL AND seq IS NOT NULL").isEmpty()
    assert_same_table(pruned.accepted(), unpruned.accepted().drop("seq"))
    assert_same_table(pruned.quarantine(), unpruned.quarantine())


def test_schemes_are_scored_after_repartitioning_by_subject(spark):
    large, small = (
        sensitivity._compute_scheme_outcomes(
            panel.ratings, panel.weighting.profiles(), [DEFAULT_TIERS] * 2
        )
        for panel in large_and_small_panel(spark)
    )
    assert is_shuffled_by_subject(large)
    assert_same_table(
        *(df.select("subject_id", F.inline("outcomes")) for df in (large, small))
    )


def long_log(spark):
    """Generate 60,000 synthetic ratings of 2,000 subjects, with 10% from a single rater."""
    session = make_low_threshold_session(spark, 20_000)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.range(60_000, numPartitions=2).selectExpr(
        "id AS seq",
        "concat(md5(string(if(id % 10 = 0, 0, pmod(hash(id), 500)))), '@example.org') AS rater_id",
        "pmod(xxhash64(id), 2000) AS subject_id",
        "1 + pmod(xxhash64(id, 1), 5) AS score",
    )


def measure_shuffle_bytes(df):
    """Execute df and return shuffle bytes written, including by cached plans. AQE must be off."""

    def sum_shuffle_bytes(plan):
        if plan.nodeName() == "InMemoryTableScan":
            return sum_shuffle_bytes(plan.relation().cachedPlan())
        metric = plan.metrics().get("shuffleBytesWritten")
        children = plan.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.toArrow()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_cleaning_large_log_bounds_shuffle_bytes_per_rating(spark):
    log_df = long_log(spark)
    assert (
        0 < measure_shuffle_bytes(cleaning.clean_by_rater(log_df)) / log_df.count() < 8
    )


def test_tiling_bounds_shuffle_bytes_and_preserves_all_ratings(spark):
    ratings = materialize.store(cleaning.clean_by_rater(long_log(spark)).drop("seq"))
    with graph.rating_graph(ratings) as tiled_graph:
        assert 0 < measure_shuffle_bytes(tiled_graph.packed) / ratings.count() < 12
        joined_df = tiled_graph.ratings.join(
            tiled_graph.raters.rows, F.col("node") == F.col("rater")
        )
        assert_same_table(
            joined_df.selectExpr("rater_id", "subject_id", "bigint(score) score"),
            ratings,
        )


def test_hot_rater_subject_pair_does_not_change_cleaning_plan_or_result(spark):
    session = make_low_threshold_session(spark)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    hot_pair_df = session.range(ROWS, 2 * ROWS).selectExpr(
        "id", "'r1'", "7L", "nullif(id % 7, 0)"
    )
    extra_columns = (
        "timestamp_micros(seq) AS `sent.at`",
        "nullif(seq % 11, 0) AS room",
    )
    log_df = make_rating_log(session).union(hot_pair_df).selectExpr("*", *extra_columns)
    clean_df = cleaning.clean_by_rater(log_df)
    expected = cleaning.clean_ratings(log_df)
    assert ["subject_id" in keys for keys in get_hash_exchanges(clean_df)] == [False]
    assert_same_table(clean_df, expected)
    assert_same_table(
        cleaning.clean_by_rater(log_df, ["score"]), expected.select("score")
    )
    assert cleaning.clean_by_rater(
        log_df.withColumn("room", F.nullif("seq", "seq"))
    ).isEmpty()


def test_vector_codec_round_trip_is_lossless():
    compress, decompress = parcels.make_vector_codec()
    values = np.append(
        np.random.default_rng(0).normal(size=10_000), [np.nan, -np.inf, -0.0]
    )
    assert len(compress(values)) < 0.95 * values.nbytes
    for vector in (values, values[:0], values[:6].reshape(2, 3).T):
        assert decompress(compress(vector)).tobytes() == vector.tobytes()
