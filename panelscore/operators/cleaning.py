"""Clean, deduplicate and validate raw rating logs and rosters."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import SCORE_LEVELS, VERDICTS
from panelscore.errors import InputError
from panelscore.functions.columns import all_not_null, named
from panelscore.functions.numbers import total
from panelscore.plans.bitmaps import pack_bitmaps, join_bitmaps
from panelscore.plans.joins import (
    JoinType,
    SizedTable,
    join_prepartitioned,
    lookup,
    measure_size,
    find_unmatched,
)
from panelscore.plans.latest import get_latest_records, get_latest_records_packed
from panelscore.plans.materialize import store_with_metrics
from panelscore.plans.parallel import run_in_parallel
from panelscore.plans.skew import HotKeyDetector, repartition_skewed, get_max_task_rows
from panelscore.sources import schemas
from panelscore.sources.schemas import PAIR_KEY
from panelscore.sources.sinks import create_literal_df

# Input columns may collide with the two columns that validation adds.
_SUBMITTED_COLUMN_ALIASES = {"cohort": "submitted_cohort", "reason": "submitted_reason"}
_UNKNOWN_KEY_REASONS = ("unknown_rater", "unknown_subject")
_COPY = "copy"


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, including columns outside the declared schema."""
    return df.filter(all_not_null(df.columns))


def clean_ratings(ratings: DataFrame, **also: Column) -> DataFrame:
    """Return the latest complete rating per rater and subject, ignoring incomplete resubmissions.

    ``also`` adds aggregates over all complete rows of each rater-subject pair.
    """
    return get_latest_records(drop_incomplete(ratings), PAIR_KEY, **also)


def clean_by_rater(ratings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate like ``clean_ratings``, clustering the output by rater for large logs.

    Rater addresses dominate the data size, and clustering compresses them in storage and shuffles.
    ``keep`` selects the output columns (default: all). A null in any other still drops the row.
    """
    detector = HotKeyDetector(ratings, ["rater_id"])
    keep = keep or ratings.columns
    if detector.row_count() <= get_max_task_rows(ratings.sparkSession):
        return clean_ratings(ratings).select(*map(named, keep))
    projected = drop_incomplete(ratings).select(
        *map(named, dict.fromkeys([*keep, *PAIR_KEY, "seq"]))
    )
    return get_latest_records_packed(projected, detector, PAIR_KEY).select(
        *map(named, keep)
    )


def require_types(df: DataFrame, schema: schemas.Columns) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` for a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise InputError(f"missing or mistyped columns: {', '.join(mismatches)}")
    return df


def require_schema(df: DataFrame, schema: schemas.Columns) -> DataFrame:
    """Validate column names and types eagerly, and assert non-null values at execution time."""
    null_check = F.assert_true(
        all_not_null(schema), f"null in one of {', '.join(schema)}"
    )
    return require_types(df, schema).filter(null_check.isNull())


def filter_on_scale(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("score").between(SCORE_LEVELS[0], SCORE_LEVELS[-1]))


def cleaning_audit(ratings: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return a single-row summary of the rows removed by cleaning."""
    complete_count = F.count_if(all_not_null(ratings.columns))
    counts_in = ratings.agg(
        F.count("*").alias("rows_in"), complete_count.alias("complete_rows")
    )
    counts_out = cleaned.agg(F.count("*").alias("rows_out"))
    counts = counts_in.unionByName(counts_out, allowMissingColumns=True)
    return _with_removed_counts(
        counts.agg(*(total(name).alias(name) for name in counts.columns))
    )


def _with_removed_counts(counts: DataFrame, *also: str) -> DataFrame:
    """Add the number of rows each cleaning step removed, between its input and output counts."""
    rows_in, complete_rows, rows_out = map(
        F.col, ("rows_in", "complete_rows", "rows_out")
    )
    return counts.select(
        rows_in,
        (rows_in - complete_rows).alias("null_rows"),
        complete_rows,
        (complete_rows - rows_out).alias("duplicate_rows"),
        rows_out,
        *also,
    )


def rater_roster(raters: DataFrame) -> DataFrame:
    """Return the latest record with a non-null name for each rater."""
    return get_latest_records(
        raters.filter(all_not_null(schemas.RATERS)), ["rater_id"]
    ).drop("seq")


def subject_roster(subjects: DataFrame) -> DataFrame:
    """Return the latest record with a non-null name and cohort for each subject."""
    return get_latest_records(
        subjects.filter(all_not_null(schemas.SUBJECTS)), ["subject_id"]
    ).drop("seq")


def get_latest_verdicts(discussions: DataFrame) -> DataFrame:
    """Return the latest valid ``discussion_score`` for each subject."""
    valid = discussions.filter(F.col("discussion_score").isin(*VERDICTS))
    return get_latest_records(valid, ["subject_id"]).select(
        "subject_id", "discussion_score"
    )


def probe_keys(ratings: DataFrame | HotKeyDetector) -> HotKeyDetector:
    """Return a hot key detector to share across joins on rater, subject or both."""
    if isinstance(ratings, HotKeyDetector):
        return ratings
    return HotKeyDetector(ratings, ["rater_id"], ["subject_id"], PAIR_KEY)


class Rosters:
    """Deduplicated rater and subject rosters, reusable for validating batches of ratings.

    ``carry`` lists columns present in both rosters to add to accepted ratings, prefixed with
    ``rater_`` and ``subject_``. This avoids joining the rosters a second time.

    Attributes:
        subjects: the subject roster with all its columns, evaluated lazily.
        rater_names, subject_names: the schema and ``carry`` columns, checkpointed with their size.
    """

    def __init__(
        self, raters: DataFrame, subjects: DataFrame, carry: Sequence[str] = ()
    ) -> None:
        def select_columns(
            prefix: str, roster: DataFrame, schema: schemas.Columns
        ) -> DataFrame:
            return roster.select(
                *schema, *(named(name).alias(f"{prefix}_{name}") for name in carry)
            )

        self.subjects = subject_roster(subjects)
        self.rater_names, self.subject_names = run_in_parallel(
            raters.sparkSession,
            lambda: measure_size(
                select_columns("rater", rater_roster(raters), schemas.RATERS)
            ),
            lambda: measure_size(
                select_columns("subject", self.subjects, schemas.SUBJECTS)
            ),
        )

    def vet(
        self,
        ratings: DataFrame,
        skewed_like: DataFrame | HotKeyDetector | None = None,
        drawn_from: DataFrame | None = None,
    ) -> DataFrame:
        """Validate ratings, adding ``cohort`` and the first rejection ``reason`` (null if valid).

        ``drawn_from`` is a superset of the ratings that is cheap to scan. If given, ratings are
        joined to the unknown rater IDs instead of a large roster, which usually avoids a shuffle.
        """
        detector = probe_keys(ratings if skewed_like is None else skewed_like)
        flagged = ratings.withColumn("_complete", all_not_null(ratings.columns))
        markers = self._marked_raters()
        is_unknown = F.col("_mark").isNull()
        if drawn_from is not None and not markers.fits_broadcast():
            unknown_raters = find_unmatched(
                drawn_from.select("rater_id").distinct(), markers.rows, "rater_id"
            )
            markers = measure_size(unknown_raters.withColumn("_mark", F.lit(True)))
            is_unknown = ~is_unknown
        joined = lookup(
            self._with_cohort(flagged, "left", detector),
            markers,
            "rater_id",
            "left",
            detector,
        )
        reason = F.when(~F.col("_complete"), "incomplete").otherwise(
            _unknown_key_reason(is_unknown)
        )
        return joined.withColumn("reason", reason).drop("_complete", "_mark")

    def vet_deliveries(
        self, complete: DataFrame, detector: HotKeyDetector
    ) -> DataFrame:
        """Validate all complete rows like ``vet``, also rejecting duplicate and superseded rows."""
        partitioned, keys = repartition_skewed(
            self._with_cohort(complete, "left", detector), detector, PAIR_KEY
        )
        pair_key = [*keys, "subject_id"]
        tiebreakers = (
            named(name) for name in complete.columns if name not in (*pair_key, "seq")
        )
        newest_first = Window.partitionBy(*pair_key).orderBy(
            F.desc("seq"), *tiebreakers
        )
        row_number = F.row_number().over(newest_first)
        latest_seq = F.first("seq").over(
            newest_first.rowsBetween(Window.unboundedPreceding, 0)
        )
        dedup_reason = (
            F.when(row_number > F.rank().over(newest_first), _COPY)
            .when(F.col("seq") < latest_seq, "superseded")
            .when(row_number > 1, _COPY)
        )
        flagged = partitioned.withColumn("reason", dedup_reason)
        joined = join_prepartitioned(
            flagged, self._marked_raters(), detector, "rater_id", "left"
        )
        reason = F.coalesce("reason", _unknown_key_reason(F.col("_mark").isNull()))
        return joined.withColumn("reason", reason).drop("_mark")

    def accept(
        self, ratings: DataFrame, skewed_like: DataFrame | HotKeyDetector | None = None
    ) -> DataFrame:
        """Filter complete ratings to those with a known rater and subject, and add ``cohort``."""
        detector = probe_keys(ratings if skewed_like is None else skewed_like)
        known_raters = self.rater_names.without("rater_name")
        # Join on rater last: if it shuffles, per-rater counts benefit from partial aggregation.
        return lookup(
            self._of_listed_subjects(ratings, detector),
            known_raters,
            "rater_id",
            "inner",
            detector,
        )

    def clean_and_accept(self, raw_ratings: DataFrame, **also: Column) -> DataFrame:
        """Apply the equivalent of ``clean_ratings`` followed by ``accept``."""
        detector = probe_keys(raw_ratings)
        if not self.can_share_shuffle(detector):
            return self.accept(clean_ratings(raw_ratings, **also), detector)
        complete = self._of_listed_subjects(drop_incomplete(raw_ratings), detector)
        partitioned, keys = repartition_skewed(complete, detector, PAIR_KEY)
        subject_columns = self.subject_names.without("subject_name").rows.columns
        cleaned = get_latest_records(partitioned, [*keys, *subject_columns], **also)
        return join_prepartitioned(
            cleaned, self.rater_names.without("rater_name"), detector, "rater_id"
        )

    def can_share_shuffle(self, detector: HotKeyDetector) -> bool:
        """Return whether the rater join requires a shuffle that deduplication can reuse.

        A hot rater-subject key prevents reuse: its rows must be deduplicated before the shuffle.
        """
        return not self.rater_names.fits_broadcast() and not detector.hot_keys(PAIR_KEY)

    def _marked_raters(self) -> SizedTable:
        return self.rater_names.selected("rater_id", F.lit(True).alias("_mark"))

    def _of_listed_subjects(
        self, ratings: DataFrame, detector: HotKeyDetector
    ) -> DataFrame:
        subject_attributes = self.subject_names.without("subject_name")
        if tuple(subject_attributes.rows.columns) == schemas.SUBJECT_KEY:
            return self._with_cohort(ratings, "inner", detector)
        return lookup(
            ratings.drop("cohort"), subject_attributes, "subject_id", "inner", detector
        )

    def _with_cohort(
        self, ratings: DataFrame, how: JoinType, detector: HotKeyDetector
    ) -> DataFrame:
        ratings, cohorts = ratings.drop("cohort"), self.subject_names.selected(
            *schemas.SUBJECT_KEY
        )
        has_bigint_keys = all(
            ("subject_id", "bigint") in df.dtypes for df in (ratings, cohorts.rows)
        )
        if (
            has_bigint_keys
            and not cohorts.fits_broadcast()
            and self._cohort_bitmaps.fits_broadcast()
        ):
            return join_bitmaps(ratings, self._cohort_bitmaps.rows, "subject_id", how)
        return lookup(ratings, cohorts, "subject_id", how, detector)

    @cached_property
    def _cohort_bitmaps(self) -> SizedTable:
        return measure_size(pack_bitmaps(self.subject_names.rows, *schemas.SUBJECT_KEY))


def _unknown_key_reason(is_unknown_rater: Column) -> Column:
    return F.when(is_unknown_rater, "unknown_rater").when(
        F.col("cohort").isNull(), "unknown_subject"
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).drop("cohort")


@dataclass(frozen=True)
class ScreenedRatings:
    """A raw ratings log split into accepted and rejected ratings.

    Attributes:
        vetted: the materialized clean ratings, each with its ``cohort`` or rejection ``reason``.
        tallies: row count metrics collected while materializing ``vetted``.
        probe: the hot key detector for the log.
        mistyped: rows rejected on read for type mismatches, as in ``Inputs``.
        holds_all: whether ``vetted`` also contains duplicate and superseded rows, with their reason.
        unread: columns that are nulled in ``vetted`` except on rows needed for the quarantine.
    """

    raw_ratings: DataFrame
    vetted: DataFrame
    tallies: Mapping[str, int]
    probe: HotKeyDetector
    mistyped: DataFrame | None = None
    holds_all: bool = False
    unread: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        raw_ratings: DataFrame,
        rosters: Rosters,
        mistyped: DataFrame | None = None,
        keep: Collection[str] | None = None,
    ) -> ScreenedRatings:
        """Validate a raw log. ``keep`` lists the columns accepted ratings retain (default: all)."""
        raw_ratings = raw_ratings.withColumnsRenamed(_SUBMITTED_COLUMN_ALIASES)
        detector = probe_keys(raw_ratings)
        if includes_duplicates := rosters.can_share_shuffle(detector):
            complete = drop_incomplete(raw_ratings).withColumn("_deliveries", F.lit(1))
            validated = rosters.vet_deliveries(
                require_types(complete, schemas.RATINGS), detector
            )
        else:
            cleaned = clean_ratings(raw_ratings, _deliveries=F.count("*"))
            validated = rosters.vet(require_schema(cleaned, schemas.RATINGS), detector)
        unused_columns = (
            []
            if keep is None
            else [name for name in raw_ratings.columns if name not in keep]
        )
        # The quarantine identifies superseded rows by joining to the rating that replaced them.
        is_needed = F.col("reason").isNotNull() | (F.col("_deliveries") > 1)
        materialized, metrics = store_with_metrics(
            validated.withColumns(
                {name: F.when(is_needed, named(name)) for name in unused_columns}
            ),
            complete_rows=total("_deliveries"),
            rows_out=F.count_if(
                F.col("reason").isNull() | F.col("reason").isin(*_UNKNOWN_KEY_REASONS)
            ),
            **{
                reason: F.count_if(F.col("reason") == reason)
                for reason in _UNKNOWN_KEY_REASONS
            },
        )
        return cls(
            raw_ratings,
            materialized,
            metrics,
            detector,
            mistyped,
            includes_duplicates,
            unused_columns,
        )

    def accepted(self) -> DataFrame:
        return accepted(self.vetted).drop("_deliveries", *self.unread)

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected raw ratings, each with its ``reason``."""
        raw = self.raw_ratings
        raw_columns = list(map(named, self.raw_ratings.columns))
        reason = F.when(~all_not_null(raw.columns), "incomplete")
        rejected = filter_rejected(self.vetted).select(*raw_columns, "reason")
        if self.holds_all:
            incomplete = raw.select(*raw_columns, reason.alias("reason")).dropna(
                subset="reason"
            )
            quarantined = incomplete.distinct().unionByName(
                rejected.filter(F.col("reason") != _COPY)
            )
        else:
            latest_seqs = self.vetted.filter(F.col("_deliveries") > 1).select(
                *PAIR_KEY, F.col("seq").alias("_standing")
            )
            reason = reason.when(F.col("seq") < F.col("_standing"), "superseded")
            quarantined = (
                lookup(raw, latest_seqs, PAIR_KEY, "left", self.probe)
                .select(*raw_columns, reason.alias("reason"))
                .filter(F.col("reason").isNotNull())
                .distinct()
                .unionByName(rejected)
            )
        if self.mistyped is None:
            return quarantined
        mistyped = self.mistyped.withColumnsRenamed(
            _SUBMITTED_COLUMN_ALIASES
        ).distinct()
        return quarantined.unionByName(
            mistyped.withColumn("reason", F.lit("mistyped")), allowMissingColumns=True
        )

    def counts(self) -> DataFrame:
        """Return the cleaning audit plus counts of clean ratings with an unknown rater or subject."""
        counts = {"rows_in": self.probe.row_count(), **self.tallies}
        schema = ", ".join(f"{name} bigint" for name in counts)
        counts_df = create_literal_df(
            self.vetted.sparkSession, [list(counts.values())], schema
        )
        return _with_removed_counts(counts_df, *_UNKNOWN_KEY_REASONS)
