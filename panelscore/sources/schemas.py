"""Input schemas and keys. Inputs may contain additional columns."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

RATINGS: Columns = {"rater_id": "string", "subject_id": "bigint", "score": "bigint"}
RATERS: Columns = {"rater_id": "string", "rater_name": "string"}
SUBJECTS: Columns = {
    "subject_id": "bigint",
    "subject_name": "string",
    "cohort": "string",
}
DISCUSSIONS: Columns = {"subject_id": "bigint", "discussion_score": "bigint"}

# Unique key of a rating: a later rating for the same pair replaces the earlier one.
PAIR_KEY = ("rater_id", "subject_id")

# Key of a score distribution, and of the deviation and weight derived from it.
PROFILE_KEY = ("rater_id", "cohort")

# Each subject has one cohort, so grouping by both retains the cohort at no extra cost.
SUBJECT_KEY = ("subject_id", "cohort")

# Schemas of the logs that can be read as streams. ``seq`` and ``form_id`` increase in arrival order.
# A stream reads every declared column, so the forms' long remarks are omitted.
RATING_LOG = "seq bigint, rater_id string, subject_id bigint, score bigint, submitted_at timestamp"
DISCUSSION_LOG = (
    "seq bigint, subject_id bigint, discussion_score bigint, discussed_at timestamp"
)
FORM_LOG = (
    "form_id bigint, rater_id string, submitted_at timestamp, "
    "entries array<struct<subject_text: string, score_text: string>>"
)
LOG_SCHEMAS = {
    "ratings": RATING_LOG,
    "discussions": DISCUSSION_LOG,
    "rating_forms": FORM_LOG,
}
