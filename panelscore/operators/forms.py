"""Parse and validate daily rater forms, each a list of manually entered subject IDs and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.text import whole_number
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint
from panelscore.sources.schemas import PAIR_KEY, RATINGS
from panelscore.sources.value_types import misfits


def _is_bad_form() -> Column:
    return F.col("rater_id").isNull() | F.col("submitted_at").isNull()


def drop_remarks(forms: DataFrame) -> DataFrame:
    """Prune each entry to its subject and score fields so that the scan skips the long remarks."""
    pruned_entries = F.arrays_zip(
        F.col("entries.subject_text"), F.col("entries.score_text")
    )
    return forms.select(
        "form_id", "rater_id", "submitted_at", pruned_entries.alias("entries")
    )


def explode_form_entries(forms: DataFrame) -> DataFrame:
    """Explode forms into one row per entry, with parsed values and a validation ``status``."""
    status = (
        F.when(_is_bad_form(), "bad_form")
        .when(F.col("subject_id").isNull(), "bad_subject")
        .when(F.col("score").isNull(), "bad_score")
        .otherwise("ok")
    )
    return (
        drop_remarks(forms)
        .select("*", F.posexplode("entries").alias("index", "entry"))
        .select(
            "form_id",
            (F.col("index") + 1).alias("entry_no"),
            "rater_id",
            "submitted_at",
            "entry.subject_text",
            "entry.score_text",
            whole_number("entry.subject_text").alias("subject_id"),
            whole_number("entry.score_text").alias("score"),
        )
        .withColumn("status", status)
    )


def form_ratings(forms: DataFrame) -> DataFrame:
    """Return the latest valid entry per rater and subject, ignoring later invalid entries."""
    latest_entry = F.max(F.struct("form_id", "entry_no", "score", "submitted_at"))
    return (
        explode_form_entries(forms)
        .filter(F.col("status") == "ok")
        .groupBy(*PAIR_KEY)
        .agg(latest_entry.alias("last"))
        .select(
            *PAIR_KEY,
            "last.score",
            "last.submitted_at",
            "last.form_id",
            "last.entry_no",
        )
    )


def form_quarantine(forms: DataFrame) -> DataFrame:
    """Return invalid entries and invalid forms with no entries, with their rejection ``reason``."""
    invalid_entries = (
        explode_form_entries(forms)
        .filter(F.col("status") != "ok")
        .drop("subject_id", "score")
    )
    has_entries = F.coalesce(F.size("entries.score_text") > 0, F.lit(False))
    invalid_empty_forms = forms.filter(_is_bad_form() & ~has_entries).select(
        "form_id", "rater_id", "submitted_at", F.lit("bad_form").alias("status")
    )
    rejected = invalid_entries.unionByName(
        invalid_empty_forms, allowMissingColumns=True
    )
    return rejected.withColumnRenamed("status", "reason").distinct()


def find_mistyped_entries(forms: DataFrame) -> DataFrame:
    """Return non-blank, non-integer values with the latest valid score for that rater and subject."""
    raw_entries = explode_form_entries(forms).select(
        "form_id",
        "entry_no",
        "rater_id",
        F.col("subject_id").alias("number"),
        F.col("subject_text").alias("subject_id"),
        F.col("score_text").alias("score"),
    )
    invalid_values = F.inline(misfits(raw_entries, RATINGS, max_digits=18))
    mistyped = raw_entries.select(
        "form_id", "entry_no", invalid_values, "rater_id", "number"
    )
    mistyped = checkpoint(mistyped.withColumnRenamed("number", "subject_id").distinct())
    latest_scores = form_ratings(forms).select(
        *PAIR_KEY, F.col("score").alias("standing_score")
    )
    return lookup(mistyped, latest_scores, PAIR_KEY, "left").select(
        *mistyped.columns[:-1], "standing_score"
    )
