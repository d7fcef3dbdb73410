"""Exact deduplication using deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted and assigned ids (the ``name`` column).
Adjacent ids are then paired and assigned new ids, level by level, until each document has a single
content id. Two documents get the same id at the same level if and only if their texts are equal:
hashes are only used to bucket values, never to compare them.

The text is shuffled once, in rows of bounded size. Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.llm.documents import document_key, select_kept_rows, sanitize_text
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint, store
from panelscore.plans.skew import HotKeys, find_hot_keys_after_split

BLOCK_CHARS = 2048

# Matches any whitespace run except a single space, where replacement would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def normalize_whitespace(text: str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return F.regexp_replace(sanitize_text(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Group rows whose texts are equal after ``normalize_whitespace``, treating null as empty.

    Returns one row per input row: its id, ``keep_id`` (the smallest id in its group),
    ``group_size`` in rows, ``kept`` and the ``text_sha256`` of its normalized text. Null ids sort
    last. Rows with the same id and text get the same result. Other columns are ignored, and empty
    input returns an empty DataFrame. ``block_chars`` does not affect the result.
    """
    return _flag_duplicates(docs, id_column, text, block_chars).select(
        F.col("document.id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_exact_duplicates``."""
    keep_flags = _flag_duplicates(docs, id_column, text, block_chars)
    return select_kept_rows(docs, document_key(id_column, text), keep_flags)


def _flag_duplicates(
    docs: DataFrame, id_column: str, text: str, block_chars: int
) -> DataFrame:
    split_blocks = partial(
        _split_blocks, id_column=id_column, text=text, block_chars=block_chars
    )
    hot_keys = find_hot_keys_after_split(docs, split_blocks, ["value"])
    content_ids = _reduce_to_content_ids(
        _assign_value_ids(split_blocks(docs), hot_keys), any_hot=bool(hot_keys)
    )
    duplicate_groups = (
        content_ids.groupBy("level", "name")
        .agg(F.min("document").alias("keeper"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    canonical_key = F.coalesce("keeper", "document")
    return lookup(content_ids, duplicate_groups, ["level", "name"], "left").select(
        "document",
        canonical_key["id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("document") == canonical_key).alias("kept"),
        "text_sha256",
    )


def _split_blocks(
    docs: DataFrame, id_column: str, text: str, block_chars: int
) -> DataFrame:
    """Return each block's ``value`` and ``position``, and its document's block count as ``width``."""
    pattern = F.lit(rf"(?s).{{1,{block_chars}}}+|\A\z")
    return (
        docs.select(
            document_key(id_column, text).alias("document"),
            normalize_whitespace(text).alias("text"),
        )
        .select(
            "document",
            F.sha2("text", 256).alias("text_sha256"),
            F.regexp_extract_all("text", pattern, 0).alias("blocks"),
        )
        .withColumn("width", F.size("blocks"))
        .select("document", "width", "text_sha256", F.posexplode_outer("blocks"))
        .withColumnsRenamed({"pos": "position", "col": "value"})
        .withColumn("text_sha256", F.when(F.col("position") == 0, F.col("text_sha256")))
    )


def _reduce_to_content_ids(blocks: DataFrame, any_hot: bool) -> DataFrame:
    """Reduce each source row's blocks to one content id (``name``) and its final ``level``."""
    max_width = blocks.agg(F.max("width")).first()[0] or 1
    first_blocks = blocks.filter(F.col("position") == 0)
    single_block_docs = first_blocks.filter(F.col("width") == 1).select(
        "document", "text_sha256", F.lit(0).alias("level"), "name"
    )
    level_ids, roots_by_level = blocks, []
    for level in range(1, (max_width - 1).bit_length() + 1):
        level_ids = _merge_id_pairs(level_ids.filter(F.col("width") > 1), any_hot)
        roots = level_ids.filter(F.col("width") == 1)
        roots_by_level.append(
            roots.select("document", F.lit(level).alias("level"), "name")
        )
    if not roots_by_level:
        return single_block_docs
    multi_block_docs = first_blocks.filter(F.col("width") > 1).select(
        "document", "text_sha256"
    )
    content_ids = reduce(DataFrame.unionByName, roots_by_level)
    return checkpoint(
        single_block_docs.unionByName(lookup(multi_block_docs, content_ids, "document"))
    )


def _merge_id_pairs(level_ids: DataFrame, any_hot: bool) -> DataFrame:
    """Merge adjacent ids to build the next level. An unpaired trailing id is paired with null."""
    child_ids = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    pairs = level_ids.groupBy(
        "document",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.struct(*child_ids).alias("value"))
    # A pair is no more frequent than its blocks, so it can only be a hot key if they are too.
    if not any_hot:
        return _assign_value_ids(pairs, None)
    pairs = checkpoint(pairs)
    return _assign_value_ids(
        pairs, find_hot_keys_after_split(pairs, lambda df: df, ["value"])
    )


def _assign_value_ids(df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Replace ``value`` with an id (``name``) that is unique to each distinct value.

    An id combines the bucket number with the value's dense rank within that bucket. Hot keys are
    salted across several buckets, then mapped to the smallest of their ids.
    """
    other_columns = [column for column in df.columns if column != "value"]
    bucket = F.hash("value", hot_keys.one_shard()) if hot_keys else F.hash("value")
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    value_id = F.shiftleft(F.col("bucket").cast("long"), 32) + F.dense_rank().over(
        bucket_window
    )
    bucketed = df.withColumn("bucket", bucket)
    if not hot_keys:
        return store(bucketed.select(*other_columns, value_id.alias("name")))

    is_first = F.row_number().over(bucket_window) == F.rank().over(bucket_window)
    hot_value = F.when(is_first & hot_keys.is_hot(), F.col("value"))
    with_ids = store(
        bucketed.select(
            *other_columns, value_id.alias("name"), hot_value.alias("hot_value")
        )
    )
    id_mapping = with_ids.filter(F.col("hot_value").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("hot_value")).alias("least")
    )
    joined = lookup(with_ids.drop("hot_value"), id_mapping, "name", "left")
    return joined.select(*other_columns, F.coalesce("least", "name").alias("name"))
