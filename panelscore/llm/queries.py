"""Queries that run the corpus operators on a directory of tables, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm import (
    bpe,
    exact_dedup,
    html_text,
    language,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    secret_scan,
    toxicity,
)
from panelscore.llm.documents import fold
from panelscore.sources import filesystem

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MIX_CONFIG = mixing.MixConfig(mixing.cycle_weights(3, 1, 2), budget=1.5, max_passes=2)

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW same AS (PARTITION BY normalised)
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
           [bare, lead(bare, 1) OVER own, lead(bare, 2) OVER own] AS content
    FROM filled WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS removed
    FROM later
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '')
       END AS text,
       count(line) AS n_lines,
       count(removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.escape_glob(f"{data_dir}/{name}.parquet"))


def summarize_tokenization(docs: DataFrame) -> DataFrame:
    """Return each document's token count, hashes of its ids and decoded text, and packed ids."""
    vocabulary = bpe.Vocabulary.read(VOCABULARY_FILE)
    return bpe.encode(docs, vocabulary, packed=True, round_trip=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return summarize_tokenization(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that match after whitespace normalisation and mark the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    is_holdout = fold("doc_id", 5).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_holdout)
    model = language.fit_languages(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model, keep=("doc_id", "held_out"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the regex-only matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(parts, ",")

    base_kinds = secret_scan.BASE_KINDS
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document at a 150% budget, cycling source weights 3, 1, 2."""
    mix = mixing.CorpusMix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return mix.allotment().select(
        "doc_id",
        "size",
        F.col("source_sizes")[0].alias("source_size"),
        F.col("targets")[0].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line spans that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_lines(docs).drop("removed_spans")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% shingle similarity and mark the one to keep."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(docs, near_dedup.LshForestConfig(percent=85))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def _is_toxicity_holdout() -> Column:
    return fold("doc_id", 3).eqNullSafe(1)
