"""Toxicity classification using a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a small latent vector, and each pair of terms in a text adds the inner
product of their vectors to its log odds. An insult combined with a mention of a group can thus be
toxic even if neither is alone. Features are binary, so a long text does not dilute a short slur.
Terms do not interact with themselves, so a word or stem's second occurrence is a separate term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.errors import warn_if_not_converged
from panelscore.functions.columns import named
from panelscore.llm.batches import EncodedWords, hash_strings, map_values, run_offsets
from panelscore.llm.documents import hash_uniform, sanitize_text
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint_with_metrics

THRESHOLD = 0.7

# Word prefixes are also terms, so the model generalises to word forms not seen in training.
# The prefix length that separates word families varies, so feature selection picks from a range.
_STEM_LENGTHS = range(3, 9)
# Critical value of the G-test for independence between a term and the label, at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
# Feature value of a term that is uninformative on its own; a highly predictive term gets about 1.
_MIN_SCALE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Attributes:
        sample_rows: approximate number of labelled rows to sample, at most half from each class.
        telling_terms: maximum number of terms to select for their association with a class.
        common_terms: number of most frequent terms to add, which may matter only in interactions.
            Only the selected terms' presence in each sampled row is collected to the driver.
        factors: dimension of each term's latent vector; 0 gives a linear model.
        penalty: L2 regularisation strength, relative to the loss of one row.
        tolerance: training stops when the objective's relative change over ten steps is below this.
        max_steps: maximum number of steps, after which training stops with a warning.
    """

    sample_rows: int = 16_000
    telling_terms: int = 1536
    common_terms: int = 256
    factors: int = 8
    penalty: float = 0.05
    tolerance: float = 1e-3
    max_steps: int = 3000
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters for the hashed ``terms``. Out-of-vocabulary terms are ignored."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    steps: int = 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = EncodedWords.of(texts)
        word_idx, stems = _hash_stems(words.distinct)
        in_vocab = np.asarray(pc.is_in(stems, pa.array(self.terms >> 1)))
        row_idx, terms = _extract_terms(words, word_idx[in_vocab], stems[in_vocab])
        term_idx = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        row_idx, term_idx = row_idx[term_idx >= 0], term_idx[term_idx >= 0]

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_idx, values[term_idx], len(texts))

        linear = sum_by_row(self.weights - (self.factors**2).sum(axis=1) / 2)
        interactions = sum(sum_by_row(factor) ** 2 for factor in self.factors.T) / 2
        return _sigmoid(self.bias + linear + interactions)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of documents labelled 0 or 1, using balanced class weights.

    Other labels and null ids are ignored. Ids and texts are deduplicated, and conflicting labels
    resolve to toxic. If either class is missing, the model scores every text 0.5.
    """
    sampled_labels = _sample_labels(
        labels.select(named(id_column), named(label).try_cast("int")), config
    )
    texts = docs.select(named(id_column).alias("id"), sanitize_text(text).alias("text"))
    labelled = (
        lookup(texts, sampled_labels, "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample, metrics = checkpoint_with_metrics(
        map_values(
            labelled,
            F.col("text"),
            _extract_term_sets,
            "terms array<long>",
            keep=["toxic"],
        ),
        rows=F.count("*"),
        toxic=F.count_if(F.col("toxic") == 1),
    )
    if not 0 < metrics["toxic"] < metrics["rows"]:
        return ToxicityModel(np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0)))

    terms = _select_terms(sample, metrics["rows"], metrics["toxic"], config)
    vocab = F.from_json(F.lit(str(terms.tolist())), "array<long>")
    rows = sample.select(
        "toxic",
        F.array_intersect("terms", vocab).alias("terms"),
        F.xxhash64("terms").alias("key"),
    ).toArrow()
    rows = rows.sort_by([("key", "ascending"), ("toxic", "ascending")])
    term_lists = rows["terms"].combine_chunks()
    row_idx = pc.list_parent_indices(term_lists).to_numpy()
    presence = _TermPresenceMatrix(
        row_idx,
        np.searchsorted(terms, term_lists.flatten()),
        len(term_lists),
        len(terms),
    )
    model = _fit_logistic_regression(
        terms, presence, rows["toxic"].to_numpy().astype(np.float32), config
    )
    warn_if_not_converged("toxicity model", model.steps, config.max_steps)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute a ``score`` for each row's full text, from 0 (clean) to 1 (toxic).

    Null or empty text has no terms, so its score depends only on the model's bias. Duplicate rows
    are preserved, and empty input returns an empty DataFrame.
    """
    return map_values(
        docs,
        sanitize_text(text),
        lambda texts: [model.scores(texts)],
        "score double",
        keep,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), named(text).alias("text"))
    scored = score_toxicity(packed, model, keep=["row"])
    return scored.filter(F.col("score") < threshold).select("row.*")


def _hash_stems(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and 32-bit hashes for each word's alphanumeric tokens and their stems."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    stems = tokens.flatten().filter(non_empty)
    stem_idx = np.arange(len(stems))
    hashes = [hash_strings(stems)]
    for length in reversed(_STEM_LENGTHS):
        prefixes = pc.utf8_slice_codeunits(stems, 0, length).dictionary_encode()
        stems = prefixes.dictionary
        stem_idx = prefixes.indices.to_numpy()[stem_idx]
        hashes.append(hash_strings(stems)[stem_idx])
    hash_matrix = (np.column_stack(hashes) >> np.uint64(32)).astype(np.int64)
    is_distinct = np.diff(hash_matrix, axis=1, prepend=-1) != 0
    word_idx = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    return np.repeat(word_idx, is_distinct.sum(axis=1)), hash_matrix[is_distinct]


def _extract_terms(
    words: EncodedWords, word_idx: np.ndarray, stems: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and terms: stem hashes with a low bit flagging the second occurrence."""
    offsets = np.searchsorted(word_idx, np.arange(len(words.distinct) + 1))
    stem_lists = pa.LargeListArray.from_arrays(offsets, stems).take(words.code)
    row_idx = np.repeat(words.owner, stem_lists.value_lengths().to_numpy())
    pairs = np.sort(row_idx << 32 | stem_lists.flatten().to_numpy())
    runs = run_offsets(pairs)
    pairs = np.repeat(pairs[runs[:-1]], np.minimum(np.diff(runs), 2))
    return pairs >> 32, (pairs & 0xFFFFFFFF) << 1 | (np.diff(pairs, prepend=-1) == 0)


def _extract_term_sets(texts: pa.Array) -> list[pa.Array]:
    words = EncodedWords.of(texts)
    row_idx, terms = _extract_terms(words, *_hash_stems(words.distinct))
    return [
        pa.LargeListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(texts) + 1)), terms
        )
    ]


def _sample_labels(labels: DataFrame, config: TrainingConfig) -> DataFrame:
    valid_labels, counts = checkpoint_with_metrics(
        labels.toDF("id", "toxic")
        .filter(F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic")),
        toxic=F.count_if(F.col("toxic") == 1),
        clean=F.count_if(F.col("toxic") == 0),
    )
    class_size = F.when(F.col("toxic") == 1, counts["toxic"]).otherwise(counts["clean"])
    return valid_labels.filter(
        hash_uniform(F.lit(config.seed), "id") * class_size <= config.sample_rows / 2
    )


def _select_terms(
    sample: DataFrame, rows: int, toxic_rows: int, config: TrainingConfig
) -> np.ndarray:
    """Select terms by G-test and document frequency. Other terms would only cause overfitting."""

    def g_test_cell(observed: Column, total: Column, class_rows: int) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed * rows / (total * class_rows))
        ).otherwise(0)

    doc_freq = F.col("holders")
    toxic_freq = F.col("toxic")
    g_statistic = 2 * sum(
        g_test_cell(observed, doc_freq, size)
        + g_test_cell(size - observed, rows - doc_freq, size)
        for observed, size in (
            (toxic_freq, toxic_rows),
            (doc_freq - toxic_freq, rows - toxic_rows),
        )
    )
    term_stats, _ = checkpoint_with_metrics(
        sample.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("holders"), F.sum("toxic").alias("toxic"))
        .filter(doc_freq > 1)
        .withColumn("evidence", g_statistic),
        terms=F.count("*"),
    )
    significant = term_stats.filter(
        F.col("evidence") >= _SIGNIFICANCE_THRESHOLD
    ).orderBy(F.desc("evidence"), "term")
    frequent = term_stats.orderBy(F.desc("holders"), "term")
    selected = significant.take(config.telling_terms) + frequent.take(
        config.common_terms
    )
    return np.array(sorted({row["term"] for row in selected}), np.int64)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class _TermPresenceMatrix:
    """Binary document-term matrix, dense for frequent terms and sparse (COO) for rare ones."""

    def __init__(
        self, row_idx: np.ndarray, term_idx: np.ndarray, rows: int, terms: int
    ) -> None:
        self._frequent = np.bincount(term_idx, minlength=terms) > rows / 50
        is_sparse = ~self._frequent[term_idx]
        self._row = row_idx[is_sparse]
        self._term = term_idx[is_sparse]
        self._matrix = np.zeros((rows, self._frequent.sum()), np.float32)
        self._matrix[
            row_idx[~is_sparse], np.cumsum(self._frequent)[term_idx[~is_sparse]] - 1
        ] = 1

    def sum_by_row(self, term_values: np.ndarray) -> np.ndarray:
        sums = self._listed_sums(term_values, self._term, self._row, len(self._matrix))
        return sums + self._matrix @ term_values[self._frequent]

    def sum_by_term(self, row_values: np.ndarray) -> np.ndarray:
        sums = self._listed_sums(row_values, self._row, self._term, len(self._frequent))
        sums[self._frequent] = (row_values.T @ self._matrix).T
        return sums

    @staticmethod
    def _listed_sums(
        values: np.ndarray, src: np.ndarray, dst: np.ndarray, size: int
    ) -> np.ndarray:
        sums = [np.bincount(dst, column[src], size) for column in values.T]
        return np.column_stack(sums).astype(np.float32)


def _fit_logistic_regression(
    terms: np.ndarray,
    presence: _TermPresenceMatrix,
    labels: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise the L2-regularised logistic loss with full-batch Adam.

    Each feature is scaled by the log ratio of the term's frequencies in the two classes (Wang and
    Manning, 2012), so the most predictive terms are regularised least.
    """
    one_hot = np.stack([1 - labels, labels])
    class_sizes = one_hot.sum(axis=1)
    frequency = presence.sum_by_term(one_hot.T).T / class_sizes[:, None] + 1 / len(
        labels
    )
    scale = np.clip(np.abs(np.log(frequency[1] / frequency[0])) / 4, _MIN_SCALE, 1)[
        :, None
    ]
    sample_weights = (len(labels) / 2 / class_sizes) @ one_hot

    # Each term has one row: its weight followed by its factors. The bias is at theta[-1, 0].
    rng = np.random.default_rng(config.seed)
    theta = rng.normal(0, 0.05, (len(terms) + 1, 1 + config.factors)).astype(np.float32)

    def objective_and_gradient() -> tuple[float, np.ndarray]:
        scaled = theta[:-1] * scale
        scaled[:, 0] -= (scaled[:, 1:] ** 2).sum(axis=1) / 2
        sums = presence.sum_by_row(scaled)
        log_odds = theta[-1, 0] + sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2
        error = sample_weights * (_sigmoid(np.clip(log_odds, -30, 30)) - labels)
        sums[:, 0] = 1
        term_gradients = presence.sum_by_term(sums * error[:, None])
        term_gradients[:, 1:] -= scaled[:, 1:] * term_gradients[:, :1]
        gradient = penalties * theta
        gradient[:-1] += term_gradients * scale
        gradient[-1, 0] += error.sum()
        loss = sample_weights @ np.logaddexp(0, log_odds * (1 - 2 * labels))
        return float(loss + (penalties * theta**2).sum() / 2), gradient

    penalties = np.float32(config.penalty) * np.array(
        [1] + [10] * config.factors, np.float32
    )
    moment1 = np.zeros_like(theta)
    moment2 = np.zeros_like(theta)
    objectives: list[float] = []
    converged = False
    while not converged and len(objectives) < config.max_steps:
        objective, gradient = objective_and_gradient()
        objectives.append(objective)
        step = len(objectives)
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        lr = 0.2 / (1 + step / 50)
        theta -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-4)
        )
        converged = (
            step > 10 and np.ptp(objectives[-10:]) <= config.tolerance * objective
        )
    scaled = (theta[:-1] * scale).astype(np.float64)
    return ToxicityModel(
        terms, float(theta[-1, 0]), scaled[:, 0], scaled[:, 1:], len(objectives)
    )
