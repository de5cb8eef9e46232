"""Rank documents by quality with a Bradley-Terry model.

A document's strength is a linear function of its text features, and one document is preferred to
another with probability ``sigmoid(strength - other_strength)``. The weights minimize the logistic
loss on pairwise feature differences. Good documents are preferred to bad ones, and both to garbled
copies of good ones. These synthetic negatives are needed because labels rarely cover gibberish.

Pairwise training only determines a ranking, so the rejection threshold is set at a quantile of all
documents' strengths.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.llm.batches import to_binary_array, flatten_bytes, slice_batches
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    key_columns,
    pack_rows_with_key,
    sanitize_text,
)
from covershift.llm.text_features import (
    NGRAM_SCALE,
    N_NGRAM_FEATURES,
    N_SURFACE_FEATURES,
    Features,
    extract_text_features,
)
from covershift.operators.skew import balanced_join
from covershift.session import materialize

STEPS_PER_UNIT = 64
# Margin, in standard errors, around the fraction of bad documents estimated from the labels.
SHARE_ERRORS = 3

_N_RAMPS = 6
# Norm of a text's buckets for each n-gram type, chosen to match the scale of the ramp features.
_GRAM_LENGTH = 2
_BAD, _GOOD, _GARBLED = range(3)
_SGD_BATCH_SIZE = 64
_SGD_STEPS = 400


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class RankingModel:
    """Linear model over piecewise-linear surface features and n-gram buckets.

    Each surface feature is split into separately weighted ramps, so its effect can be nonlinear.
    """

    low: np.ndarray
    span: np.ndarray
    weights: np.ndarray

    def inputs(self, features: Features) -> np.ndarray:
        """Build the input matrix: ramp-encoded surface features, then scaled n-gram buckets."""
        scaled = ((features.surface - self.low) / self.span * _N_RAMPS)[:, :, None]
        ramps = np.clip(scaled - np.arange(_N_RAMPS), 0, 1).reshape(
            -1, N_SURFACE_FEATURES * _N_RAMPS
        )
        ngrams = features.grams * np.float32(_GRAM_LENGTH / NGRAM_SCALE)
        return np.hstack([ramps, ngrams], dtype=np.float32)

    def strength(self) -> Column:
        """Compute each row's strength from ``text`` alone, treating null as empty."""

        @F.arrow_udf("double")
        def predict_strength(texts: pa.Array) -> pa.Array:
            chunks = (
                (self.inputs(f) * self.weights).sum(axis=1)
                for f in extract_text_features(texts)
            )
            return pa.array(np.concatenate([np.empty(0), *chunks]))

        return predict_strength(sanitize_text())


@dataclass(frozen=True)
class RankedCorpus:
    """Per-document ``strengths``, of which the fraction ``quantile`` is below ``threshold``."""

    ranking: RankingModel
    strengths: DataFrame
    threshold: float
    quantile: float

    def scores(self, cutoff: float = 0.3) -> DataFrame:
        """Return each ``doc_id`` and a ``score`` in [0, 1]; the threshold maps to ``cutoff``."""
        log_odds = F.col("strength") - self.threshold + math.log(cutoff / (1 - cutoff))
        return self.strengths.select(
            "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score")
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Drop rows ranked below the threshold, preserving all columns and duplicates."""
        rejected = self.strengths.where(F.col("strength") < self.threshold).select(
            *DOC_KEY_COLUMNS
        )
        return (
            pack_rows_with_key(docs)
            .join(rejected.distinct(), DOC_KEY_COLUMNS, "left_anti")
            .select("row.*")
        )


def fit_pairwise_weights(
    sample_batch: Callable[[], np.ndarray], penalty: float
) -> np.ndarray:
    """Minimize the L2-regularized mean logistic loss on sampled ``preferred - other`` rows.

    Uses SGD with momentum and averages the weights over the second half of the steps.
    """
    first_batch = sample_batch()
    learning_rate = 1 / (np.square(first_batch).sum(axis=1).mean() + penalty)
    weights, velocity, weight_sum = np.zeros(
        (3, first_batch.shape[1]), first_batch.dtype
    )
    for step in range(_SGD_STEPS):
        differences = sample_batch()
        residuals = _sigmoid(-(differences @ weights))
        velocity = (
            0.9 * velocity
            + residuals @ differences / len(differences)
            - penalty * weights
        )
        weights += learning_rate * velocity
        if 2 * step >= _SGD_STEPS:
            weight_sum += weights
    return weight_sum / (_SGD_STEPS // 2)


def _garble_text(text: str) -> str:
    """Garble ``text`` by substitution cipher, reversal or both, keeping its surface statistics."""
    rng = Random(text)
    letters = string.ascii_lowercase
    is_ciphered, step = rng.choice([(True, 1), (False, -1), (True, -1)])
    substitutes = "".join(rng.sample(letters, len(letters))) if is_ciphered else letters
    table = bytes.maketrans(
        *(f"{chars}{chars.upper()}".encode() for chars in (letters, substitutes))
    )
    return text.encode().translate(table).decode()[::step]


def _resolve_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", F.col("quality").cast("int"))
        .where(F.col("quality").isin(_BAD, _GOOD))
        .groupBy("doc_id")
        .agg(
            F.when(F.min("quality") == F.max("quality"), F.min("quality")).alias(
                "quality"
            )
        )
        .dropna()
    )


def _sample_training_features(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> list[Features]:
    """Featurize up to ``limit`` documents per label, returning bad, good and garbled good sets."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bad, good = (
                batch["text"].filter(batch["quality"].to_numpy() == q) for q in (0, 1)
            )
            garbled = pa.array(map(_garble_text, good.to_pylist()), pa.string())
            for kind, texts in enumerate([bad, good, garbled]):
                for features in extract_text_features(texts):
                    offsets = np.arange(len(features.grams) + 1)
                    columns = [
                        to_binary_array(matrix.ravel(), offsets * matrix.shape[1])
                        for matrix in features
                    ]
                    yield pa.record_batch(
                        [pa.repeat(kind, offsets[-1]), *columns], names
                    )

    label_counts = dict(labels.groupBy("quality").count().collect())
    names = ["kind", *Features._fields]
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) / 2**52
    # Downsample first so the top-k does not collect ``limit`` rows from every partition.
    bad, good = (
        labels.where(
            (F.col("quality") == quality)
            & (sample_key < 2 * limit / label_counts.get(quality, 1))
        )
        .orderBy(sample_key, "doc_id")
        .limit(limit)
        for quality in (_BAD, _GOOD)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sampled = texts.join(F.broadcast(bad.union(good)), "doc_id").groupBy(
        "doc_id", "quality"
    )
    schema = "kind bigint, surface binary, grams binary"
    featurized = materialize(
        sampled.agg(F.min("text").alias("text")).mapInArrow(featurize, schema)
    )

    def collect_features(kind: int) -> Features:
        table = featurized.where(F.col("kind") == kind).drop("kind").toArrow()
        table = table.sort_by([(name, "ascending") for name in Features._fields])
        surface, ngrams = (
            flatten_bytes(column.combine_chunks())[0] for column in table.columns
        )
        return Features(
            surface.view(np.float32).reshape(-1, N_SURFACE_FEATURES),
            ngrams.reshape(-1, N_NGRAM_FEATURES),
        )

    return [*map(collect_features, (_BAD, _GOOD, _GARBLED))]


def fit_ranking(
    bad: Features, good: Features, garbled: Features, seed: int = 0
) -> RankingModel:
    """Fit a ranking model on random pairs of examples from different classes."""
    zero_weights = np.zeros(
        N_SURFACE_FEATURES * _N_RAMPS + N_NGRAM_FEATURES, np.float32
    )
    if not (min_class_size := min(len(bad.grams), len(good.grams))):
        return RankingModel(
            np.zeros(N_SURFACE_FEATURES), np.ones(N_SURFACE_FEATURES), zero_weights
        )
    low, high = np.quantile(
        np.vstack([bad.surface, good.surface]), [0.005, 0.995], axis=0
    )
    model = RankingModel(low, np.maximum(high - low, 0.01), zero_weights)
    rng = np.random.default_rng(seed)

    def sample_inputs(examples: Features) -> np.ndarray:
        rows = rng.integers(len(examples.grams), size=_SGD_BATCH_SIZE)
        return model.inputs(Features(examples.surface[rows], examples.grams[rows]))

    def sample_batch() -> np.ndarray:
        x_good, x_bad, x_garbled = map(sample_inputs, (good, bad, garbled))
        # Use just enough bad/garbled pairs that a threshold rejecting bad text rejects garbled too.
        return np.vstack(
            [
                x_good - x_bad,
                x_good - x_garbled,
                (x_bad - x_garbled)[: _SGD_BATCH_SIZE // 8],
            ]
        )

    return replace(
        model, weights=fit_pairwise_weights(sample_batch, penalty=0.1 / min_class_size)
    )


def estimate_rejection_rate(histogram: np.ndarray, cutoff: float) -> float:
    """Estimate the fraction to reject from an ascending histogram of (bin, total, bad, good).

    Picks the lowest-cost rate within the margin of error around the fraction of bad labels.
    Rejecting a good document costs ``1 - cutoff`` and keeping a bad one costs ``cutoff``. Ties are
    broken by the widest gap in strength.
    """
    cum_total, cum_bad, cum_good = np.vstack(
        [np.zeros(3), np.cumsum(histogram[:, 1:], axis=0)]
    ).T
    n_labels = max(cum_bad[-1] + cum_good[-1], 1)
    bad_rate = cum_bad[-1] / n_labels
    deviations = np.abs(cum_total / cum_total[-1] - bad_rate)
    margin = max(
        SHARE_ERRORS * math.sqrt(bad_rate * (1 - bad_rate) / n_labels), deviations.min()
    )
    gaps = np.pad(np.diff(histogram[:, 0]), 1)
    best = np.lexsort(
        [-gaps, (1 - cutoff) * cum_good - cutoff * cum_bad, deviations > margin]
    )[0]
    return float(cum_total[best] / cum_total[-1])


def score_at_quantile(histogram: np.ndarray, quantile: float) -> tuple[float, float]:
    """Return the strength at ``quantile`` of the histogram and the actual fraction below it."""
    bins = histogram[:, 0]
    cdf = np.append(0, np.cumsum(histogram[:, 1])) / histogram[:, 1].sum()
    edges = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
    )
    edge_index = np.searchsorted(cdf, quantile, side="right") - 1
    return float(edges[edge_index] / STEPS_PER_UNIT), float(cdf[edge_index])


def rank_corpus(
    docs: DataFrame,
    labels: DataFrame,
    cutoff: float = 0.3,
    quantile: float | None = None,
    max_examples: int = 8000,
    seed: int = 0,
) -> RankedCorpus:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1), rank all texts and set a threshold.

    The weights are fitted on at most ``max_examples`` documents per label. Each text is then scored
    once, without truncation. The threshold is set at ``quantile`` of all strengths, which defaults
    to ``estimate_rejection_rate``. Strengths are binned at 1/64; ties at the threshold are kept.

    Null, unmatched and conflicting labels are ignored, and duplicate labels count once. If several
    texts share an id, the lexicographically smallest is used for training. Without both a good and
    a bad example, all documents tie and are kept unless every label is bad. Null texts are treated
    as empty, duplicate rows rank equally, other columns are ignored, and an empty table gives an
    empty ranking.
    """
    valid_labels = materialize(
        _resolve_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    )
    model = fit_ranking(
        *_sample_training_features(docs, valid_labels, max_examples, seed), seed
    )
    strength = model.strength().alias("strength")
    strengths = materialize(docs.select("doc_id", *key_columns(), strength))
    # Model inputs are bounded, so the bin count is bounded by the weights, not by the data size.
    histogram = (
        balanced_join(strengths, valid_labels, ["doc_id"], DOC_KEY_COLUMNS, "left")
        .groupBy(F.floor(F.col("strength") * STEPS_PER_UNIT))
        .agg(
            F.count("*"),
            *[F.count_if(F.col("quality") == label) for label in (_BAD, _GOOD)],
        )
        .collect()
    )
    if not histogram:
        return RankedCorpus(model, strengths, 0.0, 0.0)
    histogram = np.array(sorted(histogram))
    quantile = (
        estimate_rejection_rate(histogram, cutoff) if quantile is None else quantile
    )
    return RankedCorpus(model, strengths, *score_at_quantile(histogram, quantile))
