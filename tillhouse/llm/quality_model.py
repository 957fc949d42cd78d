"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Each feature has a linear weight and a low-rank latent vector, and pairwise interactions are dot
products of these vectors. The interaction term equals (square of sums - sum of squares) / 2, so
scoring is linear in the number of features. See Rendle, "Factorization Machines" (2010). Feature
extraction and scoring run on executors; only training, on a bounded sample, runs on the driver.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import pack_record, unpack_record
from tillhouse.llm.examples import sample_labelled_examples
from tillhouse.llm.spans import (
    WHITESPACE,
    NOT_WHITESPACE,
    TextBuffer,
    byte_class,
    lists_per_text,
)
from tillhouse.llm.text_statistics import (
    SYMBOLS,
    count_duplicate_lines,
    count_repeated_words,
)
from tillhouse.llm.workers import cache_per_worker, with_computed_columns

MAX_EXAMPLES = 10_000
RANK = 8
WORD_SLOTS = 1 << 17
METADATA_SLOTS = 1 << 12

# The fraction of a text's bytes in each of these classes is used as a structural feature.
_BYTE_CLASSES = [
    WHITESPACE,
    SYMBOLS,
    byte_class(string.ascii_uppercase.encode()),
    byte_class(string.digits.encode()),
    byte_class(string.punctuation.encode()),
    byte_class(b".,;:"),
    byte_class(b"!?"),
]
_LINE_FEED = byte_class(b"\n")
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_TOTAL_SLOTS = _NUM_STATISTICS + METADATA_SLOTS + WORD_SLOTS

_TRAINING_STEPS = 400
_BATCH_SIZE = 64
_LEARNING_RATE = 0.2
_WEIGHT_PENALTY = 0.002
_FACTOR_PENALTY = 0.2
# Prevent extreme z-scores at inference for features that are nearly constant in training.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 4.0


class SparseFeatures(NamedTuple):
    """Features of ``size`` texts in COO format: row (``owner``), column (``slots``) and value."""

    size: int
    owner: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, self.size)


@dataclass
class FactorisationMachine:
    """Model parameters indexed by feature slot. ``factors`` has one row per latent dimension."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return sigmoid(self.margins(self.standardised(features))[0])

    def margins(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds, plus its factor sums for reuse in the gradient."""
        _, _, slots, values = features
        terms = self.factors.take(slots, axis=1) * values
        sums = np.array([features.totals(dimension) for dimension in terms])
        pairwise = (
            np.square(sums).sum(axis=0) - features.totals(np.square(terms).sum(axis=0))
        ) / 2
        return (
            self.bias + features.totals(self.weights[slots] * values) + pairwise,
            sums,
        )

    def standardised(self, features: SparseFeatures) -> SparseFeatures:
        values = features.values.astype(float)
        dense_indices = np.flatnonzero(features.slots < _NUM_STATISTICS)
        slots = features.slots[dense_indices]
        z_scores = (values[dense_indices] - self.centre[slots]) / self.spread[slots]
        values[dense_indices] = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE)
        return features._replace(values=values)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the column expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        max_examples: int = MAX_EXAMPLES,
        rank: int = RANK,
    ) -> QualityModel:
        """Train on at most ``max_examples`` documents, matched to their ``label`` by ``doc_id``.

        Metadata columns are categorical, with null as its own category. Training is deterministic
        regardless of input partitioning. With no training examples, every score is 0.5.
        """
        examples = sample_labelled_examples(
            docs, labels, max_examples, metadata=_hash_metadata_to_slots(metadata)
        )
        schema = "slots array<int>, values array<float>"
        features = with_computed_columns(
            examples, schema, _extract_feature_lists, "text", "metadata"
        )
        table = (
            features.select("draw", "label", "slots", "values")
            .toArrow()
            .sort_by("draw")
        )
        columns = (
            table[name].combine_chunks() for name in ("slots", "values", "label")
        )
        return cls(_train(*columns, rank), metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a full-text ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= 0.5``.

        Null text is scored as an empty string.
        """
        score = F.col("score")
        return unpack_record(
            self._scored(docs), score=score, predicted=(score >= 0.5).cast("int")
        )

    def keep(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``min_score``, without adding columns."""
        return unpack_record(self._scored(docs).where(F.col("score") >= min_score))

    def _scored(self, docs: DataFrame) -> DataFrame:
        model = self.machine
        get_model = cache_per_worker(docs.sparkSession, lambda: model)

        def score_batch(texts: pa.Array, metadata: pa.ListArray) -> list[np.ndarray]:
            return [get_model().probabilities(extract_features(texts, metadata))]

        packed = pack_record(
            docs, text=F.col("text"), metadata=_hash_metadata_to_slots(self.metadata)
        )
        return with_computed_columns(
            packed, "score double", score_batch, "text", "metadata"
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def extract_features(batch: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
    """Extract structural statistics, metadata indicators and square-root term frequencies."""
    texts = TextBuffer(batch)
    words = TextBuffer(pc.ascii_lower(batch)).runs(NOT_WHITESPACE)
    hashes = words.hashes()
    word_slots = (hashes % np.uint64(WORD_SLOTS)).view(np.int64)
    word_keys, counts = np.unique(
        words.owner * WORD_SLOTS + word_slots, return_counts=True
    )
    word_rows, word_slots = np.divmod(word_keys, WORD_SLOTS)

    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    n_words = np.maximum(words.counts, 1)
    n_lines = texts.count(_LINE_FEED) + 1
    bigrams = words.window_starts(2)
    statistics = [
        *(texts.count(class_table) / n_bytes for class_table in _BYTE_CLASSES),
        np.log(n_words) / 10,
        np.log(n_bytes / n_words) / 10,
        np.log(n_words / n_lines) / 10,
        np.bincount(word_rows, minlength=len(texts)) / n_words,
        words.count_per_text(bigrams[hashes[bigrams] == hashes[bigrams + 1]]) / n_words,
        count_repeated_words(words) / n_words,
        count_duplicate_lines(words) / n_lines,
    ]
    statistic_slots, statistic_rows = np.indices((_NUM_STATISTICS, len(texts))).reshape(
        2, -1
    )
    metadata_slots = metadata.flatten().to_numpy()
    return SparseFeatures(
        len(texts),
        np.concatenate([statistic_rows, pc.list_parent_indices(metadata), word_rows]),
        np.concatenate(
            [
                statistic_slots,
                _NUM_STATISTICS + metadata_slots,
                _TOTAL_SLOTS - WORD_SLOTS + word_slots,
            ]
        ),
        np.concatenate(
            [
                *statistics,
                np.ones(len(metadata_slots)),
                np.sqrt(counts / n_words[word_rows]),
            ]
        ),
    )


def _hash_metadata_to_slots(metadata: Sequence[Column | str]) -> Column:
    hashes = (F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata))
    return F.array(*(F.pmod(value, F.lit(METADATA_SLOTS)) for value in hashes)).cast(
        "array<int>"
    )


def _extract_feature_lists(
    texts: pa.Array, metadata: pa.ListArray
) -> list[pa.ListArray]:
    n_texts, rows, slots, values = extract_features(texts, metadata)
    order = np.argsort(rows, kind="stable")
    return [
        lists_per_text(rows[order], n_texts, column[order])
        for column in (slots, values)
    ]


def _features_from_lists(slots: pa.ListArray, values: pa.ListArray) -> SparseFeatures:
    rows = pc.list_parent_indices(slots).to_numpy()
    flat_slots = slots.flatten().to_numpy().astype(np.int64)
    return SparseFeatures(len(slots), rows, flat_slots, values.flatten().to_numpy())


def _train(
    slots: pa.ListArray, values: pa.ListArray, labels: pa.Array, rank: int
) -> FactorisationMachine:
    """Minimise logistic loss with mini-batch AdaGrad, updating only each batch's active slots."""
    rng = np.random.default_rng(0)
    # Row 0 holds the weights and the remaining rows the factors, so one update loop covers both.
    parameters = np.zeros((1 + rank, _TOTAL_SLOTS))
    model = FactorisationMachine(
        0.0,
        parameters[0],
        parameters[1:],
        np.zeros(_NUM_STATISTICS),
        np.ones(_NUM_STATISTICS),
    )
    if not len(labels):
        return model
    statistics = (
        pc.list_slice(values, 0, _NUM_STATISTICS)
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    model.centre = statistics.mean(axis=0)
    model.spread = np.maximum(statistics.std(axis=0), _MIN_STDDEV)
    seen_slots = slots.flatten().unique().to_numpy()
    model.factors[:, seen_slots] = rng.normal(0, 0.05, (rank, len(seen_slots)))

    penalties = [_WEIGHT_PENALTY] + [_FACTOR_PENALTY] * rank
    grad_sq_sums = np.ones_like(parameters)
    bias_grad_sq_sum = 1.0
    for batch_rows in np.resize(
        rng.permutation(len(labels)), (_TRAINING_STEPS, _BATCH_SIZE)
    ):
        features = model.standardised(
            _features_from_lists(slots.take(batch_rows), values.take(batch_rows))
        )
        margins, sums = model.margins(features)
        errors = sigmoid(margins) - labels.to_numpy()[batch_rows]
        active_slots, gradients = _compute_gradient(model, features, sums, errors)
        for row, grad_sq_sum, grad, penalty in zip(
            parameters, grad_sq_sums, gradients, penalties
        ):
            grad = grad + penalty * row[active_slots]
            grad_sq_sum[active_slots] += np.square(grad)
            row[active_slots] -= (
                _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[active_slots])
            )
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return model


def _compute_gradient(
    model: FactorisationMachine,
    features: SparseFeatures,
    sums: np.ndarray,
    errors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active slots and the loss gradients for their weights and factors."""
    _, rows, slots, values = features
    weight_grad = errors[rows] * values
    other_factor_sums = (
        sums.take(rows, axis=1) - model.factors.take(slots, axis=1) * values
    )
    active_slots, inverse = np.unique(slots, return_inverse=True)
    gradients = [weight_grad, *(other_factor_sums * weight_grad)]
    return active_slots, np.array([np.bincount(inverse, grad) for grad in gradients])
