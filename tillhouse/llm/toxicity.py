"""Detect toxic passages as high-scoring segments of token log-odds.

1. Each token is scored by its log-odds of occurring in a toxic rather than a clean document, under
   a mixture of two Dirichlet priors: most tokens are neutral, a few are nearly always toxic. Word
   stems are scored too, so unseen inflections are recognised.
2. A single linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999).
3. A clean text of n tokens has about K n exp(-lambda s) segments that score s or more (Karlin and
   Altschul, 1990). This extreme-value distribution, fitted on clean examples, determines which
   passages are significant and adjusts their combined score for text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import pack_record, unpack_record
from tillhouse.llm.examples import sample_labelled_examples
from tillhouse.llm.quality_model import sigmoid
from tillhouse.llm.spans import (
    WORD_LIKE,
    Spans,
    TextBuffer,
    lists_per_text,
    window_hashes,
)
from tillhouse.llm.workers import cache_per_worker, with_computed_columns
from tillhouse.runtime.scratch import materialize

MAX_EXAMPLES = 20_000
SIGNIFICANCE = 0.05
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Prior: the fraction of stems that are toxic, and a toxic stem's (toxic, clean) pseudo-counts.
TOXIC_STEM_SHARE = 0.0005
TOXIC_STEM_COUNTS = (9.0, 1.0)
# Fraction of toxic tokens in a toxic passage. Adds a log(1 - density) penalty to every token score.
PASSAGE_DENSITY = 0.02

_FOLDS = 5
_WORD_END = " "
_WIDE_PUNCTUATION = "«»‹›“”„‘’…–—¡¿\u00a0"
# The extreme-value distribution is fitted to the segments that score above this threshold.
_TAIL_THRESHOLD = 1.0
_OUTPUT_SCHEMA = "n_tokens long, segments array<struct<start_byte: long, end_byte: long, score: double>>"


class Segment(NamedTuple):
    first: int
    stop: int
    score: float


@dataclass(frozen=True)
class Lexicon:
    """Stems associated with toxicity and their log-odds. All other stems are neutral.

    Row i of ``log_odds`` is fitted with fold i held out. The last row is fitted on all examples.
    """

    stems: pa.Array
    log_odds: np.ndarray

    def segments(self, texts: pa.Array, folds: pa.Array) -> list:
        """Return each text's token count and maximal segments, using the log-odds for its fold."""
        tokens, vocabulary, token_ids = _tokenize(texts)
        padded = np.pad(self.log_odds, [(0, 0), (0, 1)])
        stems = [
            vocabulary,
            *(pc.utf8_slice_codeunits(vocabulary, 0, n) for n in STEM_LENGTHS),
        ]
        stem_ids = (
            pc.index_in(pa.concat_arrays(stems), self.stems).fill_null(-1).to_numpy()
        )
        unique_folds, fold_index = np.unique(folds.to_numpy(), return_inverse=True)
        max_log_odds = padded[unique_folds][:, stem_ids.reshape(len(stems), -1)].max(
            axis=1
        )
        scores = max_log_odds[fold_index[tokens.owner], token_ids] + math.log1p(
            -PASSAGE_DENSITY
        )

        token_segments = [
            (start + first, start + stop, score)
            for start, end in _token_ranges(tokens, np.unique(tokens.owner[scores > 0]))
            for first, stop, score in find_maximal_segments(scores[start:end])
        ]
        first, stop, score = np.array(token_segments).reshape(-1, 3).T
        first, stop = first.astype(int), stop.astype(int)
        segments = pa.StructArray.from_arrays(
            [*tokens.byte_ranges(first, stop), score],
            ["start_byte", "end_byte", "score"],
        )
        return [
            tokens.counts,
            lists_per_text(tokens.owner[first], len(texts), segments),
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, the null distribution of segment scores, and a logistic calibration curve."""

    lexicon: Lexicon
    decay: float = 1.0
    log_rate: float = 0.0
    slope: float = 0.0
    intercept: float = -math.inf

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Fit on at most ``max_examples`` documents, joined to their ``label`` on ``doc_id``.

        Exact duplicates and most near-duplicates count once. Calibration uses out-of-fold scores.
        If either class has no examples, the model scores every text 0.
        """
        examples = _deduplicate_examples(
            sample_labelled_examples(docs, labels, max_examples)
        )
        word_counts = dict(
            examples.groupBy("label").agg(F.sum(F.size("words"))).collect()
        )
        if not (word_counts.get(0) and word_counts.get(1)):
            return cls(Lexicon(pa.array([], pa.string()), np.zeros((_FOLDS + 1, 0))))
        lexicon = _learn_lexicon(
            examples, word_counts[1] / (word_counts[0] + word_counts[1])
        )
        scored = materialize(_score_segments(examples, lexicon).drop("text", "words"))
        model = cls(lexicon, *_fit_tail(scored.where("label = 0")))
        calibration_rows = scored.select(model._evidence(), "label").collect()
        slope, intercept = _fit_logistic_regression(
            *np.array(sorted(calibration_rows)).T
        )
        return replace(model, slope=slope, intercept=intercept)

    def score(self, docs: DataFrame, significance: float = SIGNIFICANCE) -> DataFrame:
        """Add a full-text ``score`` in [0, 1], ``predicted`` (1 if score >= 0.5) and ``passages``.

        Passages are listed in text order with their UTF-8 byte range, ``score`` and ``p_value``:
        the probability that a clean text of the same length has a passage scoring at least as high.
        Passages with a p-value above ``significance`` are dropped. Null and empty texts get no
        passages and the minimum score.
        """
        scored = _score_segments(
            pack_record(docs, text=F.col("text"), fold=F.lit(_FOLDS)), self.lexicon
        )
        score = 1 / (1 + F.exp(-(self.slope * self._evidence() + self.intercept)))
        passages = F.transform(
            "segments",
            lambda segment: segment.withField(
                "p_value", -F.expm1(-F.exp(-self._surprise(segment)))
            ),
        )
        return unpack_record(
            scored.withColumn("score", score),
            score=F.col("score"),
            predicted=(F.col("score") >= 0.5).cast("int"),
            passages=F.filter(
                passages, lambda passage: passage["p_value"] <= significance
            ),
        )

    def _surprise(self, segment: Column) -> Column:
        """Return -log of the expected number of such segments in a clean text of the same length."""
        return self.decay * segment["score"] - self.log_rate - F.log("n_tokens")

    def _evidence(self) -> Column:
        """Return log1p of the summed -log E-values of the tail segments, each floored at 0."""
        tail = F.filter("segments", lambda segment: segment["score"] > _TAIL_THRESHOLD)
        normalized_scores = F.transform(
            tail, lambda segment: F.greatest(self._surprise(segment), F.lit(0))
        )
        return F.log1p(
            F.aggregate(normalized_scores, F.lit(0.0), lambda acc, x: acc + x)
        )


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo-Tompa), ordered by position.

    These are the top-scoring segment and, recursively, those to its left and right. Ties between
    nested segments go to the shorter one.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry holds its range, the prefix sums at both ends, and the index of the nearest earlier
    # entry with a lower starting prefix sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for first, start_sum, end_sum in zip(
        *(
            x.tolist()
            for x in (
                positive_idx,
                prefix_sums[positive_idx],
                prefix_sums[positive_idx + 1],
            )
        )
    ):
        stop, prev_idx = first + 1, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            first, _, start_sum, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, stop, start_sum, end_sum, prev_idx))
    return [
        Segment(first, stop, end_sum - start_sum)
        for first, stop, start_sum, end_sum, _ in stack
    ]


def stem_log_odds(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each stem's toxicity log-odds relative to the base rate from its class counts.

    A neutral stem occurs in toxic documents at the ``base_rate`` of all tokens. The posterior weighs
    this against the Dirichlet prior for toxic stems, so a few chance occurrences score near 0.
    """
    prior_toxic, prior_clean = TOXIC_STEM_COUNTS
    log_lik_toxic = _log_beta(n_toxic + prior_toxic, n_clean + prior_clean) - _log_beta(
        *TOXIC_STEM_COUNTS
    )
    log_lik_neutral = n_toxic * math.log(base_rate) + n_clean * math.log1p(-base_rate)
    posterior = sigmoid(log_lik_toxic - log_lik_neutral + _logit(TOXIC_STEM_SHARE))
    smoothed_rate = (n_toxic + prior_toxic) / (
        n_toxic + n_clean + prior_toxic + prior_clean
    )
    return _logit(posterior * smoothed_rate + (1 - posterior) * base_rate) - _logit(
        base_rate
    )


def _tokenize(texts: pa.Array) -> tuple[Spans, pa.Array, np.ndarray]:
    """Return token spans, the lowercase vocabulary with end-of-word markers, and token IDs."""
    tokens = TextBuffer(texts).runs(WORD_LIKE)
    raw_tokens, index = tokens.distinct()
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw_tokens.cast(pa.string())), _WIDE_PUNCTUATION
    )
    normalized = pc.binary_join_element_wise(
        normalized, _WORD_END, ""
    ).dictionary_encode()
    return tokens, normalized.dictionary, normalized.indices.to_numpy()[index]


def _token_ranges(tokens: Spans, text_indices: np.ndarray) -> Iterable[tuple[int, int]]:
    return zip(
        tokens.first[text_indices].tolist(), tokens.first[text_indices + 1].tolist()
    )


def _score_segments(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    get_lexicon = cache_per_worker(df.sparkSession, lambda: lexicon)
    text = F.make_valid_utf8("text")
    return with_computed_columns(
        df, _OUTPUT_SCHEMA, lambda *batch: get_lexicon().segments(*batch), text, "fold"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and token 5-gram MinHash, and add its distinct ``words``."""

    def extract_features(texts: pa.Array) -> list:
        tokens, vocabulary, token_ids = _tokenize(texts)
        vocab_size = max(1, len(vocabulary))
        text_indices, word_ids = np.divmod(
            np.unique(tokens.owner * vocab_size + token_ids), vocab_size
        )
        starts = tokens.window_starts(5)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        hashes = window_hashes(tokens.hashes(), 5)[starts].view(np.int64)
        np.minimum.at(min_hashes, tokens.owner[starts], hashes)
        words = lists_per_text(text_indices, len(texts), vocabulary.take(word_ids))
        return [words, pa.array(min_hashes, mask=tokens.counts < 5)]

    schema = "words array<string>, sketch long"
    with_features = with_computed_columns(
        examples, schema, extract_features, F.make_valid_utf8("text")
    )
    deduplicated = with_features.groupBy(
        "label", F.coalesce("sketch", F.xxhash64("text"))
    ).agg(F.min_by(F.struct("draw", "text", "words"), "draw").alias("example"))
    fold = F.pmod("example.draw", F.lit(_FOLDS)).alias("fold")
    return materialize(
        deduplicated.select("label", fold, "example.text", "example.words")
    )


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Fit the lexicon from stem counts by label and fold, counting each word once per document."""
    count_cols = {
        f"n_{label}_{fold}": (label, fold) for label in (0, 1) for fold in range(_FOLDS)
    }
    count_exprs = [
        F.expr(f"count_if(label = {label} AND fold = {fold}) AS {name}")
        for name, (label, fold) in count_cols.items()
    ]
    word_counts = (
        examples.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    stems = F.array_distinct(
        F.array("word", *(F.left("word", F.lit(n)) for n in STEM_LENGTHS))
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    stem_counts = (
        word_counts.withColumn("stem", F.explode(stems)).groupBy("stem").agg(*sum_exprs)
    )
    n_clean, n_toxic = (
        sum(F.col(f"n_{label}_{fold}") for fold in range(_FOLDS)) for label in (0, 1)
    )
    toxic_stems = stem_counts.where(
        (n_toxic > 1) & (n_toxic * (1 - base_rate) > 4 * n_clean * base_rate)
    )

    table = toxic_stems.toArrow()
    fold_counts = np.array([table[name].to_numpy() for name in count_cols]).reshape(
        2, _FOLDS, len(table)
    )
    held_out_counts = np.pad(fold_counts, [(0, 0), (0, 1), (0, 0)])
    n_train_clean, n_train_toxic = (
        fold_counts.sum(axis=1, keepdims=True) - held_out_counts
    )
    stems = table["stem"].combine_chunks().cast(pa.string())
    return Lexicon(stems, stem_log_odds(n_train_toxic, n_train_clean, base_rate))


def _fit_tail(clean_examples: DataFrame) -> tuple[float, float]:
    """Estimate lambda and log K by peaks over threshold. A pseudo-observation keeps both defined."""
    excesses = F.expr(f"transform(segments.score, score -> score - {_TAIL_THRESHOLD})")
    peaks = clean_examples.select(
        "n_tokens", F.filter(excesses, lambda excess: excess > 0).alias("peaks")
    )
    rows = peaks.collect()
    n_tokens = sum(row.n_tokens for row in rows)
    n_peaks = sum(len(row.peaks) for row in rows)
    decay = (n_peaks + 1) / (math.fsum(peak for row in rows for peak in row.peaks) + 1)
    return decay, math.log((n_peaks + 1) / n_tokens) + decay * _TAIL_THRESHOLD


def _fit_logistic_regression(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return the fitted slope and intercept, using L2 regularization to handle separable classes."""
    features = np.column_stack([evidence, np.ones(len(labels))])
    l2_penalty = 0.1
    weights = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * weights
        )
    return weights.tolist()


def _log_beta(a, b):
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def _logit(rate):
    return np.log(rate / (1 - rate))
