import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, frame
from tillhouse.llm.examples import sample_labelled_examples
from tillhouse.llm.jobs import read_table, score_quality, score_toxicity
from tillhouse.llm.quality_model import (
    FactorisationMachine,
    SparseFeatures,
    QualityModel,
)
from tillhouse.llm.toxicity import ToxicityModel, find_maximal_segments

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("job", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")]
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, tmp_path, job, label
):
    scored_df = job(spark, corpus_dir)
    labels = read_table(spark, corpus_dir, "labels")
    joined_df = labels.join(scored_df, "doc_id")
    accuracy_expr = F.avg((F.col(label) == F.col("predicted")).cast("int"))
    accuracy = dict(
        joined_df.where("held_out").groupBy(label).agg(accuracy_expr).collect()
    )
    assert min(accuracy[0], accuracy[1]) >= 0.8 and accuracy[0] + accuracy[1] >= 1.8

    flipped_df = joined_df.withColumn(
        label, F.expr(f"if(held_out, 1 - {label}, {label})")
    )
    flipped_df.select(*labels.columns).write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_doc_id(job(spark, str(tmp_path)), "score") == collect_by_doc_id(
        scored_df, "score"
    )


def test_sampling_respects_limits_and_skips_invalid_or_conflicting_labels(spark):
    rows = [(n, "ten bytes!", None) for n in range(30)] + [
        (0, "a", None),
        (None, "b", None),
    ]
    docs = frame(spark, rows, DOCUMENTS_SCHEMA)
    dirty_labels = frame(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (99, 1)],
        LABELS_SCHEMA,
    )
    assert_rows_equal(
        sample_labelled_examples(docs, dirty_labels, 10).select("text", "label"),
        [("a", 1)],
    )
    labels = frame(spark, [(n, n % 2) for n in range(1, 30)], LABELS_SCHEMA)
    assert sample_labelled_examples(docs, labels, 10).count() == 10
    assert sample_labelled_examples(docs, labels, 10, max_bytes=40).count() == 4


def test_factorisation_machine_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(4, 9))
    values = rng.random(5)
    indices = np.array([0, 2, 3, 7, 8])
    model = FactorisationMachine(0.5, weights, factors, None, None)
    pairwise_sum = sum(
        factors[:, indices[i]] @ factors[:, indices[j]] * values[i] * values[j]
        for i, j in combinations(range(5), 2)
    )
    margins, _ = model.margins(SparseFeatures(2, np.zeros(5, int), indices, values))
    assert margins == pytest.approx(
        [0.5 + weights[indices] @ values + pairwise_sum, 0.5]
    )


def test_quality_model_learns_word_metadata_interactions(spark):
    cases = [(word, source) for word in ("aa", "bb") for source in ("one", None)] * 20
    docs = frame(spark, [(n, *case) for n, case in enumerate(cases)], DOCUMENTS_SCHEMA)
    expected = [int((word == "aa") == (source == "one")) for word, source in cases]
    model = QualityModel.fit(
        docs, frame(spark, list(enumerate(expected)), LABELS_SCHEMA), ["source"]
    )
    assert collect_by_doc_id(model.score(docs), "predicted") == expected
    assert model.keep(docs).columns == docs.columns and model.keep(docs).count() == 40


def test_quality_model_scores_full_text(spark):
    texts = [
        generate_text(n, 80) if n % 2 else generate_text(n, 80).replace(" ", "### ")
        for n in range(60)
    ]
    labels = frame(spark, [(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    model = QualityModel.fit(documents(spark, texts), labels)
    noisy_tail_text = LONG_TEXT[:50_000] + LONG_TEXT.replace(" ", "### ")
    scores = collect_by_doc_id(
        model.score(documents(spark, [LONG_TEXT, noisy_tail_text, None, ""])), "score"
    )
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] == scores[3] <= 1


def test_models_return_constant_score_without_training_examples(spark):
    docs = documents(spark, ["some words", None])
    labels = frame(spark, [], LABELS_SCHEMA)
    assert collect_by_doc_id(QualityModel.fit(docs, labels).score(docs), "score") == [
        0.5,
        0.5,
    ]
    assert collect_by_doc_id(ToxicityModel.fit(docs, labels).score(docs), "score") == [
        0.0,
        0.0,
    ]


def reference_maximal_segments(scores, start, stop):
    ranges = combinations(range(start, stop + 1), 2)
    best = max(((sum(scores[a:b]), a - b, a, b) for a, b in ranges), default=(0,))
    if best[0] <= 0:
        return []
    score, _, first, end = best
    return [
        *reference_maximal_segments(scores, start, first),
        (first, end, score),
        *reference_maximal_segments(scores, end, stop),
    ]


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_finds_toxic_passages_at_any_position(spark):
    # Synthetic words with the stem "grawl" are placeholders for insults.
    rng = random.Random(4)

    def generate_toxic_passage():
        return " ba ".join(f"grawl{suffix}" for suffix in rng.sample("abcdefghij", 4))

    texts = [
        f"{generate_text(n, 100)} {'' if n % 4 else generate_toxic_passage()}"
        for n in range(200)
    ]
    labels = frame(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA)
    model = ToxicityModel.fit(documents(spark, texts), labels)

    unseen_passage = "GRAWLIX de Grawlé ki grawlest"
    last_passage = generate_toxic_passage()
    long_text = f"é {unseen_passage} {LONG_TEXT} {last_passage}!"
    scored_df = model.score(documents(spark, [long_text, LONG_TEXT, "", None]))
    (predicted, passages), *clean_results = collect_by_doc_id(
        scored_df, "predicted", "passages"
    )
    passage_texts = [
        long_text.encode()[span.start_byte : span.end_byte].decode()
        for span in passages
    ]
    assert (predicted, passage_texts) == (1, [unseen_passage, last_passage])
    assert clean_results == [(0, [])] * 3
