"""Test column-adding operators on nulls, duplicates, column name collisions and empty input."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame
from tillhouse.llm import jobs
from tillhouse.llm.byte_bpe import encode_texts
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.line_frequency import remove_frequent_lines
from tillhouse.llm.quality_model import QualityModel
from tillhouse.llm.sharding import shuffle_into_shards
from tillhouse.llm.simhash import with_fingerprints
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.llm.text_statistics import with_text_statistics
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import ToxicityModel

INTERNAL_COLUMN_NAMES = (
    "record computed document row kind bucket key position fold metadata a.b".split()
)


def make_labels(docs):
    labels = [(3, 0), (4, 1), (5, None), (None, 1)]
    return frame(docs.sparkSession, labels, "doc_id long, label int")


def make_benchmark(docs):
    return frame(docs.sparkSession, [(1, "two words")], "item_id long, text string")


OPERATORS = {
    "n_words": with_text_statistics,
    "depleted": remove_frequent_lines,
    "replacements": lambda docs: replace_personal_data(docs, "key"),
    "spans": lambda docs: find_contamination(docs, make_benchmark(docs)),
    "n_tokens": lambda docs: count_tokens(
        docs, jobs.tokenizer_file(jobs.COUNTING_TOKENIZER)
    ),
    "slot": lambda docs: shuffle_into_shards(docs, 3),
    "score": lambda docs: QualityModel.fit(docs, make_labels(docs), ["source"]).score(
        docs
    ),
    "passages": lambda docs: ToxicityModel.fit(docs, make_labels(docs)).score(docs),
    "token_ids": lambda docs: encode_texts(
        docs, jobs.tokenizer_file(jobs.ENCODING_RANKS)
    ),
    "fingerprint": with_fingerprints,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_preserves_rows_and_columns_and_adds_result(spark, result):
    # The email address is fictitious.
    duplicate_row = (20, generate_text(1, 30) + " kim@example.com", None)
    rows = [(n, text, "host") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        duplicate_row,
        duplicate_row,
        (20, "another text", None),
        (None, None, None),
        (None, "x", "y"),
    ]
    colliding_columns = {
        name: F.lit(name) for name in [*INTERNAL_COLUMN_NAMES, result.upper()]
    }
    docs = frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(colliding_columns)

    output_df = OPERATORS[result](docs)

    assert [name.lower() for name in output_df.columns].count(result) == 1
    output_rows = output_df.collect()
    assert sorted(str(row.doc_id) for row in output_rows) == sorted(
        str(row[0]) for row in rows
    )
    assert all(row[result] not in (None, result.upper()) for row in output_rows)
    assert all(
        row[name] == name for row in output_rows for name in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(spark, result):
    output_df = OPERATORS[result](documents(spark, []))
    assert result in output_df.columns
    assert output_df.collect() == []
