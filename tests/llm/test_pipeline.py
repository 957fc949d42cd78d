import hashlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import frame
from tillhouse.llm.byte_bpe import decode_tokens
from tillhouse.llm.jobs import (
    ENCODING_RANKS,
    read_table,
    report_contamination,
    tokenizer_file,
)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, corpus_dir, tmp_path
):
    docs, labels, benchmark = (
        read_table(spark, corpus_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    uncontaminated_df = report_contamination(spark, corpus_dir).where(
        "NOT contaminated AND n_words > 300"
    )
    high_quality_df = docs.join(labels.where("quality = 1"), "doc_id").join(
        uncontaminated_df, "doc_id"
    )
    high_quality_df = high_quality_df.where("text NOT RLIKE '[0-9]'")
    # Reversing the word order of a high-quality text gives a new one with the same words and structure.
    clean_texts = [
        " ".join(text.split(" ")[::-1])
        for text in collect_by_doc_id(high_quality_df, "text")
    ]
    # The email address is fictitious.
    injected_texts = {
        "clean": clean_texts[0],
        "junk": clean_texts[1].replace(" ", "### "),
        "copy": clean_texts[0] + " ",
        "leak": f"{clean_texts[2]} {benchmark.first().text}",
        "private": f"{clean_texts[3]} kim.42@mail.example.com",
    }
    ids = {name: 10**6 + n for n, name in enumerate(injected_texts)}
    rows = [
        (ids[name], text, "en", "new", len(text))
        for name, text in injected_texts.items()
    ]
    docs.union(frame(spark, rows, docs.schema)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    decoded_rows = decode_tokens(
        run(spark, str(tmp_path)), tokenizer_file(ENCODING_RANKS)
    ).collect()

    assert all(
        hashlib.sha256(row.decoded).hexdigest() == row.decoded_sha256
        for row in decoded_rows
    )
    texts = {row.doc_id: row.decoded.decode() for row in decoded_rows}
    assert [name for name in injected_texts if ids[name] in texts] == [
        "clean",
        "private",
    ]
    assert texts[ids["clean"]] == clean_texts[0]
    assert (
        texts[ids["private"]].startswith(clean_texts[3])
        and "kim.42" not in texts[ids["private"]]
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, data_dir, name, stage
):
    colliding_columns = (
        "record score fingerprint spans contaminated replacements token_ids".split()
    )
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, LONG_TEXT, "call 555-010-0199"], source=None
    )
    docs = docs.union(docs).withColumns(
        {column: F.lit(column) for column in colliding_columns}
    )
    source_dir = str(data_dir / "sf0.001")

    result_df = stage(spark, docs, source_dir)

    rows = result_df.collect()
    ids = sorted(row.doc_id for row in rows)
    if name == "simhash_near_dedup":
        assert ids == [0, *range(3, 12)]
    elif name == "quality_classifier":
        assert ids[::2] == ids[1::2]
    else:
        assert ids == sorted([*range(12)] * 2)
    if name != STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes
        assert all(
            row[column] == column for row in rows for column in colliding_columns
        )
    assert stage(spark, docs.where("false"), source_dir).collect() == []
