"""Corpus jobs that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``), ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet`` (``item_id``, ``text``). Tokenizer
files are read from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_bpe import encode_texts
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.line_frequency import find_frequent_lines, strip_lines
from tillhouse.llm.quality_model import QualityModel
from tillhouse.llm.sharding import write_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.llm.text_statistics import with_text_statistics
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.runtime.scratch import new_scratch_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

SURROGATE_KEY_SETTING = "spark.tillhouse.surrogateSecret"
# Default key for trial runs only. It is public, so configure your own when processing real PII.
TRIAL_SURROGATE_KEY = "trial"


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's text statistics and whether it is kept after boilerplate removal."""
    docs = read_table(spark, source_dir, "documents")
    evaluated_df = strip_lines(with_text_statistics(docs), find_frequent_lines(docs))
    return evaluated_df.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "NOT (base_failed OR depleted) AS kept",
            "n_lines_removed",
            "depleted",
        ),
    )


def pseudonymise_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report the replacement positions."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    pseudonymised_df = replace_personal_data(docs, surrogate_key(spark))
    return pseudonymised_df.withColumn(
        "n_replaced", F.size("replacements").cast("long")
    )


def report_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, with a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) AS n_items"),
        *("sha2(array_join(item_ids, ','), 256) AS items_sha256", "contaminated"),
    )


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_table(spark, source_dir, "documents")
    return count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER)).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and return a manifest."""
    docs = read_table(spark, source_dir, "documents")
    return write_shards(docs, new_scratch_folder(spark, "shards").path, SHARDS).select(
        "doc_id",
        (_text_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored_df = fit_quality_model(spark, source_dir).score(
        read_table(spark, source_dir, "documents")
    )
    return scored_df.select(
        "doc_id", _is_held_out("quality").alias("held_out"), "score", "predicted"
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic passages and whether its label was held out."""
    docs = read_table(spark, source_dir, "documents")
    scored_df = ToxicityModel.fit(
        docs, _read_training_labels(spark, source_dir, "toxic")
    ).score(docs)
    held_out = _is_held_out("toxic").alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted", "passages")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return encode_with_digests(read_table(spark, source_dir, "documents")).drop(
        "token_ids"
    )


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal, and the smallest id among its near duplicates."""
    groups_df = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)


def fit_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Fit a quality model with a text size bucket and a non-ASCII flag as metadata features.

    Language and source are deliberately excluded so that documents are not scored on their origin.
    """
    metadata_features = [
        F.floor(F.log2(_text_bytes() + 1)),
        _text_bytes() > F.length(_text_or_empty()),
    ]
    docs = read_table(spark, source_dir, "documents")
    return QualityModel.fit(
        docs, _read_training_labels(spark, source_dir, "quality"), metadata_features
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return ``token_ids`` per ``doc_id``, with digests to verify the encode/decode round trip."""
    return encode_texts(docs, tokenizer_file(ENCODING_RANKS), decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _is_held_out(label_column: str) -> Column:
    """Flag rows in the test split: a third of quality labels and a fifth of toxicity labels."""
    n_folds, test_fold = {"quality": (3, 1), "toxic": (5, 0)}[label_column]
    return F.expr("crc32(binary(string(doc_id)))") % n_folds == test_fold


def _read_training_labels(
    spark: SparkSession, source_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, source_dir, "labels").where(~_is_held_out(label_column))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _text_bytes() -> Column:
    return F.octet_length(_text_or_empty()).cast("long")
