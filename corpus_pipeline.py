"""Pipeline that turns raw documents into the token ids of a training corpus.

Each stage takes a SparkSession, the previous stage's output, and the source table directory.
Every stage except the last preserves its input columns, regardless of their names, and every stage
returns an empty DataFrame for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import RECORD, pack_record, unpack_record
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jobs import (
    encode_with_digests,
    fit_quality_model,
    read_table,
    surrogate_key,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.runtime.scratch import new_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality classifier score below 0.5.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    return fit_quality_model(spark, sf_dir).keep(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per near-duplicate group.

    Null and empty texts belong to the same group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with a benchmark item. Null and empty texts are kept."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts.

    No rows are dropped, and null text remains null.
    """
    packed_df = pack_record(docs, text=F.col("text"))
    packed_df = packed_df.withColumn(RECORD, F.col(RECORD).withField("text", F.lit("")))
    output_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_length = F.when(F.size("replacements") > 0, F.length("text"))
        output_columns["n_chars"] = F.coalesce(updated_length, F.col(RECORD)["n_chars"])
    return unpack_record(
        replace_personal_data(packed_df, surrogate_key(spark)), **output_columns
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Nulls yield no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", pseudonymise),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet in the shared folder, so executor loss recomputes
    at most part of one stage. Intermediate outputs are deleted when the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet((scratch_dir / name).path)
        docs = spark.read.schema(stage_df.schema).parquet((scratch_dir / name).path)
    for name, _ in STAGES[:-1]:
        scratch_dir.file_system.deleteOnExit((scratch_dir / name).hadoop_path)
    return docs
