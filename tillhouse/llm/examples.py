"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize

MAX_EXAMPLE_BYTES = 256 << 20


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    **extra_columns: Column,
) -> DataFrame:
    """Materialize a sample of full texts with their ``label`` and a random sort key, ``draw``.

    Documents are selected in order of id hash until there are ``max_examples`` or their total text
    size reaches ``max_bytes``. ``labels`` must have ``doc_id`` and ``label`` columns. Labels other
    than 0 and 1 are ignored, as are ids with conflicting labels or no matching document. Documents
    with the same id are deduplicated, keeping the text that sorts first.
    """
    valid_labels = labels.where("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    keyed_labels = consistent_labels.selectExpr(
        "doc_id", "int(label) AS label", "xxhash64(doc_id) AS draw"
    )
    sampled_labels = F.broadcast(
        keyed_labels.orderBy("draw", "doc_id").limit(max_examples)
    )
    content = F.struct(
        "text", *(column.alias(name) for name, column in extra_columns.items())
    )
    labelled_df = docs.select("doc_id", content.alias("content")).join(
        sampled_labels, "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("draw", "label").agg(
        F.min("content").alias("content")
    )
    sized_df = deduplicated_df.selectExpr(
        "draw", "label", "content.*", "coalesce(octet_length(content.text), 0) AS size"
    )
    examples_df = materialize(sized_df)

    sizes = sorted(examples_df.select("draw", "size").collect())
    for row, cumulative_bytes in zip(sizes, accumulate(row.size for row in sizes)):
        if cumulative_bytes >= max_bytes:
            return examples_df.where(F.col("draw") <= row.draw)
    return examples_df
