"""Predict a product's subcategory from its description.

Each word votes for the subcategories it occurs in, weighted by its squared share in each. A
discriminative word, such as the product type, therefore outweighs words that occur everywhere,
such as pack sizes. The model is a table of counts, so training and inference use only
aggregations and joins.

Descriptions are hashed into folds, and each is scored using out-of-fold counts only. A product's
own label therefore never leaks into its prediction, which can reveal mislabelled products.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text
from tillhouse.model.retail import PRODUCT, SUBCATEGORY
from tillhouse.operators.skew import lookup_join, skew_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import estimate_task_count
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows

FOLDS = 10


def suggest_subcategories(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Predict each product's subcategory. ``labelled`` flags those that have a known one."""
    known_labels = subcategories.selectExpr("id AS subcategory_id", "id AS label")
    text = F.coalesce(normalize_text("product_desc"), F.lit(""))
    tokenized = materialize(
        skew_join(products, known_labels, ["subcategory_id"]).select(
            "id",
            "subcategory_id",
            "label",
            F.pmod(F.hash(text), F.lit(FOLDS)).alias("fold"),
            # Add an empty token to every description as a prior for the largest subcategories.
            F.array_union(F.split(text, " "), F.lit([""])).alias("words"),
        )
    )
    words = tokenized.select("id", "label", "fold", F.explode("words").alias("word"))
    # Size partitions for the fan-out: one row per word and fold, and one per product and label.
    spark = products.sparkSession
    product_count, word_count, label_count = tokenized.agg(
        F.count("*"), F.sum(F.size("words")), F.count_distinct("label")
    ).first()
    num_word_partitions = estimate_task_count(spark, (word_count or 0) * FOLDS)
    num_vote_partitions = estimate_task_count(spark, product_count * label_count)
    votes = materialize(
        _compute_word_votes(words.where("label IS NOT NULL"), num_word_partitions)
    )
    product_words = words.drop("label").repartition(num_vote_partitions, "id")
    predictions = (
        lookup_join(product_words, votes, ["word", "fold"], "inner", keys_like=words)
        .repartition(num_vote_partitions, "id")
        .groupBy("id", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("id")
        .agg(F.max(F.struct("votes", "label"))["label"].alias("winner"))
    )
    return tokenized.join(predictions, "id", "left").select(
        "id",
        "subcategory_id",
        F.isnotnull("label").alias("labelled"),
        F.coalesce("winner", _fallback_label(tokenized)).alias(
            "suggested_subcategory_id"
        ),
    )


def _compute_word_votes(labelled_words: DataFrame, num_partitions: int) -> DataFrame:
    """Compute the out-of-fold ``vote``, scaled by 1e6, for each word, fold and ``label``."""
    counts = (
        labelled_words.groupBy("word", "label", F.col("fold").alias("own_fold"))
        .count()
        .repartition(num_partitions, "word")
        .withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {FOLDS - 1}), own_fold))")
        )
        .groupBy("word", "fold", "label")
        .agg(F.sum("count").alias("products"))
    )
    word_window = Window.partitionBy("word", "fold")
    # Smooth by adding 1 to the denominator, so a word seen once does not get full confidence.
    share = F.col("products") / (F.sum("products").over(word_window) + 1)
    vote = (F.pow(share, 2) * 1e6).cast("bigint")
    return counts.select("word", "fold", "label", vote.alias("vote"))


def _fallback_label(products: DataFrame) -> Column:
    """Return another product's label, for when all labelled products share the product's fold."""
    examples = (
        products.where("label IS NOT NULL").select("id", "label").orderBy("id").take(2)
    )
    candidates = [
        F.when(F.col("id") != example.id, example.label) for example in examples
    ]
    return F.coalesce(*candidates, F.lit(None).cast("bigint"))


def classify_product_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every product's subcategory, to classify orphans and detect mislabelled products."""
    source = SourceFolder(spark, source_dir)
    return suggest_subcategories(
        read_valid_rows(source, PRODUCT), read_valid_rows(source, SUBCATEGORY)
    )
