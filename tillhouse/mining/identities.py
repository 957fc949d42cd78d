"""Entity resolution for customer records.

Names and addresses are lowercased and whitespace-normalized before comparison. Matching is
accent-sensitive, and empty values never match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text
from tillhouse.model.retail import CUSTOMER
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.similar_text import LARGE_BLOCK_THRESHOLD, find_similar_pairs
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.sizing import estimate_fan_out_task_count
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows
from tillhouse.sources.warehouse import Warehouse


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Materialize ``id`` with the normalized ``first``, ``middle``, ``last`` and ``address``."""
    aliases = zip(CUSTOMER.attributes, ["first", "middle", "last", "address"])
    return materialize(
        customers.select(
            "id", *(normalize_text(column).alias(name) for column, name in aliases)
        )
    )


def find_duplicate_pairs(
    customers: DataFrame, large_block_threshold: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Find same-address pairs whose combined first and last names are within edit distance two.

    Names are deduplicated per address first, so each distinct name is compared only once.
    """
    normalized = normalize_customers(customers)
    records = normalized.selectExpr(
        "id", "address AS block", "concat(first, ' ', last) AS text"
    ).dropna()
    names = materialize(
        records.groupBy("block", "text").agg(F.count("*").alias("records"))
    )
    exact_matches = names.where("records > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    matches = materialize(
        find_similar_pairs(names.drop("records"), large_block_threshold).unionByName(
            exact_matches
        )
    )
    # A frequent name fans out into many pairs, so repartition by id before the second join.
    left = skew_join(
        records.toDF("one", "block", "text_a"), matches, ["block", "text_a"], "inner"
    )
    left = left.repartition(estimate_fan_out_task_count(records), "one")
    right = records.toDF("other", "block", "text_b")
    return (
        skew_join(left, right, ["block", "text_b"], "inner", keys_like=right)
        .where("distance > 0 OR one < other")
        .selectExpr(
            "least(one, other) AS id_a",
            "greatest(one, other) AS id_b",
            "distance AS name_distance",
        )
    )


def assign_master_ids(customers: DataFrame) -> DataFrame:
    """Return each id with its master id (the minimum id in its cluster) and the cluster size.

    Records are linked if they match on first and last name plus either address or middle name.
    Linking each record to its minimum matching id gives the same clusters as linking all pairs.
    """
    normalized = normalize_customers(customers)

    def build_edges(*keys: str) -> DataFrame:
        keyed = normalized.select("id", *keys).dropna()
        min_ids = keyed.groupBy(*keys).agg(
            F.min("id").alias("smallest"), F.count("*").alias("n")
        )
        return skew_join(keyed, min_ids.where("n > 1"), keys, "inner").select(
            "id", "smallest"
        )

    edges = union_all(
        [
            build_edges("first", "last", "address"),
            build_edges("first", "last", "middle"),
        ]
    )
    components = connected_components(edges).toDF("id", "master_id")
    cluster_sizes = components.groupBy("master_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    master_ids = normalized.join(components, "id", "left").selectExpr(
        "id", "coalesce(master_id, id) AS master_id"
    )
    return skew_join(
        master_ids, cluster_sizes, ["master_id"], keys_like=components
    ).selectExpr("id", "master_id", "coalesce(cluster_size, 1) AS cluster_size")


def match_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate customers with the same address and an identical or slightly misspelt name."""
    return find_duplicate_pairs(
        read_valid_rows(SourceFolder(spark, source_dir), CUSTOMER)
    )


@scratch_scope()
def cluster_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster matching records transitively and write each customer's master id."""
    master_ids = assign_master_ids(
        read_valid_rows(SourceFolder(spark, source_dir), CUSTOMER)
    )
    return Warehouse.fresh(spark).target.table("customer_master").replace(master_ids)
