"""Test that operators with a shuffle return the same rows after shuffle files are recomputed."""

from functools import partial

import pytest

from tillhouse.llm.jobs import read_table
from tillhouse.llm.line_frequency import remove_frequent_lines
from tillhouse.llm.sharding import shuffle_into_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.surrogates import replace_personal_data

OPERATORS = {
    "lines": remove_frequent_lines,
    "surrogates": partial(replace_personal_data, key="key"),
    "shards": partial(shuffle_into_shards, shards=5),
    "near duplicates": near_duplicate_groups,
}


def simulate_shuffle_file_loss(spark):
    """Unregister shuffle map outputs, as the scheduler does when an executor is lost."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def get_persisted_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_executor_loss(spark, data_dir, as_if_large, name):
    initial_rdd_ids = get_persisted_rdd_ids(spark)
    result_df = OPERATORS[name](
        read_table(spark, str(data_dir / "sf0.001"), "documents")
    )
    expected = sorted(result_df.collect())
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids

    simulate_shuffle_file_loss(spark)

    assert sorted(result_df.collect()) == expected
