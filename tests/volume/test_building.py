from tests.movement import filter_shuffles_by_column, record_shuffles, sale
from tests.support import assert_rows_equal, frame
from tillhouse.model.retail import FULL_EXTRACT_TIME, SALES
from tillhouse.plans.build import Build
from tillhouse.reports.monthly import STORE_PRODUCT_MONTH_SALES


def test_build_aggregates_and_partitions_report_in_one_shuffle(
    spark, warehouse, dirty, past_threshold, monkeypatch
):
    sales_df = frame(spark, map(sale, range(210)), SALES.schema)
    keyed_df = sales_df.selectExpr(
        "*", "store_id AS store_key", "product_id AS product_key"
    )
    work_df = warehouse.work.table(SALES.name).replace(keyed_df)
    shuffles = record_shuffles(monkeypatch)
    Build.start(warehouse, dirty, FULL_EXTRACT_TIME).report_stores_and_products()
    assert len(filter_shuffles_by_column(shuffles, work_df, "product_key")) == 1
    report_df = warehouse.reports.table(STORE_PRODUCT_MONTH_SALES).read()
    assert_rows_equal(report_df.select("total_quantity"), [(10,)] * 21)
