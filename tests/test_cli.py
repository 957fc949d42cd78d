"""Tests for the CLI. The input files, including their malformed lines, are synthetic."""

import pytest

from tests.support import assert_rows_equal
from tillhouse.cli import main
from tillhouse.jobs import all_jobs


def test_external_csv_files_can_be_loaded_and_queried(spark, tmp_path):
    (tmp_path / "country_data.csv").write_bytes(
        b'ID,COUNTRY_DESC\r\n8,"North, far"\r\n3,South\r\n'
    )
    regions = b"ID,COUNTRY_ID,REGION_DESC\r\n1,8,Coast\r\n2,9,Lost\r\n"
    (tmp_path / "region_data.csv").write_bytes(regions)
    warehouse_args = ["--root", str(tmp_path / "warehouse"), "--name", "shop"]
    child_first_args = ["--entity", "region", "--entity", "country"]
    main(["load", "--extracts", str(tmp_path), *child_first_args, *warehouse_args])
    statement = "SELECT region_desc, country_key FROM shop_target.region"
    main(["sql", statement, "--output", str(tmp_path / "result"), *warehouse_args])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), [("Coast", 2)])


def test_malformed_records_can_be_quarantined(spark, tmp_path, capsys):
    (tmp_path / "country_data.csv").write_text("ID,COUNTRY_DESC\n1,North\nbroken\n")
    warehouse_args = ["--root", str(tmp_path / "warehouse"), "--name", "lenient"]
    country_args = ["--extracts", str(tmp_path), "--entity", "country"]
    main(["load", *country_args, "--skip-malformed", *warehouse_args])
    assert_rows_equal(spark.table("lenient_target.country").select("id"), [(1,)])
    assert_rows_equal(
        spark.table("lenient_quarantine.country_records"),
        [("country_data.csv", "broken")],
    )
    main(["status", *warehouse_args])
    assert "lenient_target.country 1" in capsys.readouterr().out


def test_delivered_files_are_ingested_once(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    warehouse_args = ["--root", str(tmp_path / "warehouse"), "--name", "inbox"]
    for name in ("monday.csv", "tuesday.csv"):
        (input_dir / name).write_text("HEADER\n1,2,3,,,,4.5,\nbroken\n")
        main(
            [
                "ingest",
                "--files",
                str(input_dir),
                "--output",
                str(tmp_path / name),
                *warehouse_args,
            ]
        )
    log_df = spark.read.parquet(str(tmp_path / "tuesday.csv"))
    assert_rows_equal(log_df, [("monday.csv", 1, 1, 4.5), ("tuesday.csv", 1, 1, 4.5)])


def test_jobs_are_listed_and_run_by_name(spark, dirty_dir, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    main(["run", "monthly_sales", "--source", dirty_dir])
    assert "total_sales_amount" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "nonsense", "--source", dirty_dir])
