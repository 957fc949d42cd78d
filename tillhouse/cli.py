"""Build, refresh and query a retail warehouse from the command line."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import current_load_time
from tillhouse.jobs import all_jobs, get_job_summary
from tillhouse.model.retail import SALES, WAREHOUSE_ENTITIES
from tillhouse.model.specs import with_ancestors
from tillhouse.plans.build import Build, measure_build
from tillhouse.plans.closing import close_members, summarize_closed_members
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.load import land_extract
from tillhouse.plans.refresh import load_entity, merge_extract, refresh
from tillhouse.reports.star import publish_star
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.session import session_builder
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.landing import read_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.extracts import ExtractIngest

_ENTITY_NAMES = [entity.name for entity in WAREHOUSE_ENTITIES]

_OPTIONS = {
    "job": {"help": "a name that the jobs command lists"},
    "statement": {
        "help": "Spark SQL over the databases <name>_target, <name>_reports and so on"
    },
    "--source": {"required": True, "help": "folder of the source's Parquet tables"},
    "--extracts": {"required": True, "help": "folder of <entity>_data.csv files"},
    "--files": {"required": True, "help": "folder of delivered sales files"},
    "--ids": {"required": True, "help": "text file of customer ids, one on each line"},
    "--root": {"required": True, "help": "folder of the warehouse"},
    "--name": {
        "default": "retail",
        "help": "prefix of the databases (default: retail)",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "audit time (default: now, in UTC)",
    },
    "--mode": {
        "choices": ["replace", "merge"],
        "default": "replace",
        "help": "default: replace",
    },
    "--skip-malformed": {
        "action": "store_true",
        "help": "quarantine bad records and carry on",
    },
    "--entity": {"action": "append", "choices": _ENTITY_NAMES, "help": "default: all"},
    "--month": {"action": "append", "help": "republish only this yyyy-MM"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print a preview)"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *options: str
    ) -> None:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])

    add_command("build", _build, "--source", "--root", "--name", "--load-time")
    add_command("resume", _resume, "--root", "--name", "--load-time")
    add_command("refresh", _refresh, "--source", "--root", "--name")
    add_command("merge", _merge, "--source", "--root", "--name", "--load-time")
    add_command(
        "close", _close, "--source", "--root", "--name", "--load-time", "--output"
    )
    add_command("erase", _erase, "--ids", "--root", "--name")
    load_options = ("--entity", "--mode", "--skip-malformed", "--load-time")
    add_command("load", _load, "--extracts", "--root", "--name", *load_options)
    add_command("ingest", _ingest, "--files", "--root", "--name", "--output")
    add_command("publish", _publish, "--source", "--root", "--name", "--month")
    add_command("sql", _sql, "statement", "--root", "--name", "--output")
    add_command("status", _status, "--root", "--name")
    add_command("unused", _unused, "--root", "--name")
    add_command("jobs", _jobs)
    add_command("run", _run, "job", "--source", "--output")

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.handler(options)


def _build(options: Namespace) -> None:
    """Build the whole warehouse from the source's full extract."""
    warehouse = _get_warehouse(options)
    Build.start(warehouse, _get_source(options), _get_load_time(options)).run()
    measure_build(warehouse).show(truncate=False)


def _resume(options: Namespace) -> None:
    """Resume the last build, skipping completed tables."""
    warehouse = _get_warehouse(options)
    Build.resume(warehouse, _get_load_time(options)).run()
    measure_build(warehouse).show(truncate=False)


def _refresh(options: Namespace) -> None:
    """Incrementally load pending deliveries into an existing warehouse."""
    refresh(_get_warehouse(options), _get_source(options))


def _merge(options: Namespace) -> None:
    """Upsert the source's later full extract, preserving all keys."""
    merge_extract(
        _get_warehouse(options),
        _get_source(options).later_table,
        _get_load_time(options),
    )


def _close(options: Namespace) -> None:
    """Close dimension members missing from the later full extract and show their dependents."""
    warehouse = _get_warehouse(options)
    close_members(warehouse, _get_source(options).later_table, _get_load_time(options))
    _write_or_show(summarize_closed_members(warehouse), options)


def _erase(options: Namespace) -> None:
    """Erase customers, and list the superseded folders that must still be removed."""
    customer_ids = _get_spark().read.csv(options.ids, "id bigint", mode="FAILFAST")
    for folder in erase_customers(_get_warehouse(options), customer_ids):
        print(folder)


def _load(options: Namespace) -> None:
    """Load entities from external CSV extracts."""
    warehouse = _get_warehouse(options)
    load_time = _get_load_time(options)
    extracts = Folder(warehouse.spark, options.extracts)
    for entity in with_ancestors(*WAREHOUSE_ENTITIES):
        if not options.entity or entity.name in options.entity:
            land_extract(warehouse, entity, extracts, options.skip_malformed)
            load_entity(warehouse, entity, load_time, options.mode)


def _ingest(options: Namespace) -> None:
    """Land delivered sales files, stage the new ones, and show the load log."""
    warehouse = _get_warehouse(options)
    landing_area = warehouse.landing_area(SALES.name)
    job = ExtractIngest(warehouse)
    landing_area.land(read_lines(Folder(warehouse.spark, options.files)))
    job.start(landing_area).awaitTermination()
    _write_or_show(job.read(), options)


def _publish(options: Namespace) -> None:
    """Publish the wide sales table for analysts."""
    publish_star(_get_warehouse(options), _get_source(options), options.month)


def _sql(options: Namespace) -> None:
    """Query a warehouse."""
    _get_warehouse(options).attach()
    _write_or_show(_get_spark().sql(options.statement), options)


def _status(options: Namespace) -> None:
    """List each stored table with its build and applied deliveries."""
    for table in _get_warehouse(options).stored_tables():
        print(
            f"{table.database.name}.{table.name}",
            table.version(),
            json.dumps(table.note()),
        )


def _unused(options: Namespace) -> None:
    """List the folders of superseded table versions, for a retention job."""
    for table in _get_warehouse(options).stored_tables():
        for folder in table.unused_folders():
            print(folder)


def _jobs(options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:32}{get_job_summary(job)}")


def _run(options: Namespace) -> None:
    """Run a built-in job."""
    job = all_jobs().get(options.job)
    if job is None:
        raise SystemExit(
            f"there is no job {options.job!r}; the jobs command lists them"
        )
    _write_or_show(job(_get_spark(), _get_source(options).path), options)


def _get_spark() -> SparkSession:
    return session_builder().getOrCreate()


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_spark(), options.root, options.name)


def _get_source(options: Namespace) -> SourceFolder:
    spark = _get_spark()
    return SourceFolder(spark, Folder(spark, options.source).absolute().path)


def _get_load_time(options: Namespace) -> datetime:
    return options.load_time or current_load_time()


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
