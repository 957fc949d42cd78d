"""Reference SQL for validating job results on a single machine.

A job's query is ``sql/<job name>.sql`` in the job's package. It is written for DuckDB, reads the
source tables as views of the same name, and may use the relations defined in
``sources/sql/shared_relations.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def equivalent_sql(job: Callable) -> str | None:
    """Return a job's self-contained reference query, or None if it has no exact SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(query: str) -> str:
    shared_sql = (
        files("tillhouse.sources") / "sql" / "shared_relations.sql"
    ).read_text("utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{query}\n)"
