"""Registry of jobs by name, and their reference SQL queries."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from seatpost.plans import predictions
from seatpost.plans.booking import commands, lookups, schedule, upkeep
from seatpost.plans.booking import reports as booking_reports
from seatpost.plans.delivery import compliance, decisions, streams
from seatpost.plans.delivery import reports as delivery_reports
from seatpost.plans.market import orders

Job = Callable[..., DataFrame]

MODULES = (
    commands,
    lookups,
    schedule,
    upkeep,
    booking_reports,
    decisions,
    compliance,
    delivery_reports,
    streams,
    orders,
    predictions,
)

JOBS: dict[str, Job] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def result_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for ``job`` with default options, if its package has one.

    A streaming job without its own query falls back to that of the batch job of the same name,
    since both produce the same final result.
    """
    package_dir = resources.files(inspect.getmodule(job).__package__)
    for name in (job.__name__, job.__name__.removesuffix("_stream")):
        if (sql_file := package_dir / f"{name}.sql").is_file():
            return sql_file.read_text()
    return None
