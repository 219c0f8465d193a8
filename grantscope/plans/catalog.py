"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from grantscope.plans import (
    access,
    accounts,
    audits,
    cycle,
    feed_analysis,
    groups,
    ingest,
    learning,
    organisation,
    ownership,
    publishing,
    reporting,
    revocations,
    single_rules,
    steps,
    streams,
)

_MODULES = (
    cycle,
    reporting,
    publishing,
    accounts,
    revocations,
    ingest,
    access,
    ownership,
    audits,
    feed_analysis,
    organisation,
    groups,
    learning,
    streams,
    single_rules,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
