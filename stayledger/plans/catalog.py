"""Registry of all named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayledger.plans.analytics import queries as analytics
from stayledger.plans.audits import queries as audits
from stayledger.plans.chat import queries as chat
from stayledger.plans.closing import queries as closing
from stayledger.plans.loading import queries as loading
from stayledger.plans.predictions import queries as predictions
from stayledger.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERY_REGISTRY: dict[str, Query] = {
    name: member
    for module in (closing, loading, audits, chat, analytics, predictions, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
