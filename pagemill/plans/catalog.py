"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagemill.plans import (
    dataset,
    evaluation,
    features,
    gold,
    ingest,
    intake,
    raw_zone,
    serving,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    dataset,
    ingest,
    raw_zone,
    gold,
    features,
    training,
    evaluation,
    intake,
    serving,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}
