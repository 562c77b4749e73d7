"""Registry of queries by name. A query is a function `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.archive import queries as archive
from fluvane.plans.catalogue import queries as catalogue
from fluvane.plans.emergency import queries as emergency
from fluvane.plans.forecasts import queries as forecasts
from fluvane.plans.operations import queries as operations
from fluvane.plans.quality import queries as quality
from fluvane.plans.scraping import queries as scraping
from fluvane.plans.serving import queries as serving
from fluvane.plans.units import queries as units
from fluvane.plans.wastewater import queries as wastewater
from fluvane.streaming import queries as streaming

_MODULES = (
    wastewater,
    emergency,
    scraping,
    archive,
    catalogue,
    units,
    forecasts,
    quality,
    operations,
    serving,
    streaming,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
