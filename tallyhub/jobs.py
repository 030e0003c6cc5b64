"""Registry of jobs by name. Each module lists its job functions in ``__all__``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhub.plans import (
    admin,
    charts,
    exports,
    intake,
    listings,
    merging,
    metadata,
    migrations,
    orders,
    profiles,
    registry,
    rehearsals,
    requests,
    studies,
    upkeep,
    uploads,
)
from tallyhub.streaming import metadata as metadata_streams
from tallyhub.streaming import packages as package_streams
from tallyhub.streaming import uploads as upload_streams

_MODULES = [
    intake,
    uploads,
    merging,
    orders,
    studies,
    metadata,
    profiles,
    registry,
    listings,
    charts,
    requests,
    exports,
    admin,
    rehearsals,
    migrations,
    upkeep,
    upload_streams,
    package_streams,
    metadata_streams,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
