"""Job registry. A job is a function whose first two parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tempoboard.plans import (
    accounts,
    activity,
    compaction,
    cycle,
    delivery,
    erasure,
    estimates,
    homepage,
    housekeeping,
    leaderboards,
    maps,
    moderation,
    predictions,
)
from tempoboard.streaming import (
    boards,
    first_places,
    plays,
    rating_history,
    rolling,
    windows,
)

_MODULES = (
    cycle,
    delivery,
    leaderboards,
    accounts,
    homepage,
    maps,
    activity,
    moderation,
    housekeeping,
    erasure,
    compaction,
    estimates,
    predictions,
    plays,
    first_places,
    boards,
    rolling,
    rating_history,
    windows,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
