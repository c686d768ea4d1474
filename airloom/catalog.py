"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from airloom.models import agreement, air, anomalies, faults, presence, rooms
from airloom.plans import (
    calibration,
    co2,
    frames,
    history,
    lateness,
    lines,
    occupancy,
    quality,
    sketches,
    statistics,
    traffic,
)
from airloom.streaming import (
    alerts,
    arrivals,
    control,
    landing,
    live,
    relay,
    stuck,
    windowed,
)

Job = Callable[..., DataFrame]

_MODULES = (
    *(windowed, alerts, stuck, control, arrivals, landing, relay, live),
    *(
        lines,
        frames,
        calibration,
        statistics,
        lateness,
        history,
        co2,
        occupancy,
        quality,
    ),
    *(traffic, sketches, agreement, air, anomalies, faults, presence, rooms),
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in discover_jobs(module).items()
}
