"""The model that a Python worker keeps between tasks: one at a time, that of its latest job."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def worker_model(key: Hashable, make: Callable[[], Any]) -> Any:
    """The model named ``key``, made when this worker does not hold it yet; any other is given up."""
    if key not in _held:
        release_models()
        _held[key] = make()
    return _held[key]


def release_models() -> None:
    """Give up the model of an earlier job, since workers live on for later ones."""
    if _held:
        _held.clear()
        gc.collect()  # models refer to themselves
