"""Large objects that a Python worker keeps from task to task.

Workers are used again for later stages of a job, so only the object used last is kept: a stage
that encodes tokens does not also hold the automata of the stage before it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[tuple, Any] = {}


def kept(key: tuple, make: Callable[[], Any]) -> Any:
    """The object known by `key`, made if it was not the last one asked for."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
