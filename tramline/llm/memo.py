"""A dictionary that computes missing values, within a bound on its size."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Memo(dict):
    """Values of ``compute`` by argument, forgotten all at once when ``limit`` of them are held."""

    def __init__(self, compute: Callable[[Any], Any], limit: int):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
