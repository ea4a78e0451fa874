"""A bounded memory of results, for Python workers."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Recent(dict):
    """Results of ``compute`` by argument, looked up as in a dict.

    When ``size`` results have gathered they become the older half; those asked
    for again move back, and the rest go when the next half is full.  Frequent
    arguments are so never computed anew."""

    def __init__(self, compute: Callable[[Any], Any], size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, argument: Hashable) -> Any:
        found = self.older.get(argument)
        if found is None:
            found = self.compute(argument)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[argument] = found
        return found
