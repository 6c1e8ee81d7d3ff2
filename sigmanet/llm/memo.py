"""Remembered results for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Calls ``make`` once for each set of arguments and remembers the result.

    At most ``limit`` results are held; a full memo starts anew.  It travels to
    workers empty and by value, so they need neither the driver's results nor
    this package, as ``functools.lru_cache`` would.
    """

    def __init__(self, make: Callable, limit: int = 100_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: tuple):
        if len(self) >= self.limit:
            self.clear()
        self[key] = value = self.make(*key)
        return value

    def __call__(self, *key):
        return self[key]

    def __reduce__(self):
        return Memo, (self.make, self.limit)
