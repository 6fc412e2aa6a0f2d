"""A size-bounded cache that can be serialized to executors along with the code that uses it."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from typing import Any

from pyspark import cloudpickle


class BoundedCache(dict):
    """Memoize ``func(key)`` as ``cache[key]``, clearing the cache when total key size would exceed ``capacity``.

    ``lru_cache`` is pickled by reference, so executors would need the package installed. This class is pickled
    by value and starts empty in each task.
    """

    def __init__(
        self,
        func: Callable,
        size_func: Callable[[Any], int] = sys.getsizeof,
        capacity: int = 1 << 20,
    ):
        self._function = func
        self._weigh = size_func
        self._capacity = capacity
        self._weight = 0

    def __missing__(self, key: Hashable) -> Any:
        value = self._function(key)
        key_size = self._weigh(key)
        if key_size <= self._capacity:
            if self._weight + key_size > self._capacity:
                self.clear()
                self._weight = 0
            self[key] = value
            self._weight += key_size
        return value

    def __reduce__(self) -> tuple:
        return type(self), (self._function, self._weigh, self._capacity)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
