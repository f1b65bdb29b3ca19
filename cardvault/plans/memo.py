"""Build each shared sub-plan once per set of inputs.

Several jobs use the same intermediate DataFrame in more than one branch
(resolved listings feed the printing merge, the touched set and the fresh
prices). Rebuilding it costs thousands of calls into the JVM on the Spark
driver; reusing the same DataFrame object costs none, and Spark plans a
reused DataFrame exactly like a rebuilt one.
"""

from __future__ import annotations

import functools
from collections import OrderedDict

_LIMIT = 64
_CACHE: OrderedDict = OrderedDict()


def shared_plan(fn):
    """Memoize a DataFrame-building function on the identity of its arguments."""
    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        key = (fn.__module__, fn.__qualname__, tuple(id(a) for a in args), tuple(sorted(kwargs.items())))
        hit = _CACHE.get(key)
        if hit is not None and all(x is y for x, y in zip(hit[0], args)):
            _CACHE.move_to_end(key)
            return hit[1]
        out = fn(*args, **kwargs)
        _CACHE[key] = (args, out)
        while len(_CACHE) > _LIMIT:
            _CACHE.popitem(last=False)
        return out
    return wrapper
