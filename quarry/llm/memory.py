"""Memory of Python workers.

Spark keeps a worker for later tasks, and what its allocators hold without
using it counts against the executor all that time.
"""

from __future__ import annotations

import ctypes
import os

import pyarrow as pa


def give_back() -> None:
    """Return memory that nothing uses any more to the system, as far as its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)
