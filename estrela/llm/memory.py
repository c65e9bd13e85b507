"""Giving memory back between tasks.

Spark keeps its Python workers from task to task, and allocators keep what freed arrays
took.  On an executor that runs many kinds of tasks, this adds up to more than any of them needs.
"""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

from estrela.llm import words


def release() -> None:
    """Return unused memory of this worker to the system, as far as its allocators can."""
    words.forget_power_tables()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """A generator function that returns its memory to the system when it ends."""

    @functools.wraps(task)
    def run(*args, **settings):
        try:
            yield from task(*args, **settings)
        finally:
            release()

    return run
