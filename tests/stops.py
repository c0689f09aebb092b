"""Fault injection: crash a job at a chosen function call."""

from __future__ import annotations

import itertools
from contextlib import contextmanager


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_call(monkeypatch, module, name: str, number: int = 1, after: bool = False):
    """Raise ``SimulatedCrash`` instead of running call ``number`` to a function or, with ``after``, once it returns."""
    original = getattr(module, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(module, name, wrapper)
        yield
