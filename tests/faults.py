"""Fault injection helpers for failing a job at a chosen call."""

from contextlib import contextmanager
from threading import Lock
from unittest import mock

import pytest


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def counting_calls(owner: type, method: str, stop_at: int | None = None):
    """Record calls to a method. Call number ``stop_at`` (1-based) raises ``Stopped`` before the method runs."""
    original = getattr(owner, method)
    calls = []
    lock = Lock()

    def wrapper(*args, **kwargs):
        with lock:
            calls.append(args)
            if len(calls) == stop_at:
                raise Stopped(f"Stopped before call {stop_at} of {method}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, wrapper):
        yield calls


def run_with_failure_and_resume(owner: type, method: str, job):
    """Fail a job on its second call to ``method``, assert that a rerun retries only that call, and return the result."""
    with counting_calls(owner, method, stop_at=2), pytest.raises(Stopped):
        job()
    with counting_calls(owner, method) as calls:
        result = job()
    assert len(calls) == 1
    return result
