"""Tests for running Spark actions concurrently."""

import time
from functools import partial

import pytest

from barloom.session import run_concurrently
from tests.faults import Stopped


def test_concurrency_is_limited_and_failure_does_not_cancel_other_actions(spark):
    running, running_counts = set(), []

    def action(action_id):
        running.add(action_id)
        time.sleep(0.05)
        running_counts.append(len(running))
        running.remove(action_id)
        if action_id == 0:
            raise Stopped

    with pytest.raises(Stopped):
        run_concurrently(
            spark, [partial(action, action_id) for action_id in range(6)], at_once=2
        )
    assert len(running_counts) == 6 and max(running_counts) <= 2
