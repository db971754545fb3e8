"""Test that a worker releases unused memory after slicing its batches."""

import platform
import subprocess
import sys
from pathlib import Path

import pytest

# The retained array is allocated above the freed ones, so the allocator cannot simply shrink the heap.
WORKER_SCRIPT = """
import numpy as np
from barloom.llm.batches import slices

def resident_kb():
    return next(int(line.split()[1]) for line in open("/proc/self/status") if line.startswith("VmRSS"))

arrays = [np.ones(10_000) for _ in range(1000)]
del arrays[:-1]
before = resident_kb()
list(slices([], "text"))
print(before - resident_kb())
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can be asked to return memory"
)
def test_releases_freed_memory_to_os():
    released_kb = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(released_kb) > 60_000
