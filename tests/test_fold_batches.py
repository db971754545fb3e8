"""Tests for rebatching, which lets folds be scored in large batches with few exponential evaluations."""

import numpy as np
import pyarrow as pa
import pytest
from barloom.operators.passes import rebatch


@pytest.mark.parametrize("n_rows, sizes", [(4, [4, 4, 4, 1]), (13, [13]), (50, [13])])
def test_rebatch_resizes_batches_and_preserves_rows(n_rows, sizes):
    batches = [
        pa.record_batch({"n": chunk})
        for chunk in np.split(np.arange(13), [1, 1, 3, 12])
    ]
    rebatched = list(rebatch(batches, n_rows))
    assert list(map(len, rebatched)) == sizes
    assert pa.concat_batches(rebatched)["n"].to_pylist() == list(range(13))
