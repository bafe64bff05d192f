"""Training a small model on a bounded sample, in a task instead of in the driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame


def fit_in_task(sample: DataFrame, train: Callable[[pa.RecordBatch], Any]) -> Any:
    """What `train` returns for all rows of `sample`, which must be few enough for one task; only the model reaches the driver.

    Returns None where `sample` has no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train(pa.concat_batches(held)))]})

    found = sample.coalesce(1).mapInArrow(run, "model binary").first()
    return None if found is None else pickle.loads(found[0])
