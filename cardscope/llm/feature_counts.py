"""Corpus-wide counts of hashed features per class, for training naive Bayes models."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.llm.batches import SparseRows, split_batches_by_size

# Maximum size of the class-by-bucket matrix. Bounds per-task memory and the data collected and broadcast.
MAX_CELLS = 1 << 25


def count_features_by_class(
    examples: DataFrame,
    featurize: Callable[[list[bytes]], SparseRows],
    num_classes: int,
    num_buckets: int,
) -> np.ndarray:
    """Sum feature values by class and bucket over `examples` (zero-based `label`, binary `text`).

    Each task pre-aggregates its partition, so at most one row per task and cell is shuffled.
    """
    if num_classes * num_buckets > MAX_CELLS:
        raise ValueError(
            f"{num_classes} classes of {num_buckets} buckets exceed {MAX_CELLS} cells; use fewer buckets"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_classes * num_buckets, np.int64)
        for batch in split_batches_by_size(batches):
            features = featurize(batch["text"].to_pylist())
            labels = batch["label"].to_numpy().astype(np.int64)
            np.add.at(
                sums,
                labels[features.rows] * num_buckets + features.columns,
                features.values,
            )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells.astype(np.int32), "total": sums[cells]})

    cell_totals = (
        examples.select("label", "text")
        .mapInArrow(count_partition, "cell int, total long")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    counts = np.zeros(num_classes * num_buckets, np.int64)
    counts[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return counts.reshape(num_classes, num_buckets)
