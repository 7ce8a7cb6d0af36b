"""Deduplicate feed messages, regardless of how often or how late they are redelivered."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the stream on ``feed_row_id``, keeping only the ids in state.

    Spark's stateful deduplication has no map-side step before its shuffle, so every copy of a heavily repeated
    message would go to one task. To avoid that skew, duplicates within each Arrow batch are dropped first; only the
    ids are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        _, first_positions = np.unique(ids.to_numpy(), return_index=True)
        return pa.array(np.bincount(first_positions, minlength=len(ids)) > 0)

    return feed.filter(
        is_first_in_batch.asNondeterministic()("feed_row_id")
    ).dropDuplicates(["feed_row_id"])
