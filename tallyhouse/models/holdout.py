"""Deterministic train/test split of order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"

# Every fifth line is scored but held out from training, so that models are evaluated on unseen data.
TEST_SPLIT_MODULUS = 5


def row_role() -> Column:
    """Assign each line to the train or test split based on ``raw_row_id``."""
    return F.when(F.col("raw_row_id") % TEST_SPLIT_MODULUS == 0, TEST).otherwise(TRAIN)
