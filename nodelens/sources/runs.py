"""LSM-style layout for streaming tables: a set of *runs*, each holding a range of consecutive micro-batches.

Each batch is written as a level-0 run. When a level is full, its runs and the incoming batch are compacted into
one run at the next level. Amortized write cost is therefore proportional to batch size, each row is rewritten once
per level, and only the top level keeps growing, by one run every ``FAN_IN ** MAX_COMPACTION_LEVEL`` batches.

The committed batch count alone determines which runs are active. It is recorded by an empty marker file in the
newest run, created after that run is fully written, so a failure at any point leaves the table unchanged.
"""

from pyspark.sql import SparkSession

from nodelens.storage import glob_files

FAN_IN = 8
MAX_COMPACTION_LEVEL = 3
BATCH_MARKER_PREFIX = "_batches-"


def get_active_runs(batch_count: int) -> list[str]:
    """Return the run folders that hold the first ``batch_count`` batches, oldest first."""
    runs = []
    for level in range(MAX_COMPACTION_LEVEL, -1, -1):
        run_count, batch_count = divmod(batch_count, FAN_IN**level)
        runs += [f"run=L{level}-{index}" for index in range(run_count)]
    return runs


def count_stored_batches(spark: SparkSession, folder: str) -> int:
    """Return the number of micro-batches committed to the table in ``folder``, or 0 for a non-streaming table."""
    return max(
        (
            int(path.rpartition("-")[2])
            for path in glob_files(spark, f"{folder}/run=*/{BATCH_MARKER_PREFIX}*")
        ),
        default=0,
    )
