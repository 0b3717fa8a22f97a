"""Size thresholds for choosing between a simple plan and a more finely partitioned one.

Each is a Spark config that can be tuned per session. They never affect exact results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer read from the session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# Maximum rows per key to sort in a single task. Larger groups are split into slices.
GROUP_ROWS = PositiveIntSetting("spark.tickerloom.groupRows", 500_000)

# Target rows per sort or aggregation task. Larger tables are distributed across more tasks.
TASK_ROWS = PositiveIntSetting("spark.tickerloom.taskRows", 1_000_000)

# Maximum measured size for broadcasting the small side of a many-to-many join.
BROADCAST_BYTES = PositiveIntSetting(
    "spark.tickerloom.broadcastBytes", 16 * 1024 * 1024
)

# Number of return series that one task holds as a dense matrix.
BLOCK_SERIES = PositiveIntSetting("spark.tickerloom.blockSeries", 2_048)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose input size understates their cost."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
