"""Size thresholds used to choose execution strategies. They never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession

MIB = 1 << 20


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the Spark configuration.

    If ``heap_share`` is set, the default is capped at that fraction of the driver's maximum heap size.
    """

    key: str
    default: int
    heap_share: float | None = None

    def of(self, spark: SparkSession) -> int:
        default = (
            min(self.default, int(self.heap_share * _heap_bytes(spark._jvm)))
            if self.heap_share
            else self.default
        )
        return int(spark.conf.get(self.key, str(default)))


@cache
def _heap_bytes(jvm) -> int:
    return jvm.java.lang.Runtime.getRuntime().maxMemory()


# Maximum measured size of a broadcast table; larger tables are shuffled. Building a broadcast takes several
# times the table's size in memory, and several broadcasts may be live at once.
BROADCAST_BYTES = IntSetting(
    "spark.tripleshard.broadcastBytes", 64 * MIB, heap_share=1 / 64
)

# Maximum data held in memory by one task, such as a class-level graph or one partition of a hash join.
TASK_BYTES = IntSetting("spark.tripleshard.taskBytes", 64 * MIB)

# Approximate row count at which a join key is treated as skewed and split across tasks.
HOT_KEY_ROWS = IntSetting("spark.tripleshard.hotKeyRows", 100_000)

# Target number of rows per bucket for stores that are rewritten by entity.
BUCKET_ROWS = IntSetting("spark.tripleshard.bucketRows", 2_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
