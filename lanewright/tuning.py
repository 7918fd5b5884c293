"""Size thresholds that control operator execution strategies. They affect speed and memory, never results.

Each is a Spark session setting, such as ``--conf spark.lanewright.broadcastBytes=268435456``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class IntSetting(NamedTuple):
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size of a broadcast lookup table.
BROADCAST_BYTES = IntSetting("spark.lanewright.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of 64-bit words in a broadcast key filter. At 20 keys per word, the false positive rate is about 25%.
KEY_FILTER_WORDS = IntSetting("spark.lanewright.keyFilterWords", 500_000)

# Number of rows of a single key sent to each task in a shuffled lookup join.
ROWS_PER_TASK = IntSetting("spark.lanewright.rowsPerTask", 250_000)

# Maximum on-disk input size for which deduplication shuffles all rows without counting duplicate ids first.
SMALL_INPUT_BYTES = IntSetting("spark.lanewright.smallInputBytes", 128 * 1024 * 1024)

# Maximum number of rows for which a group's median is computed with an in-memory sort.
SMALL_GROUP_ROWS = IntSetting("spark.lanewright.smallGroupRows", 50_000)

# Number of edges of a single node that each task traverses in the shortest-path search.
LINKS_PER_SHARD = IntSetting("spark.lanewright.linksPerShard", 2_000)

# Number of hub distances stored per node in the shortest-path search. More hubs improve pruning but widen the rows.
ROUTING_HUBS = IntSetting("spark.lanewright.routingHubs", 64)

# Maximum number of lines per output file when restoring an archived export.
LINES_PER_CHUNK = IntSetting("spark.lanewright.linesPerPiece", 250_000)
