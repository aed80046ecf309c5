"""Join many blocks of rows with the same table without shuffling a replica of it for each block.

Spark writes a shuffle once and reuses it across plan branches. Blocks are therefore grouped into rounds, with one
branch per round, and all rounds read the same few replicas. The rounds still run in parallel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.side_tables import bucket
from reelrank.runtime import SHARD_BYTES_KEY, limit, materialize

# Maximum number of plan branches per table. Additional blocks are handled by adding replicas.
MAX_ROUNDS = 32


@dataclass(frozen=True)
class RoundSchedule:
    """A schedule of ``count`` rounds. In each round, each of the table's ``copies`` is joined with one row block."""

    count: int
    copies: int

    @classmethod
    def of(
        cls, spark: SparkSession, num_blocks: int, table_bytes: int
    ) -> RoundSchedule:
        """Schedule at least ``num_blocks`` blocks, preferring replicas to extra rounds while they fit in two shards."""
        replica_budget = max(
            1, 2 * limit(spark, SHARD_BYTES_KEY) // max(table_bytes, 1)
        )
        num_rounds = min(math.ceil(num_blocks / replica_budget), MAX_ROUNDS)
        return cls(num_rounds, math.ceil(num_blocks / num_rounds))

    def copy_for(self, key: str) -> Column:
        """Return the index of the replica that each row is joined with, based on its ``key``."""
        return bucket(key, self.copies)

    def deal(self, df: DataFrame, key: str) -> list[DataFrame]:
        """Split ``df`` by round. Rows are materialized by round, so no round computes or reads another's rows."""
        if self.count == 1:
            return [df]
        round_id = F.floor(bucket(key, self.count * self.copies) / self.copies)
        partitioned = materialize(
            df.withColumn("block_turn", round_id), partition_by="block_turn"
        )
        return [
            partitioned.where(F.col("block_turn") == round_id).drop("block_turn")
            for round_id in range(self.count)
        ]
