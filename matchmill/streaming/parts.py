"""A mutable table, hash-partitioned so that a batch reads and rewrites only the partitions containing its keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmill.sources.tables import create_empty_dataframe
from matchmill.sources.warehouse import Warehouse

PART_BYTES = 32 * 2**20
MAX_PARTITIONS = 1024


class HashPartitionedTable:
    """A plain Parquet table partitioned into ``part=<n>`` directories by the hash of ``keys``.

    The table starts with one partition, and the count doubles whenever the average size exceeds `PART_BYTES`.
    Partition ids start at the partition count, so the count can be derived from any directory name.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, columns: str, *keys: Column | str
    ):
        self._warehouse = warehouse
        self._name = name
        self._schema = StructType.fromDDL(f"{columns}, part int")
        self._hash = F.hash(*keys)

    def create_if_absent(self) -> None:
        """Create an empty table if none exists."""
        if not self._warehouse.has(self._name):
            self._write(create_empty_dataframe(self._warehouse.spark, self._schema), 1)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the ids of the partitions that the keys in ``df`` hash to."""
        num_parts = self._count()
        return (
            [part for (part,) in df.select(self._part(num_parts)).distinct().collect()]
            if num_parts > 1
            else [1]
        )

    def read(self, partition_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self._warehouse.read(self._name, schema=self._schema)
        return (
            df
            if partition_ids is None
            else df.filter(F.col("part").isin(partition_ids))
        ).drop("part")

    def rewrite(self, df: DataFrame, partition_ids: Sequence[int]) -> None:
        """Overwrite the given partitions with ``df``, then repartition the table if it has grown too large."""
        num_parts = self._count()
        self._write(df, num_parts, [f"part={part}" for part in partition_ids])
        size_bytes = self._warehouse.folder.count_bytes(f"{self._name}.parquet")
        if (
            target_num_parts := min(
                2 ** (size_bytes // PART_BYTES).bit_length(), MAX_PARTITIONS
            )
        ) > num_parts:
            self._write(self.read(), target_num_parts)

    def _count(self) -> int:
        dir_names = self._warehouse.folder.names_in(f"{self._name}.parquet")
        part = next(
            (
                int(name.removeprefix("part="))
                for name in dir_names
                if name.startswith("part=")
            ),
            1,
        )
        return 2 ** (part.bit_length() - 1)

    def _part(self, num_parts: int) -> Column:
        return num_parts + F.pmod(self._hash, F.lit(num_parts))

    def _write(
        self, df: DataFrame, num_parts: int, partitions: Sequence[str] | None = None
    ) -> None:
        partitioned_df = df.withColumn("part", self._part(num_parts)).hint(
            "rebalance", "part"
        )
        self._warehouse.replace(
            {self._name: partitioned_df}, partition_by=["part"], partitions=partitions
        )
