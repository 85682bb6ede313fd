"""Per-job access to the school's source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rollcall.sources.connectors import FrameSource, SourceLike, as_source


class School:
    """A data source bound to a Spark session."""

    def __init__(self, spark: SparkSession, source: SourceLike) -> None:
        self.spark = spark
        self.source = as_source(source)
        self._is_small: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        return self.source.scan_table(self.spark, name)

    def with_table(self, name: str, df: DataFrame) -> "School":
        """Return a copy with one table overridden by ``df``, such as a single load of the log or a stream of it."""
        return School(self.spark, FrameSource({name: df}, fallback=self.source))

    def lookup(self, df: DataFrame, *source_tables: str) -> DataFrame:
        """Add a broadcast hint to ``df`` if all of its source tables are measured to be small.

        Otherwise return it unchanged, so Spark uses a shuffle join and splits any skewed partitions.
        """
        return (
            broadcast(df) if all(self.is_small(name) for name in source_tables) else df
        )

    def is_small(self, name: str) -> bool:
        """Return whether a table is small enough to broadcast. The result is cached per job."""
        if name not in self._is_small:
            self._is_small[name] = self.source.is_small(self.spark, name)
        return self._is_small[name]
