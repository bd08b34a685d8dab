"""Tables that are replaced as a whole, without a moment at which rows are missing.

Every version is written to a folder of its own.  Spark puts its success mark there when
all files are in place, and readers take the newest version that has one.  A writer that
is stopped half-way leaves the version before it untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    """A table at ``path``, written and read as whole versions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: list[str] = []

    def _numbers(self) -> list[int]:
        if not self._files.exists(self._folder):
            return []
        return sorted(int(f.getPath().getName()[1:]) for f in self._files.listStatus(self._folder))

    def _complete(self, number: int) -> bool:
        return self._files.exists(self._folder.suffix(f"/v{number}/_SUCCESS"))

    def read(self) -> DataFrame | None:
        """The newest complete version, or None before the first one."""
        for number in reversed(self._numbers()):
            if self._complete(number):
                return self.spark.read.schema(self.schema).parquet(f"{self.path}/v{number}")
        return None

    def rows(self) -> DataFrame:
        """The newest complete version, without rows before the first one."""
        found = self.read()
        return self.spark.createDataFrame([], self.schema) if found is None else found

    def replace(self, df: DataFrame) -> DataFrame:
        """Write a new version and return it; of the versions this object wrote, the last two are kept."""
        number = max(self._numbers(), default=0) + 1
        df.select(self.schema.names).write.parquet(f"{self.path}/v{number}")
        self._made.append(f"/v{number}")
        if len(self._made) > 2:
            self._files.delete(self._folder.suffix(self._made.pop(0)), True)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v{number}")
