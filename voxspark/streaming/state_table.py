"""A state table rewritten per micro-batch, one version folder per batch id.

``foreachBatch`` may replay a batch after a failure. Version k is always
computed from version k-1 plus batch k and written to its own folder, so a
replay rewrites the same rows and changes nothing; readers take the newest
version that finished writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxspark.session import HadoopFS

FILES_PER_BATCH = 1000
"""Files that a micro-batch takes at most. Each batch has fixed costs, so one file at a time would make many
small files slow."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.fs = HadoopFS(spark, self.root)

    def _done(self) -> list[int]:
        out = []
        for name in self.fs.list_names(self.root):
            if name.startswith("v=") and self.fs.exists(f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame:
        """Newest finished version (below ``before`` if given), or an empty table."""
        versions = [v for v in self._done() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={versions[-1]}")

    def read_latest(self, keys: list[str]) -> DataFrame:
        """For tables whose versions hold changed rows only: the newest row of every key."""
        if not self._done():
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("v", T.LongType())])).parquet(self.root)
        values = [f.name for f in self.schema.fields if f.name not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "v").alias("_new")).select(*keys, "_new.*")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.root}/v={version}")
