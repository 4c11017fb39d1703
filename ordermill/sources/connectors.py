"""External tables accessed through any Spark data source, such as the MongoDB connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.schema import TableSpec


@dataclass(frozen=True)
class ExternalTable:
    """A table or collection identified by a data source ``format`` and its ``options``."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the table with only the columns declared in ``spec``."""
        return (
            spark.read.format(self.format)
            .schema(spec.ddl)
            .options(**self.options)
            .load()
        )

    def read_or_empty(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the table, or return an empty DataFrame if its path does not exist."""
        try:
            return self.read(spark, spec)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.range(0).select().to(StructType.fromDDL(spec.ddl))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Idempotency depends on the data source and its options."""
        df.write.save(format=self.format, mode="append", **self.options)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df`` using the data source's overwrite mode."""
        df.write.save(format=self.format, mode="overwrite", **self.options)
