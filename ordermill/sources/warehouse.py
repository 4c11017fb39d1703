"""The warehouse that jobs read from and write to."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ordermill.schema import TableSpec
from ordermill.session import new_work_folder
from ordermill.sources.folders import Folder
from ordermill.sources.tables import Table


class Warehouse:
    """The tables and streaming checkpoints of a single shop.

    ``warehouse[spec]`` returns the table at ``<root>/<name>``, unless ``locations`` overrides the
    path for that name.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._locations = dict(locations or {})
        self._tables: dict[TableSpec, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, spec, self.location(spec.name))
        return self._tables[spec]

    def location(self, name: str) -> str:
        """Return the path of the named table or table group."""
        return self._locations.get(name, f"{self.root}/{name}")

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.location('checkpoints')}/{job_name}"

    def has_run(self, job_name: str) -> bool:
        """Return whether a streaming job has a checkpoint in this warehouse."""
        return Folder(self.spark, self.location("checkpoints")).holds(job_name)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared folder."""
    return Warehouse(spark, new_work_folder(spark))
