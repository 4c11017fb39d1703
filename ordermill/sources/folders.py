"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from functools import cache

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = _java_class(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._root)

    def names(self, subfolder: str = ".") -> list[str]:
        """List file and directory names directly under this path or the given ``subfolder``."""
        path = self._new_path(self._root, subfolder)
        if not self._files.exists(path):
            return []
        # Fetch the listing from the JVM as a single string to avoid several Py4J calls per entry.
        statuses = self._files.listStatus(path)
        paths = _java_class(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = _java_class(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{listing[1:-1]}".split(
            f",{self._files.makeQualified(path).toString()}/"
        )[1:]

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or below this path."""
        summary = self._files.getContentSummary(self._root)
        return summary.getFileCount(), summary.getLength()

    def holds(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._files.exists(self._new_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file. Fails if it already exists."""
        stream = self._files.create(self._new_path(self._root, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@cache
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)
