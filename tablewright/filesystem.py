"""Directory listings and small metadata file I/O on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")


class HadoopPath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` on HDFS or an object store.

        If the path exists, mount table links (as in a ``viewfs:`` URI) are resolved first.
        """
        resolved_path = (
            self._system.resolvePath(self._path)
            if self.exists()
            else self._system.makeQualified(self._path)
        )
        uri = resolved_path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def resolve_reader_path(spark: SparkSession, path: str) -> str:
    """Escape glob metacharacters if the literal path exists, since Spark readers treat ``run[1]`` as a glob."""
    escaped_path = _GLOB_METACHARACTER.sub(r"\\\g<0>", path)
    return (
        escaped_path
        if escaped_path != path and HadoopPath(spark, path).exists()
        else path
    )
