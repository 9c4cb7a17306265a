"""Small-file operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory whose contents are accessed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(path)
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root_path).toString()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the files and directories that match a glob pattern."""
        return [
            self._relative_name(status)
            for status in self._fs.globStatus(self._locate(pattern)) or ()
        ]

    def _relative_name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, contents: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named directory created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._hadoop_path(self.path))
        self._issued: set[str] = set()

    def new_path(self, prefix: str) -> str:
        """Return a new unique path in this directory."""
        path = f"{self.path}/{prefix}-{uuid4().hex}"
        self._issued.add(path)
        return path

    def free(self, path: str) -> None:
        """Delete a path returned by :meth:`new_path` without waiting for exit. Any other path raises ``KeyError``."""
        self._issued.remove(path)
        self._fs.delete(self._hadoop_path(path), True)
