"""Hadoop file system operations not provided by Spark's readers and writers."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system containing ``directory``. Never overwrites files."""

    def __init__(self, spark: SparkSession, directory: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(directory).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, uri: str) -> int:
        """Return a file's size in bytes, given an escaped URI as in ``DataFrame.inputFiles``."""
        path = self._path(getattr(self._jvm, "java.net.URI")(uri))
        return self._system.getFileStatus(path).getLen()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_bytes``."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a directory created by this run."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path(path))
