"""Directory and marker-file operations on any file system that Spark can write to."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file, failing if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if `target` exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists already")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def make_temporary(self, folder: str) -> None:
        """Create a new directory that is deleted by `remove_temporary` or on application exit."""
        if self.exists(folder):
            raise FileExistsError(f"{folder} exists already")
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))

    def remove_temporary(self, folder: str) -> None:
        """Delete `folder` only if this application created it with `make_temporary`."""
        if self._fs.cancelDeleteOnExit(self._path(folder)):
            self._fs.delete(self._path(folder), True)
