"""Basic file operations using the same Hadoop FileSystem API as Spark."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """A client for the file system containing ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a folder. Use only for folders that this job created."""
        self._system.delete(self._path(path), True)

    def folders_in(self, path: str) -> list[str]:
        """Return the sorted subfolder names, excluding those that Spark treats as hidden."""
        entries = self._system.listStatus(self._path(path)) if self.exists(path) else []
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def usage(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under a path."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, source: str, destination: str) -> bool:
        """Rename a folder. If ``destination`` exists, leave ``source`` in place and return False.

        Hadoop moves a folder *into* an existing destination, so when two callers race, exactly one
        succeeds. The other detects its folder nested in the destination and moves it back.
        """
        if self.exists(destination):
            return False
        renamed = self._system.rename(self._path(source), self._path(destination))
        nested_path = f"{destination}/{source.rpartition('/')[2]}"
        if self.exists(nested_path):
            self._system.rename(self._path(nested_path), self._path(source))
            return False
        return renamed
