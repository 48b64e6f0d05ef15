"""File system helpers for any storage that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if ``path`` already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_pending-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        created = not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )
        if not created:
            self._system.delete(temp_path, False)
        return created


class ManagedFolder(HadoopFileSystem):
    """A new, uniquely named folder inside ``parent``.

    These are the only folders the library deletes, so data that existed before the run
    cannot be lost.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system.mkdirs(self._path(self.path))

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path(self.path))
