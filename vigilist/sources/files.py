"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def absolute(self) -> str:
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically via a rename. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def make_subfolder(self, name: str) -> str:
        self._fs.mkdirs(self._child(name))
        return f"{self.path}/{name}"


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier.

    This package never deletes anything other than these directories and their contents.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._created = self._hadoop_path(self.path)
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def remove_subfolder(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def remove(self) -> None:
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)
