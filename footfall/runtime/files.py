"""File utilities for any file system that Spark can access."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Wrapper around the Hadoop FileSystem API that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_folders: set[str] = set()

    def _resolve(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder. The path must exist."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def new_folder(self, prefix: str) -> str:
        """Create a folder at ``prefix`` plus a unique suffix and return its path."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self.make_folder(path)
        self._own_folders.add(path)
        return path

    def discard_if_own(self, path: str) -> bool:
        """Delete a folder created by this instance's ``new_folder``, or a direct subfolder of one.

        Any other path is ignored. Returns whether the folder was deleted.
        """
        if self._own_folders.isdisjoint([path, path.rpartition("/")[0]]):
            return False
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)
        self._own_folders.discard(path)
        return True
