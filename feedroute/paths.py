"""Small file operations on whatever file system a path names.

Uses the Hadoop ``FileSystem`` that Spark itself reads and writes through, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """File operations for paths on one Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path_cls(path).getFileSystem(conf)

    def _p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_dir(self, path: str) -> bool:
        p = self._p(path)
        return bool(self._fs.exists(p)) and bool(self._fs.getFileStatus(p).isDirectory())

    def resolve(self, path: str) -> str:
        """Where an existing ``path`` really lies, if this file system only stands for others."""
        return self._fs.resolvePath(self._p(path)).toString() if self._fs.getScheme() == "viewfs" else path

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list_data_files(self, path: str) -> list[str]:
        """Full paths of the files in ``path`` whose names do not start with ``_`` or ``.``."""
        if not self.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(self._p(path)):
            name = status.getPath().getName()
            if status.isFile() and not name.startswith(("_", ".")):
                out.append(status.getPath().toString())
        return sorted(out)

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def list_names(self, path: str) -> list[str]:
        """Names of all entries in ``path``, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(self._p(path)))

    def touch(self, path: str) -> None:
        """Create an empty marker file, replacing any file of that name."""
        self._fs.create(self._p(path), True).close()

    def write_bytes(self, path: str, data: bytes) -> None:
        """Write ``data`` to ``path``, replacing any file of that name."""
        stream = self._fs.create(self._p(path), True)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        """Delete ``path`` recursively; callers pass only folders they made themselves."""
        self._fs.delete(self._p(path), True)
