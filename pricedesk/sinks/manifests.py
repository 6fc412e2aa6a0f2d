"""A table's directory: its numbered manifests and the data directories they reference.

    <table>/_manifests/000001.json, 000002.json, ...

Manifest commits are atomic: if two writers commit the same number, only one succeeds. This is guaranteed on HDFS
and on local or mounted disks; on an object store, use only one writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

# Data directories created by this application. Deletes are restricted to these.
_own_folders: set[str] = set()


class TableFolder:
    """Manages metadata files and data directories on any Hadoop file system. Names are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def newest_manifest(self) -> dict | None:
        """Return the latest manifest, if any. Numbers are contiguous, so binary search finds it efficiently."""

        def is_unused(number: int) -> bool:
            return not self._system.exists(self._path(_manifest_name(number)))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        return self.manifest(latest_number) if latest_number else None

    def manifest(self, number: int) -> dict:
        """Read the manifest with the given number."""
        return json.loads(self.read(_manifest_name(number)))

    def commit(self, manifest: dict) -> bool:
        """Commit a manifest. Return False if one with the same ``number`` already exists."""
        return self.publish(_manifest_name(manifest["number"]), json.dumps(manifest))

    def new_name(self, prefix: str) -> str:
        """Generate a unique data directory name and register it as owned by this application."""
        name = f"{prefix}{uuid.uuid4().hex[:12]}"
        _own_folders.add(f"{self._root}/{name}")
        return name

    def is_own(self, name: str) -> bool:
        """Return whether ``name`` is, or is inside, a directory registered by ``new_name``."""
        return f"{self._root}/{name.partition('/')[0]}" in _own_folders

    def delete(self, name: str) -> None:
        """Recursively delete a directory owned by this application."""
        if not self.is_own(name):
            raise PermissionError(
                f"{self._root}/{name} was not written by this application"
            )
        self._system.delete(self._path(name), True)

    def hand_over(self, name: str, destination: TableFolder, new_name: str) -> None:
        """Move a directory owned by this application into another table on the same file system."""
        if not self.is_own(name):
            raise PermissionError(
                f"{self._root}/{name} was not written by this application"
            )
        target_path = destination._path(new_name)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(name), target_path):
            raise OSError(
                f"{self._root}/{name} could not be moved to {destination._root}/{new_name}"
            )

    def list(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._path(pattern)) or ()
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a directory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return self._claim(temp_path, target_path)
        finally:
            self._system.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> bool:
        """Publish ``temp_path`` at ``target_path`` unless the target exists, and return whether it succeeded.

        On HDFS, a rename fails if the target exists. A local rename would overwrite it, so a hard link is used instead.
        """
        if self._system.getUri().getScheme() != "file":
            return not self._system.exists(target_path) and self._system.rename(
                temp_path, target_path
            )
        try:
            os.link(
                *(
                    self._system.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target_path)
                )
            )
        except FileExistsError:
            return False
        return True

    def _path(self, name: str):
        return self._hadoop_path(f"{self._root}/{name}")


def _manifest_name(number: int) -> str:
    return f"_manifests/{number:06d}.json"
