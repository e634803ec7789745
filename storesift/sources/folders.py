"""Output folders made of numbered, atomically published parts.

A part is written to a hidden path and then renamed, so readers never see partial output,
even if a job fails. This requires a file system with atomic directory renames, as Spark's
own streaming checkpoints do. Published parts are never deleted or overwritten.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_hadoop(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def has(self, child: str) -> bool:
        """Return whether the relative path `child` exists."""
        return self._files.exists(self._to_hadoop(self._root, child))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._files.isFile(self._root)

    def size_up_to(self, max_bytes: int) -> int:
        """Return the total size in bytes, capped at `max_bytes`. Listing stops at the cap."""
        total_bytes = 0
        files = self._files.listFiles(self._root, True)
        while total_bytes < max_bytes and files.hasNext():
            total_bytes += files.next().getLen()
        return min(total_bytes, max_bytes)

    @contextmanager
    def publish(self, name: str) -> Iterator[str]:
        """Yield a hidden path to write to, and rename it to `name` on success."""
        pending_name = f"_pending/{uuid.uuid4().hex}"
        yield f"{self.path}/{pending_name}"
        self.rename(pending_name, name)

    def rename(self, child: str, new_name: str) -> None:
        """Rename `child` to `new_name`, which must not already exist."""
        source = self._to_hadoop(self._root, child)
        target = self._to_hadoop(self._root, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(
                f"cannot publish {self.path}/{new_name}: is another job writing?"
            )

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a temporary subfolder, yield its path, and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        temp_path = self._to_hadoop(self._root, name)
        self._files.mkdirs(temp_path)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(temp_path, True)


class NumberedParts:
    """The published parts `<prefix>0`, `<prefix>1`, ... of a folder that has a single writer."""

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self._folder = Folder(spark, path)
        self._prefix = prefix

    def numbers(self) -> list[int]:
        """Return the published part numbers in ascending order."""
        matches = (
            re.fullmatch(f"{self._prefix}([0-9]+)", name)
            for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def has(self, number: int) -> bool:
        """Return whether the given part is published, without listing the folder."""
        return self._folder.has(self._name(number))

    def path_of(self, number: int) -> str:
        """Return the path of the given part, whether or not it exists yet."""
        return f"{self._folder.path}/{self._name(number)}"

    def latest_path(self) -> str:
        """Return the path of the latest part. Raises FileNotFoundError if there is none."""
        numbers = self.numbers()
        if not numbers:
            raise FileNotFoundError(f"nothing was written to {self._folder.path}")
        return self.path_of(numbers[-1])

    def paths_with(self, child: str) -> list[str]:
        """Return the path of `child` in every part that contains it."""
        children = [f"{self._name(number)}/{child}" for number in self.numbers()]
        return [
            f"{self._folder.path}/{name}" for name in children if self._folder.has(name)
        ]

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[str]:
        """Yield a path to write to, then publish it as part `number` (by default the next one)."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        with self._folder.publish(self._name(number)) as pending_path:
            yield pending_path

    def _name(self, number: int) -> str:
        return f"{self._prefix}{number:06d}"


def batch_parts(spark: SparkSession, path: str) -> NumberedParts:
    """Return the batches of an append-only folder. Spark reads them as partitions."""
    return NumberedParts(spark, path, "batch=")


def version_parts(spark: SparkSession, path: str) -> NumberedParts:
    """Return the parts of a versioned folder, where each version supersedes the previous one."""
    return NumberedParts(spark, path, "v")
