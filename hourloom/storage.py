"""Utilities for the cluster file system: staging, atomic publishing and dataset versioning.

Output is written to a hidden staging folder and published with a single rename, so readers never
see a partial write. Rewriting a dataset creates a new version in an `edition=N` folder; older
versions are left for the storage retention policy to expire.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from hourloom.errors import JobError, MissingInputError

_DIGITS = 8


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_inputs(spark: SparkSession, **paths: str) -> None:
    """Raise `MissingInputError` listing any inputs that do not exist."""
    missing = [
        f"{name} ({path})" for name, path in paths.items() if not exists(spark, path)
    ]
    if missing:
        raise MissingInputError("missing input: " + ", ".join(missing))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with its scheme, as in Spark's file listings."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a locally mounted file system rather than in a remote store."""
    return qualify_path(spark, path).startswith("file:")


def get_executor_file_system(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system usable on executors, and the equivalent of `path` on it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match `pattern`, sorted by name."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under `folder` matches `pattern`."""
    return len(_glob(spark, folder, pattern)) > 0


def count_files(df: DataFrame) -> int:
    """Count the input files of `df` without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, which must not exist yet."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


class Staging:
    """Context manager for a hidden staging folder, which is deleted on exit unless published."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark, self._is_needed = spark, False
        self.folder = f"{parent}/_staging-{uuid.uuid4().hex}"

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_exc_info) -> None:
        if not self._is_needed:
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.folder)
            file_system.delete(hadoop_path, True)

    @contextmanager
    def kept_on_failure(self) -> Iterator[None]:
        """Keep the staging folder if this block fails, so a later run can recover from it."""
        self._is_needed = True
        yield
        self._is_needed = False

    def publish(self, path: str) -> None:
        """Rename the staging folder to `path`; fail if another writer created it first."""
        file_system, source = _resolve_hadoop_path(self._spark, self.folder)
        _, target = _resolve_hadoop_path(self._spark, path)
        file_system.mkdirs(target.getParent())
        if file_system.exists(target) or not file_system.rename(source, target):
            raise JobError(f"cannot publish {path}: is another job writing there?")

    def publish_file(self, name: str, folder: str, mtime_ms: int) -> None:
        """Move a staged file to `folder`, setting its modification time in epoch milliseconds."""
        file_system, source = _resolve_hadoop_path(self._spark, f"{self.folder}/{name}")
        file_system.setTimes(source, mtime_ms, -1)
        if not file_system.rename(
            source, _resolve_hadoop_path(self._spark, f"{folder}/{name}")[1]
        ):
            raise JobError(f"cannot publish {name} in {folder}")


def _find_max_folder_number(spark: SparkSession, folder: str, label: str) -> int:
    """Return the highest N among the `label=N` subfolders of `folder`, or 0 if there are none."""
    matches = _glob(spark, folder, f"{label}={'[0-9]' * _DIGITS}")
    return (
        int(matches[len(matches) - 1].getPath().getName()[-_DIGITS:]) if matches else 0
    )


def format_numbered_folder(label: str, number: int) -> str:
    """Format a `label=N` folder name, zero-padded so that names sort in numeric order."""
    return f"{label}={number:0{_DIGITS}d}"


def get_next_numbered_folder(spark: SparkSession, folder: str, label: str) -> str:
    """Return the path of the next `label=N` subfolder of `folder`, starting at 1."""
    return f"{folder}/{format_numbered_folder(label, _find_max_folder_number(spark, folder, label) + 1)}"


def find_latest_numbered_folder(
    spark: SparkSession, folder: str, label: str
) -> str | None:
    """Return the path of the highest-numbered `label=N` subfolder of `folder`, if any."""
    number = _find_max_folder_number(spark, folder, label)
    return f"{folder}/{format_numbered_folder(label, number)}" if number else None


def find_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of a dataset's latest version, or None if it has no versions."""
    return find_latest_numbered_folder(spark, path, "edition")


def current(spark: SparkSession, path: str) -> str:
    """Resolve `path` to its latest version, or return it unchanged if it has no versions."""
    return find_latest_version(spark, path) or path


@contextmanager
def new_numbered(spark: SparkSession, path: str, label: str) -> Iterator[str]:
    """Yield a staging folder, published on success as the next `label=N` subfolder."""
    target = get_next_numbered_folder(spark, path, label)
    with Staging(spark, path) as staging:
        yield staging.folder
        make_folder(spark, staging.folder)
        staging.publish(target)


def create_version(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Yield a staging folder, published on success as the latest version of `path`."""
    return new_numbered(spark, path, "edition")
