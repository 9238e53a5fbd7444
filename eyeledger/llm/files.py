"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

from pyarrow import fs


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system (local, HDFS or an object store) and the path in it that a URI names."""
    return fs.FileSystem.from_uri(path)


def create_folder(path: str) -> None:
    system, local = store(path)
    system.create_dir(local, recursive=True)
