"""Binary files on shared storage, written and read inside tasks."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", location))


def write_file(location: str, content: bytes | memoryview) -> None:
    system, path = file_system(location)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        out.write(content)


def map_file(location: str) -> pa.Buffer:
    """A file's content: memory-mapped where the storage is mounted, else read."""
    system, path = file_system(location)
    if isinstance(system, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return file.read_buffer()
    with system.open_input_file(path) as file:
        return file.read_buffer()
