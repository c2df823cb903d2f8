"""Executor-side I/O helpers for a single directory or file.

Spark's built-in readers skip empty files and names starting with `_` or `.`, and they list files on the driver.
These functions use Arrow file systems instead. Paths must be fully qualified Hadoop paths; globs are not expanded.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
READ_BYTES = 256 * 1024

_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path to an Arrow file system and the corresponding path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", path
    ).groups("")
    root_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _file_systems:
        _file_systems[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _file_systems[root_uri]
    return file_system, base_path.rstrip("/") + uri_path


def entry(path: str) -> tuple:
    """Return a listing entry: path, base name, directory flag, size and modification time."""
    file_system, fs_path = resolve_path(path)
    if (info := file_system.get_file_info(fs_path)).type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    return _to_listing_entry(path, info)


def entries(folder: str) -> Iterator[tuple]:
    """Yield a listing `entry` for each direct child of `folder`."""
    file_system, fs_path = resolve_path(folder)
    for info in file_system.get_file_info(fs.FileSelector(fs_path)):
        yield _to_listing_entry(f"{folder.rstrip('/')}/{info.base_name}", info)


def read_range(path: str, start: int, stop: int) -> bytes:
    if start >= stop:
        return b""
    with _open(path) as file:
        return file.read_at(stop - start, start)


def read_block(
    path: str, start: int, stop: int, delimiter: bytes
) -> Iterator[tuple[int, bytes]]:
    """Yield one (offset, bytes) block covering the `delimiter`-terminated segments that start in the range, if any."""
    with _open(path) as file:
        if start:
            start = _find_delimiter_end(file, delimiter, start - 1, stop)
        if start < stop:
            yield start, file.read_at(
                _find_delimiter_end(file, delimiter, stop - 1, file.size()) - start,
                start,
            )


def sha256(path: str) -> str:
    digest = hashlib.sha256()
    with _open(path) as file:
        while chunk := file.read(16 * READ_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def _to_listing_entry(path: str, info: fs.FileInfo) -> tuple:
    return (
        path,
        info.base_name,
        info.type == fs.FileType.Directory,
        info.size or 0,
        (info.mtime_ns or 0) // 1_000_000,
    )


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_path(path)
    return file_system.open_input_file(fs_path)


def _find_delimiter_end(
    file: pa.NativeFile, delimiter: bytes, start: int, limit: int
) -> int:
    for offset in range(start, limit, READ_BYTES):
        if (
            index := file.read_at(min(READ_BYTES, limit - offset), offset).find(
                delimiter
            )
        ) >= 0:
            return offset + index + 1
    return limit


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
