"""Files that tasks open themselves, on any shared file system that Arrow can reach."""

import os
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        local = path.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), os.path.abspath(local)
    # Hadoop's name for the S3 protocol differs from Arrow's.
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )


def exists(path: str) -> bool:
    """Whether a file or folder is there."""
    system, inner = resolve_filesystem(path)
    return system.get_file_info(inner).type != fs.FileType.NotFound


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, making its folder if need be."""
    system, inner = resolve_filesystem(path)
    system.create_dir(inner.rpartition("/")[0])
    return system.open_output_stream(inner, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    system, inner = resolve_filesystem(path)
    return system.open_input_file(inner)
