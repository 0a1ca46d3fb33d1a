"""Executor-side I/O for custom file formats, using Arrow to access a shared file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at a Hadoop-style URI for random access."""
    arrow_fs, path = resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file that is renamed to ``uri`` on success.

    A failed task leaves at most a hidden temporary file, and a retried task writes the same content to the same path.
    """
    arrow_fs, path = resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    arrow_fs.move(temp_path, path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(//[^/]*)?(.*)", uri, re.DOTALL
    ).groups("//")
    # Hadoop and Arrow use different URI schemes for S3, and Hadoop does not percent-encode its paths.
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}{quote(path)}"
    )
