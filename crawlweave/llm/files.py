"""Binary file writes and random-access reads from tasks, on any Arrow filesystem: a shared mount, HDFS, S3 or GCS."""

import hashlib
import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path, re.DOTALL):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def write_content_addressed(directory: str, suffix: str, content: bytes) -> str:
    """Write a file named after its content hash and return the file name.

    The write is atomic and idempotent: a retried task cannot write different bytes under the same name.
    The table of file names that Spark commits afterwards determines which files are valid.
    """
    filesystem, dir_path = _resolve_filesystem(directory)
    filename = hashlib.sha256(content).hexdigest()[:32] + suffix
    temp_path = f"{dir_path}/_pending-{uuid.uuid4().hex}"
    filesystem.create_dir(dir_path)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{dir_path}/{filename}")
    return filename


def open_file(path: str) -> pa.NativeFile:
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)
