"""Random-access file reads in Python workers, where Spark's file system client is unavailable."""

import io
from collections.abc import Mapping
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

S3_SCHEMES = ("s3", "s3a", "s3n")
# URI schemes that Arrow can open with the session's Hadoop settings, and those settings' prefixes.
CONFIGURABLE_SCHEMES = ("file", "hdfs", *S3_SCHEMES)
SETTING_PREFIXES = ("fs.", "dfs.", "hadoop.security.")
# Maps Hadoop S3 keys, without the ``fs.s3a.`` prefix, to Arrow option names.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class StorageError(Exception):
    """A storage failure that does not imply a corrupt file. It fails the task so Spark retries.

    This is not an ``OSError`` because file format readers treat those as data corruption.
    """


class SeekableStream(io.RawIOBase):
    """A seekable stream that distinguishes storage failures from out-of-range file offsets."""

    def __init__(self, source: pa.NativeFile, name: str):
        self._source, self.name = source, name
        self._position, self._size = 0, source.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        new_position = offset + (0, self._position, self._size)[whence]
        if new_position < 0:
            raise OSError(f"{self.name} has no byte {new_position}")
        self._position = new_position
        return new_position

    def read(self, size: int = -1) -> bytes:
        remaining_bytes = max(self._size - self._position, 0)
        bytes_to_read = remaining_bytes if size < 0 else min(size, remaining_bytes)
        try:
            data = (
                self._source.read_at(bytes_to_read, self._position)
                if bytes_to_read
                else b""
            )
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"cannot read {self.name}: {error}") from error
        if len(data) < bytes_to_read:
            raise StorageError(
                f"{self.name} ended before its stated {self._size} bytes"
            )
        self._position += bytes_to_read
        return data

    def close(self) -> None:
        self._source.close()
        super().close()


def open_uri(uri: str, settings: Mapping[str, str]) -> SeekableStream:
    """Open the file at ``uri``, applying the Hadoop ``settings`` that Arrow supports."""
    parts = urlsplit(uri)
    try:
        if parts.scheme == "hdfs":
            host = f"hdfs://{parts.netloc}" if parts.netloc else "default"
            filesystem, path = fs.HadoopFileSystem(
                host, 0, extra_conf=settings
            ), unquote(parts.path)
        elif parts.scheme in S3_SCHEMES:
            filesystem = fs.S3FileSystem(**get_s3_options(parts.netloc, settings))
            path = parts.netloc + unquote(parts.path)
        else:
            filesystem, path = fs.FileSystem.from_uri(quote(uri, safe=":/@%"))
        return SeekableStream(filesystem.open_input_file(path), uri)
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"cannot open {uri}: {error}") from error


def get_s3_options(bucket: str, settings: Mapping[str, str]) -> dict[str, str]:
    """Return Arrow's S3 options for a bucket. Per-bucket settings override global ones."""
    return {
        arrow_option: value
        for prefix in ("fs.s3a.", f"fs.s3a.bucket.{bucket}.")
        for hadoop_key, arrow_option in S3_OPTIONS.items()
        if (value := settings.get(prefix + hadoop_key))
    }
