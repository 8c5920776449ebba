"""Decompression of zip members on executors. Line splitting and parsing are left to Spark."""

import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa

from stargauge.sources.stores import SeekableStream, open_uri

CHUNK_SCHEMA = (
    "archive_name string, member string, chunk_no bigint, text string, problem string"
)
UNREADABLE = "unreadable"
INCOMPLETE = "missing_member"

CHUNK_BYTES = 1 << 20
CHUNKS_PER_BATCH = 10_000

# Exceptions that zipfile raises for truncated, corrupt or encrypted archives, or for unsupported
# compression methods. StorageError is deliberately excluded.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ARROW_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member", pa.string()),
        ("chunk_no", pa.int64()),
        ("text", pa.string()),
        ("problem", pa.string()),
    ]
)


def decompress_archives(
    batches: Iterable[pa.RecordBatch],
    members: Sequence[str],
    chunk_bytes: int,
    settings: Mapping[str, str],
) -> Iterator[pa.RecordBatch]:
    """Decompress archives, given by ``content`` or ``uri``, into bounded batches of text chunks."""
    buffered_rows, buffered_chars = [], 0
    for source in (
        record.as_py() for batch in batches for record in batch.to_struct_array()
    ):
        with _open_archive(source, settings) as stream:
            for row in iter_archive_rows(stream, members, chunk_bytes):
                buffered_rows.append({"archive_name": source["archive_name"], **row})
                buffered_chars += len(row.get("text", ""))
                if (
                    buffered_chars >= chunk_bytes
                    or len(buffered_rows) >= CHUNKS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(buffered_rows, _ARROW_SCHEMA)
                    buffered_rows, buffered_chars = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, _ARROW_SCHEMA)


def iter_archive_rows(
    stream: SeekableStream, members: Sequence[str], chunk_bytes: int
) -> Iterator[dict]:
    """Yield text chunks split at line boundaries, or one error row if the archive is invalid."""
    if error_code := _find_archive_error(stream, members):
        yield {"problem": error_code}
        return
    with zipfile.ZipFile(stream) as archive:
        for member in members:
            with archive.open(member) as member_file:
                chunk_no = 0
                while chunk := member_file.read(chunk_bytes) + member_file.readline():
                    text = chunk.decode(errors="replace")
                    yield {"member": member, "chunk_no": chunk_no, "text": text}
                    chunk_no += 1


def _open_archive(source: dict, settings: Mapping[str, str]) -> SeekableStream:
    """Open an archive as a seekable stream, from a URI (any size) or from in-memory content."""
    if source.get("uri"):
        return open_uri(source["uri"], settings)
    return SeekableStream(
        pa.BufferReader(source["content"] or b""), source["archive_name"]
    )


def _find_archive_error(stream: SeekableStream, members: Sequence[str]) -> str | None:
    """Return the archive's error code, or ``None`` if it is valid.

    Members are read in full to verify their checksums, so a corrupt archive yields no partial data.
    """
    try:
        with zipfile.ZipFile(stream) as archive:
            if not set(members) <= set(archive.namelist()):
                return INCOMPLETE
            for member in members:
                with archive.open(member) as member_file:
                    while member_file.read(CHUNK_BYTES):
                        pass
    except DAMAGE:
        return UNREADABLE
    return None
