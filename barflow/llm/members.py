"""Multi-member gzip files, each written by a single task and read by byte range.

Paths are URIs on any filesystem that Arrow supports: a mounted directory, HDFS, S3 or GCS.
"""

import uuid
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
LOCATION_TYPE = "struct<file string, offset long, length long>"


class MemberLocation(NamedTuple):
    """The file name and byte range of a gzip member."""

    file: str
    offset: int
    length: int


class MemberWriter(NamedTuple):
    """Appends gzip members to an open file."""

    file: str
    stream: pa.NativeFile

    def add(self, content: bytes) -> MemberLocation:
        """Append ``content`` as an independent gzip member and return its location."""
        offset = self.stream.tell()
        return MemberLocation(
            self.file,
            offset,
            self.stream.write(zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)),
        )


@contextmanager
def new_member_file(folder: str, suffix: str) -> Iterator[MemberWriter]:
    """Open a uniquely named file so that two task attempts never write to the same path."""
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    filename = uuid.uuid4().hex + suffix
    with filesystem.open_output_stream(
        f"{path}/{filename}", None, buffer_size=1 << 20
    ) as stream:
        yield MemberWriter(filename, stream)


class MemberReader(AbstractContextManager):
    """Reads gzip members from the files in a folder, keeping the most recent file open."""

    def __init__(self, folder: str):
        self._store, self._path = FileSystem.from_uri(folder)
        self._name = self._file = None

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress one member. Corrupt data fails the checksum and raises an error."""
        if file != self._name:
            self.__exit__()
            self._name, self._file = file, self._store.open_input_file(
                f"{self._path}/{file}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()
