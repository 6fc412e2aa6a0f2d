"""Fast reader for small, simple zip files, where ``zipfile`` spends far longer on setup than on decompression."""

from __future__ import annotations

import sys
import zlib
from struct import unpack_from
from zipfile import ZIP_DEFLATED, ZIP_STORED

from pyspark import cloudpickle

_END, _END_SIZE = "<8s4x2LH", 22
_ENTRY, _ENTRY_SIZE = "<4s2x3H4x3LHL8xL", 46
_HEADER, _HEADER_SIZE = "<4s22x2H", 30
# General purpose flag bits for compression level, data descriptor and UTF-8 file names.
_SUPPORTED_FLAGS = 0x80E


class SimpleZipReader:
    """Provide ``namelist`` and ``read`` for archives without comments, extensions or encryption.

    Raises on unsupported or corrupt archives, in which case callers should fall back to ``zipfile``.
    """

    def __init__(self, content: bytes):
        directory_end = len(content) - _END_SIZE
        signature, directory_size, pos, comment_len = unpack_from(
            _END, content, directory_end
        )
        if (
            signature != b"PK\5\6\0\0\0\0"
            or comment_len
            or pos + directory_size != directory_end
        ):
            raise ValueError("no plain directory")
        self._content = content
        self._members = {}
        min_offset = 0
        while pos != directory_end:
            signature, version, flags, *member, name_len, extras, offset = unpack_from(
                _ENTRY, content, pos
            )
            if (
                signature != b"PK\1\2"
                or version > 20
                or flags & ~_SUPPORTED_FLAGS
                or extras
                or offset < min_offset
            ):
                raise ValueError("no plain entry")
            _, _, compressed_size, _ = member
            pos = pos + _ENTRY_SIZE + name_len
            min_offset = offset + _HEADER_SIZE + name_len + compressed_size
            self._members[content[pos - name_len : pos].decode("ascii")] = (
                offset,
                *member,
            )
        if min_offset > directory_end - directory_size:
            raise ValueError("members run into the directory")

    def namelist(self) -> list[str]:
        """Return the names of all archive members."""
        return list(self._members)

    def read(self, name: str) -> bytes:
        """Return a member's bytes after validating its size and checksum."""
        offset, method, checksum, compressed_size, uncompressed_size = self._members[
            name
        ]
        signature, name_len, extra_len = unpack_from(_HEADER, self._content, offset)
        name_end = offset + _HEADER_SIZE + name_len
        name_matches = self._content[name_end - name_len : name_end] == name.encode()
        if (
            signature != b"PK\3\4"
            or not name_matches
            or method not in (ZIP_STORED, ZIP_DEFLATED)
        ):
            raise ValueError("no plain member")
        data = self._content[
            name_end + extra_len : name_end + extra_len + compressed_size
        ]
        if method == ZIP_DEFLATED:
            decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
            data = decompressor.decompress(data, uncompressed_size + 1)
            if decompressor.unused_data or not decompressor.eof:
                raise ValueError("member of another length")
        if len(data) != uncompressed_size or zlib.crc32(data) != checksum:
            raise ValueError("damaged member")
        return data


# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
