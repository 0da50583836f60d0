"""Low-level WARC record serialization, and a reader that parses headers and decodes blocks lazily."""

import io
import struct
import zlib
from collections.abc import Iterator, Mapping

# Gzip member header whose "sl" extra field holds the compressed and uncompressed member sizes.
_MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_LENGTHS = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + _LENGTHS.size
_RECORD_END = b"\r\n\r\n"
_HEADER_STEP = 1 << 10
_BLOCK_STEP = 1 << 20
_INPUT_STEP = 1 << 13
_MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compress: bool = True
) -> bytes:
    """Serialize one WARC record, as a separate gzip member if ``compress`` is set.

    Null headers are omitted. Line breaks are percent-encoded so they cannot terminate a header.
    """
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
        if value is not None
    )
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _RECORD_END + block + _RECORD_END
    )
    if not compress:
        return record
    trailer = _LENGTHS.pack(zlib.crc32(record), len(record))
    body = zlib.compress(record, 4, -zlib.MAX_WBITS) + trailer
    return (
        _MEMBER_START
        + _LENGTHS.pack(_MEMBER_HEADER_BYTES + len(body), len(record))
        + body
    )


class RecordReader:
    """Iterates over the record headers of a plain or gzipped archive, with lowercased names.

    A record's block is decoded only if ``block`` is called before advancing. Otherwise the reader
    seeks past it, or decompresses and discards it if the gzip member does not declare its size.
    """

    def __init__(self, file: io.RawIOBase) -> None:
        self._file = io.BufferedReader(file, _BLOCK_STEP)
        self._gzipped = self._file.peek(2)[:2] == _MEMBER_START[:2]
        self._inflater = None
        self._member_end: int | None = None
        self._member_left = 0
        self._held = b""
        self._block_left = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while text := self._next_header():
            version, *lines = (
                text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
            )
            fields = (line.partition(":") for line in lines)
            headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
            if (
                not version.startswith("WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise WarcError(f"not the header of a WARC record: {text[:80]!r}")
            self._block_left = int(headers["content-length"])
            yield headers
            self._skip_block()

    def block(self) -> bytes:
        """Read the content block of the current record."""
        return b"".join(self._block_parts())

    def _next_header(self) -> str:
        while True:
            self._held = self._held.lstrip(b"\r\n")
            header, terminator, rest = self._held.partition(_RECORD_END)
            if terminator:
                self._held = rest
                return header.decode(errors="replace")
            chunk = self._decode(max(len(header), _HEADER_STEP))
            if header and not chunk or len(header) > _MAX_HEADER_BYTES:
                raise WarcError(f"a header does not end: {header[:80]!r}")
            if not chunk:
                return ""
            self._held += chunk

    def _block_parts(self) -> Iterator[bytes]:
        while self._block_left:
            self._held = self._held or self._decode(
                min(self._block_left + 4, _BLOCK_STEP)
            )
            if not self._held:
                raise WarcError("the archive ends inside a record")
            chunk, self._held = (
                self._held[: self._block_left],
                self._held[self._block_left :],
            )
            self._block_left -= len(chunk)
            yield chunk

    def _skip_block(self) -> None:
        to_skip = self._block_left - len(self._held)
        if to_skip > 0 and not self._gzipped:
            self._jump(self._file.tell() + to_skip)
        elif (
            to_skip > 0
            and self._member_end
            and self._member_left == to_skip + len(_RECORD_END)
        ):
            self._jump(self._member_end)
        else:
            for _ in self._block_parts():
                pass

    def _jump(self, position: int) -> None:
        self._file.seek(position - 1)
        if not self._file.read(1):
            raise WarcError("the archive ends inside a record")
        self._inflater, self._held, self._block_left = None, b"", 0

    def _decode(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` uncompressed bytes, returning empty bytes at EOF."""
        if not self._gzipped:
            return self._file.read(max_bytes)
        while self._inflater or self._open_member():
            compressed = self._file.read(max(max_bytes, _INPUT_STEP))
            data = self._inflater.decompress(compressed, max_bytes)
            member_eof = self._inflater.eof
            unread = (
                self._inflater.unused_data
                if member_eof
                else self._inflater.unconsumed_tail
            )
            self._file.seek(-len(unread), io.SEEK_CUR)
            self._member_left -= len(data)
            if member_eof:
                self._inflater = None
            elif not compressed and not data:
                raise WarcError("the archive ends inside a gzip member")
            if data:
                return data
        return b""

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._file.seek(start)
        self._member_end = None
        if (
            len(header) == _MEMBER_HEADER_BYTES
            and header[3] & 4
            and header[12:16] == _MEMBER_START[12:]
        ):
            compressed_size, self._member_left = _LENGTHS.unpack(header[16:])
            self._member_end = start + compressed_size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)
