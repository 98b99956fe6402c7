"""Decode one encoding layer from spans of a text, mapping each decoded character back to its source offsets.

Bytes are represented as Latin-1 text, one character per byte, so the same patterns apply to every layer.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from html.entities import html5

import numpy as np
import zstandard

# These patterns behave identically in Python's re and Arrow's RE2.
PERCENT_ESCAPE = r"%[0-9A-Fa-f]{2}"
UNICODE_ESCAPE = (
    r"(?:\\u|%u)[0-9A-Fa-f]{4}|\\U00[01][0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}|\\[\\\"'/]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon|plus|sol|percnt);"
    # Full-width ASCII and invisible characters, as code points and as UTF-8 bytes. Dropping NUL also handles UTF-16.
    "|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]|\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]|\\x00"
)
BASE64_START = r"[A-Za-z0-9+/_-]{16}"

_ESCAPE = re.compile(f"(?P<url>{PERCENT_ESCAPE})|(?P<unicode>{UNICODE_ESCAPE})")
_BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]*={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"
)
_URL_SAFE = str.maketrans("-_", "+/", "\r\n=")
_CODE_POINT = re.compile(r"&#([0-9]+);|(?:&#|[\\%])[uUxX]\{?([0-9A-Fa-f]+)[;}]?")
_LINE = re.compile(r"[^\n]+")

# Magic bytes for each compression format.
COMPRESSED_START = r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01^\x9c\xda])|(?P<zstd>\(\xb5/\xfd)|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
_COMPRESSED = re.compile(COMPRESSED_START)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(wbits=31),
    "zlib": zlib.decompressobj,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=256 << 20),
}
_DECOMPRESSION_ERRORS = (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError)
_DECOMPRESS_CHUNK_BYTES = 256


@dataclass(frozen=True)
class DecodedSpan:
    """The decoded content of the source text from ``start`` to ``end``.

    ``trace`` returns each decoded character's source offsets, relative to ``start``. It is expensive, so it is only
    called once a match has been found.
    """

    encoding: str
    start: int
    end: int
    text: str
    trace: Callable[[], np.ndarray]

    @cached_property
    def _sources(self) -> np.ndarray:
        return self.trace()

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map the decoded range ``[start, end)`` to its span in the encoded text."""
        return self.start + int(self._sources[start, 0]), self.start + int(
            self._sources[end - 1, 1]
        )


def _decode_escape(escape: re.Match) -> str:
    text = escape[0]
    if escape.lastgroup == "url":
        return chr(int(text[1:], 16))
    if code_point := _CODE_POINT.fullmatch(text):
        return chr(
            min(
                int(code_point[1]) if code_point[1] else int(code_point[2], 16),
                sys.maxunicode,
            )
        )
    if text[0] in "\\&":
        return html5.get(text[1:], text[1:])
    character = text if len(text) == 1 else text.encode("latin-1").decode()
    return (
        ""
        if unicodedata.category(character).startswith("C")
        else unicodedata.normalize("NFKC", character)
    )


def _unescape_line(line: re.Match) -> DecodedSpan:
    """Decode all escapes in a line in one pass, so different decoding orders do not multiply the layers."""
    text = line[0]

    def build_offset_map() -> np.ndarray:
        offsets = np.arange(len(text))[:, None] + [0, 1]
        keep_mask = np.ones(len(text), bool)
        for escape in _ESCAPE.finditer(text):
            offsets[escape.start(), 1] = escape.end()
            keep_mask[escape.start() + len(_decode_escape(escape)) : escape.end()] = (
                False
            )
        return offsets[keep_mask]

    encodings = sorted({escape.lastgroup for escape in _ESCAPE.finditer(text)})
    return DecodedSpan(
        "+".join(encodings),
        *line.span(),
        _ESCAPE.sub(_decode_escape, text),
        build_offset_map,
    )


def _decode_base64(match: re.Match, alignment: int) -> DecodedSpan:
    encoded = match[0].translate(_URL_SAFE)[alignment:]
    content = binascii.a2b_base64(
        (encoded[:-1] if len(encoded) % 4 == 1 else encoded) + "=="
    )

    def build_offset_map() -> np.ndarray:
        positions = np.flatnonzero(
            ~np.isin(np.frombuffer(match[0].encode(), np.uint8), list(b"\r\n="))
        )[alignment:]
        bit_offsets = np.arange(len(content)) * 8
        offsets = np.column_stack(
            [positions[bit_offsets // 6], positions[(bit_offsets + 7) // 6] + 1]
        )
        offsets[-1, 1] = len(match[0].rstrip())
        return offsets

    return DecodedSpan(
        "base64", *match.span(), content.decode("latin-1"), build_offset_map
    )


def _decompress(magic: re.Match, max_bytes: int) -> DecodedSpan:
    """Decompress as much of the stream at ``magic`` as possible, even if corrupt, stopping soon after ``max_bytes``."""
    encoding = magic.lastgroup
    text = magic.string
    start = magic.start()
    content = bytearray()
    decompressor = _DECOMPRESSORS[encoding]()
    end = start
    with suppress(*_DECOMPRESSION_ERRORS):
        while end < len(text) and len(content) <= max_bytes and not decompressor.eof:
            chunk = text[end : end + _DECOMPRESS_CHUNK_BYTES].encode(
                "latin-1", "replace"
            )
            # Zstandard accepts no output limit, but a chunk this small expands to a few megabytes at most.
            limit_args = () if encoding == "zstd" else (max_bytes + 1 - len(content),)
            content += decompressor.decompress(chunk, *limit_args)
            end += len(chunk) - len(decompressor.unused_data)
    # A stream that was not read to EOF may extend to the end of the text.
    end = end if decompressor.eof else len(text)
    offsets = np.broadcast_to([0, end - start], (len(content), 2))
    return DecodedSpan(encoding, start, end, content.decode("latin-1"), lambda: offsets)


def iter_decoded_spans(
    text: str, start: int, get_max_bytes: Callable[[], int]
) -> Iterator[DecodedSpan]:
    """Yield every candidate single-layer decoding of a span of ``text`` at or after ``start``.

    Base64 is tried at all four alignments, since a match may include an unrelated prefix.
    """
    yield from (
        _decompress(magic, get_max_bytes())
        for magic in _COMPRESSED.finditer(text, start)
    )
    if _ESCAPE.search(text, start):
        yield from (
            _unescape_line(line)
            for line in _LINE.finditer(text, start)
            if _ESCAPE.search(line[0])
        )
    for match in _BASE64.finditer(text, start):
        yield from (_decode_base64(match, alignment) for alignment in range(4))
