"""Decoders that each remove one layer of encoding and map decoded offsets back to the source text.

Binary data is represented as Latin-1 text, one character per byte.
"""

import binascii
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

_PERCENT_ESCAPE = re.compile(r"%(?:u([0-9A-Fa-f]{4})|([0-9A-Fa-f]{2}))")
_BACKSLASH_ESCAPE = re.compile(
    r"\\(?:u([0-9A-Fa-f]{4})|u\{([0-9A-Fa-f]{1,6})\}|U([0-9A-Fa-f]{8})|x([0-9A-Fa-f]{2})|[\\/\"'])"
)
_CHAR_REFERENCE = re.compile(r"&#(?:[xX]([0-9A-Fa-f]{1,6})|([0-9]{1,7}));")
# Full-width ASCII and invisible characters (soft hyphens and zero-width marks).
_OBFUSCATED_CHAR = re.compile("[\uff01-\uff5e\xad\u200b-\u200d\u2060\ufeff]")
# A line break inside wrapped base64, as in MIME or PEM files.
_BASE64_LINE_BREAK = re.compile(
    r"\n(?:(?<=[A-Za-z0-9+/]{60}\n)|(?<=[A-Za-z0-9+/]{60}\r\n))|\r(?<=[A-Za-z0-9+/]{60}\r)"
)
# The shortest secret encodes to 16 base64 characters.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# Runs of ASCII or UTF-16 text in binary data that are long enough to contain a secret.
_ASCII_RUN = re.compile(r"[\t\n\r\x20-\x7e]{12,}")
_UTF16_RUN = re.compile(r"(?:[\t\n\r\x20-\x7e]\x00){11,}[\t\n\r\x20-\x7e]")
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")

# Signature (magic bytes) and decompressor factory for each compression format.
_COMPRESSION_CODECS = {
    "gzip": ("\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": ("\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ\x00", lzma.LZMADecompressor),
    "zstd": ("\\(\xb5/\xfd", None),
}
_COMPRESSION_SIGNATURE = re.compile(
    "|".join(signature for signature, _ in _COMPRESSION_CODECS.values())
)
_DECOMPRESSION_ERRORS = (
    zlib.error,
    OSError,
    EOFError,
    lzma.LZMAError,
    zstandard.ZstdError,
)

Span = tuple[int, int]


class Decoded(NamedTuple):
    """A decoding result. `locate` maps a span of the decoded `text` to its span in the encoded source."""

    encoding: str
    text: str
    locate: Callable[[int, int], Span]
    is_bytes: bool = False


def decodings(
    text: str, is_bytes: bool, max_decompressed_bytes: int
) -> Iterator[Decoded]:
    """Yield every single-layer decoding of `text` or a substring. Decompression stops at `max_decompressed_bytes`."""
    if "\x00" in text:
        yield from _extract_text_runs("utf-16", text, _UTF16_RUN, 2)
    if "\x00" in text or not text.isascii():
        yield from _decompress_streams(text, max_decompressed_bytes)
        if is_bytes:
            # Binary data has many spurious escape sequences, so only its embedded text is decoded further.
            yield from _extract_text_runs("binary", text, _ASCII_RUN, 1)
            return
        yield from _decode_escapes("unicode", text, _OBFUSCATED_CHAR, _deobfuscate_char)
    if "%" in text:
        yield from _decode_escapes("url", text, _PERCENT_ESCAPE, _decode_hex_escape)
    if "\\" in text:
        yield from _decode_escapes(
            "unicode", text, _BACKSLASH_ESCAPE, _decode_hex_escape
        )
    if "&#" in text:
        yield from _decode_escapes(
            "unicode", text, _CHAR_REFERENCE, _decode_char_reference
        )
    base64_matches = list(_BASE64.finditer(text))
    if any(len(match[0]) >= 60 for match in base64_matches):
        yield from _decode_escapes("lines", text, _BASE64_LINE_BREAK, lambda _: "")
    for match in base64_matches:
        yield from _decode_base64(match)


def _code_point_to_char(code_point: int) -> str:
    return (
        chr(code_point)
        if code_point <= sys.maxunicode and not 0xD800 <= code_point <= 0xDFFF
        else "\ufffd"
    )


def _decode_hex_escape(escape: re.Match) -> str:
    return (
        _code_point_to_char(int(escape[escape.lastindex], 16))
        if escape.lastindex
        else escape[0][-1]
    )


def _decode_char_reference(match: re.Match) -> str:
    return _code_point_to_char(int(match[1], 16) if match[1] else int(match[2]))


def _deobfuscate_char(match: re.Match) -> str:
    return unicodedata.normalize("NFKC", match[0]) if match[0] > "\uff00" else ""


def _decode_escapes(
    encoding: str, text: str, pattern: re.Pattern, decode: Callable[[re.Match], str]
) -> Iterator[Decoded]:
    """Yield the full text with each escape decoded to at most one character, if it contains any escapes."""
    # From `boundaries[i]` onward, source offset = decoded offset + `shifts[i]`.
    boundaries, shifts = [0], [0]

    def replace_escape(escape: re.Match) -> str:
        character = decode(escape)
        shifts.append(shifts[-1] + len(escape[0]) - len(character))
        boundaries.append(escape.end() - shifts[-1])
        return character

    def locate(start: int, end: int) -> Span:
        return (
            start + shifts[bisect_right(boundaries, start) - 1],
            end + shifts[bisect_right(boundaries, end) - 1],
        )

    decoded_text, escape_count = pattern.subn(replace_escape, text)
    if escape_count:
        yield Decoded(encoding, decoded_text, locate)


def _extract_text_runs(
    encoding: str, text: str, pattern: re.Pattern, char_width: int
) -> Iterator[Decoded]:
    """Extract each text run matching `pattern`, reading `char_width` bytes per character."""

    def locate(base_offset: int, start: int, end: int) -> Span:
        return (
            base_offset + start * char_width,
            base_offset + (end - 1) * char_width + 1,
        )

    return (
        Decoded(encoding, match[0][::char_width], partial(locate, match.start()))
        for match in pattern.finditer(text)
    )


def _decode_base64(match: re.Match) -> Iterator[Decoded]:
    """Decode a base64 match at up to four alignments, since unrelated characters may precede the payload."""

    def locate(base_offset: int, start: int, end: int) -> Span:
        return base_offset + start * 4 // 3, base_offset + (end * 4 + 2) // 3

    encoded = match[0].translate(_URL_SAFE_TO_STANDARD)
    for offset in range(min(4, len(encoded) - 15)):
        data = binascii.a2b_base64(
            encoded[offset:] + "A" * ((offset - len(encoded)) % 4)
        )[: (len(encoded) - offset) * 3 // 4]
        yield Decoded(
            "base64",
            data.decode("latin-1"),
            partial(locate, match.start() + offset),
            is_bytes=True,
        )


def _decompress_streams(text: str, max_decompressed_bytes: int) -> Iterator[Decoded]:
    """Yield the decompressed content of each stream in `text`. Truncated streams yield partial content."""
    data = None
    for match in _COMPRESSION_SIGNATURE.finditer(text):
        data = data or memoryview(text.encode("latin-1", "replace"))
        encoding = next(
            name
            for name, (signature, _) in _COMPRESSION_CODECS.items()
            if re.match(signature, match[0])
        )
        try:
            content, trailing_bytes = _decompress(
                encoding, data[match.start() :], max_decompressed_bytes
            )
        except _DECOMPRESSION_ERRORS:
            continue
        span = match.start(), len(text) - trailing_bytes
        yield Decoded(
            encoding,
            content.decode("latin-1"),
            lambda start, end, span=span: span,
            is_bytes=True,
        )


def _decompress(encoding: str, data: memoryview, max_bytes: int) -> tuple[bytes, int]:
    """Return up to `max_bytes` decompressed from the start of `data`, and the number of known trailing bytes."""
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().stream_reader(data).read(max_bytes), 0
    decompressor = _COMPRESSION_CODECS[encoding][1]()
    return decompressor.decompress(data, max_bytes), len(decompressor.unused_data)
