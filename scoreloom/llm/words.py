"""Word tokenization and normalisation for the lexical models."""

import re
import unicodedata

# Lower-cases ASCII letters and replaces non-alphanumeric ASCII with spaces.
_ASCII_FOLD = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
# Matches non-ASCII punctuation, or captures a kana or Han character, as these scripts have no spaces between words.
_NON_ASCII_BOUNDARY = re.compile(
    r"[^\x00-\x7f](?:(?<!\w)|(?<=([\u3040-\u30ff\u3400-\u9fff])))"
)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into case-folded, NFKC-normalised alphanumeric tokens."""
    if not text.isascii():
        normalised = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_ASCII_BOUNDARY.sub(r" \1 ", normalised).encode()
    return text.translate(_ASCII_FOLD).split()
