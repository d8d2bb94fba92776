"""Detect credentials in documents, including those nested in URL, Unicode, base64 and compression encodings.

Each text is decoded breadth-first: a layer is scanned, its decodings are enqueued, and the queue is
processed until no new layers appear. Each finding's offsets are mapped back through the layers to
the span that encodes it in the original document. The scan is a single pass without a shuffle.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from xxhash import xxh3_128_intdigest

from scoreloom.llm.columns import apply_text_udf
from scoreloom.llm.decoding import Span, decodings

# Match values assigned to credential-like names, access key ids, and long hex strings.
_SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f][0-9a-f]{23,}"),
}
_MIN_ASSIGNED_VALUE_LENGTH = 6

PLAIN_KINDS = tuple(_SECRET_PATTERNS)
UNDECODED = "undecoded"
KINDS = (*PLAIN_KINDS, *(f"encoded_{kind}" for kind in PLAIN_KINDS), UNDECODED)

MAX_EXPANSION = 64
_BASE_BUDGET_CHARS = 1 << 24
# Per-layer overhead charged on top of the decoded length. This also bounds the number of layers.
_LAYER_COST = 64

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, layers: string>>"


class Secret(NamedTuple):
    """A detected secret. `layers` lists its encodings from outermost to innermost, such as `base64>gzip`."""

    kind: str
    start: int
    end: int
    layers: str


def scan_secrets(
    docs: DataFrame, text: str = "text", max_expansion: int = MAX_EXPANSION
) -> DataFrame:
    """Add or replace the `secrets` column with the spans that `find_secrets` returns for each row's full text.

    Null and empty texts have no spans. All rows, including duplicates, and all other columns are
    preserved. Empty input produces empty output.
    """

    def scan(data: bytes) -> list[Secret]:
        return find_secrets(data.decode(errors="replace"), max_expansion)

    return docs.withColumn("secrets", apply_text_udf(scan, _SPANS_SCHEMA, text))


def find_secrets(text: str, max_expansion: int = MAX_EXPANSION) -> list[Secret]:
    """Return the secrets in a text, sorted by start offset and then by position in `KINDS`.

    Secrets found only after decoding have a kind prefixed with `encoded_`. To guard against
    decompression bombs, total decoded size is capped at `max_expansion` times the text length plus
    16 M characters. Content over this budget is reported as `undecoded` rather than assumed clean.
    """
    findings = [Secret(kind, *span, "") for kind, span in _find_pattern_matches(text)]
    budget = max_expansion * len(text) + _BASE_BUDGET_CHARS
    queue, seen = deque([(text, False, ())]), set()
    while queue:
        encoded, encoded_is_bytes, parent_steps = queue.popleft()
        for encoding, decoded, to_parent_span, is_bytes in decodings(
            encoded, encoded_is_bytes, budget + 1
        ):
            steps = (*parent_steps, (encoding, to_parent_span))
            to_doc_span = partial(_to_document_span, steps)
            # Skip content already seen at this span, reached through a different decoding order or a cycle.
            dedup_key = xxh3_128_intdigest(decoded.encode()), to_doc_span(
                0, len(decoded)
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            layers = ">".join(name for name, _ in steps)
            if (cost := len(decoded) + _LAYER_COST * len(steps)) > budget:
                findings.append(Secret(UNDECODED, *dedup_key[1], layers))
                budget //= 2
                continue
            budget -= cost
            findings += [
                Secret(f"encoded_{kind}", *to_doc_span(*span), layers)
                for kind, span in _find_pattern_matches(decoded)
            ]
            queue.append((decoded, is_bytes, steps))
    return sorted(
        _deduplicate_findings(findings),
        key=lambda secret: (secret.start, KINDS.index(secret.kind)),
    )


def _find_pattern_matches(text: str) -> Iterator[tuple[str, Span]]:
    """Yield the leftmost, non-overlapping matches of each kind. Too-short values are dropped without rescanning."""
    for kind, pattern in _SECRET_PATTERNS.items():
        if kind != "assign":
            yield from ((kind, match.span()) for match in pattern.finditer(text))
        elif "=" in text or ":" in text:
            yield from (
                (kind, match.span())
                for match in pattern.finditer(text)
                if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
            )


def _deduplicate_findings(findings: list[Secret]) -> Iterator[Secret]:
    """Drop encoded findings contained in another of the same kind, since layers repeat the text they do not decode."""
    max_end_by_kind = {}
    for secret in sorted(findings, key=lambda secret: (secret.start, -secret.end)):
        kind = secret.kind.removeprefix("encoded_")
        if not secret.layers or secret.end > max_end_by_kind.get(kind, 0):
            max_end_by_kind[kind] = max(secret.end, max_end_by_kind.get(kind, 0))
            yield secret


def _to_document_span(steps: tuple, start: int, end: int) -> Span:
    for _, to_parent_span in reversed(steps):
        start, end = to_parent_span(start, end)
    return start, end
