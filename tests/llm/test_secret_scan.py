import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from scoreloom.llm import queries, secret_scan
from scoreloom.llm.decoding import Decoded
from scoreloom.llm.secret_scan import PLAIN_KINDS, find_secrets, scan_secrets
from scoreloom.llm.spans import redact
from tests.compare import as_multiset
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)

# All credentials in this file are fake test values.
ASSIGNMENT = "password=made.up.1"
ACCESS_KEY = "AKIA" + "MADEUP" * 3


def reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def make_compressed_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "references": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": make_compressed_encoder(bytes),
    "url-safe": lambda text: base64.urlsafe_b64encode(
        b"\xff\xfe\xfb" + text.encode()
    ).decode(),
    "utf-16": lambda text: base64.b64encode(text.encode("utf-16-le")).decode(),
    "gzip": make_compressed_encoder(gzip.compress),
    "zlib": make_compressed_encoder(zlib.compress),
    "bzip2": make_compressed_encoder(bz2.compress),
    "xz": make_compressed_encoder(lambda data: lzma.compress(data, preset=0)),
    "zstd": make_compressed_encoder(zstandard.compress),
}


def test_sample_spans_match_reference_patterns(spark, sample_dir):
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        spans = reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PLAIN_KINDS)
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[1] for row in expected)
    assert as_multiset(queries.secret_spans(spark, sample_dir)) == as_multiset(expected)


TEXT_FRAGMENTS = [
    "token",
    "ToKen",
    "toKen",
    "api_key",
    "=",
    ":",
    " ",
    "'",
    "abcdef",
    "0123456789ab",
    "AKIA",
    "ABCDEFGH",
    "😀",
    "%41",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_decoding_preserves_plaintext_spans(text):
    assert [
        secret[:3] for secret in find_secrets(text) if secret.kind in PLAIN_KINDS
    ] == reference_spans(text)


@settings(deadline=None)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_detects_secret_in_nested_encodings(layers):
    encoded = f"<{ACCESS_KEY}>"
    for layer in layers:
        encoded = ENCODERS[layer](encoded)
    findings = [
        secret
        for secret in find_secrets(f"😀 before {encoded} after")
        if secret.kind == "encoded_access"
    ]
    assert findings and all(
        9 <= secret.start < secret.end <= 9 + len(encoded) for secret in findings
    )


@pytest.mark.parametrize(
    ("before", "hidden", "after", "layers"),
    [
        ("a%20b ", "password%3Dmade.up.%31", "%20c", "url"),
        ("?q=%2520", "password%253Dmade.up.1", "&r", "url>url"),
        ("é ", "ｐａｓｓ​word＝made.up.1", " é", "unicode"),
        ('{\\"', 'password\\": \\"made.up.1', '\\"}', "unicode"),
        ("x YWIg", ENCODERS["base64"](ASSIGNMENT), "IGNk", "base64"),
        ("path/to/x", ENCODERS["base64"](ASSIGNMENT), " ", "base64"),
    ],
)
def test_span_covers_exactly_the_encoded_secret(before, hidden, after, layers):
    assert find_secrets(before + hidden + after) == [
        ("encoded_assign", len(before), len(before + hidden), layers)
    ]


def test_decodes_line_wrapped_base64():
    wrapped = base64.encodebytes(
        gzip.compress(f"{prose(1)} {ASSIGNMENT}".encode())
    ).decode()
    assert "lines>base64>gzip" in [
        secret.layers for secret in find_secrets(wrapped.replace("\n", "\r\n"))
    ]


def test_nesting_depth_is_unlimited():
    findings = find_secrets("password%" + "25" * 200 + "3Dmade.up.1")
    assert [(secret.kind, secret.layers.count("url")) for secret in findings] == [
        ("encoded_assign", 201),
        ("hex", 0),
    ]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "decodings",
        lambda text, *_: [Decoded("mirror", text[::-1], lambda *_: (0, 18))],
    )
    assert find_secrets(ASSIGNMENT[::-1]) == [("encoded_assign", 0, 18, "mirror")]


def test_reports_decompression_bomb_and_continues_scanning():
    bomb = ENCODERS["bzip2"](" " * (20 << 20))
    findings = find_secrets(f"{bomb} {ENCODERS['gzip'](ASSIGNMENT)}")
    assert [(secret.kind, secret.start) for secret in findings] == [
        ("undecoded", 0),
        ("encoded_assign", len(bomb) + 1),
    ]


def test_detects_secret_in_large_binary_blob_without_false_positives():
    noise = random.Random(1).randbytes(1 << 19)
    encoded_secret = f" {ENCODERS['url'](ASSIGNMENT)} ".encode()
    findings = find_secrets(base64.b64encode(noise + encoded_secret + noise).decode())
    assert [(secret.kind, secret.layers) for secret in findings] == [
        ("encoded_assign", "base64>binary>url")
    ]


def test_benign_and_malformed_encodings_produce_no_findings():
    # The gzip stream is deliberately corrupted.
    corrupt_gzip = base64.b64encode(b"\x1f\x8b\x08" + bytes(range(200, 256))).decode()
    assert (
        find_secrets(
            f"100% sure \\ud800 &#9999999; internationalisation {ENCODERS['gzip'](prose(2))} {corrupt_gzip}"
        )
        == []
    )


def test_edge_case_rows_preserve_columns_and_can_be_redacted(spark):
    long_text = prose(3, 200_000)
    rows = [
        (1, None),
        (None, ""),
        (2, f"😀 {ASSIGNMENT}"),
        (2, f"😀 {ASSIGNMENT}"),
        (3, f"{long_text} token={'ab' * 12} end"),
    ]
    scanned = scan_secrets(
        with_conflicting_columns(
            make_df(spark, rows, DOCUMENTS_SCHEMA), "secrets spans"
        )
    )
    redacted = scanned.select(
        "doc_id", redact(col("text"), col("secrets")), size("secrets"), "spans"
    )
    expected = [
        (1, None, 0),
        (None, "", 0),
        (2, "😀 <ASSIGN>", 1),
        (2, "😀 <ASSIGN>", 1),
        (3, f"{long_text} <ASSIGN> end", 2),
    ]
    assert as_multiset(redacted) == as_multiset((*row, "mine") for row in expected)
    assert scan_secrets(documents(spark, [])).isEmpty()
