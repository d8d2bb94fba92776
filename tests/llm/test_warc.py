import gzip
import random
import zlib

import pytest
from pyspark.errors import PythonException

from scoreloom.llm import queries, warc
from scoreloom.llm.statements import ARCHIVED_PAGES_SQL
from scoreloom.llm.warc_records import create_file, serialize_record, sha1_base32
from tests.compare import as_multiset
from tests.llm.samples import make_df, with_conflicting_columns
from tests.llm.tables import sql_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic records that mimic the output of other WARC writers.
RECORDS = [
    serialize_record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:x:0>"}, b""),
    b'WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.example/"x",y\r\n'
    b"content-length: 2\r\n\r\nhi\r\n\r\n",
    serialize_record(
        {"WARC-Type": "resource"},
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x1f\x8b\x08",
    ),
    serialize_record({"WARC-Type": "resource"}, random.Random(1).randbytes(3 << 20)),
]


def run_normalisation(spark, folder, files):
    for name, content in files.items():
        (folder / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "in" / name).write_bytes(content)
    return warc.normalise_archives(
        warc.list_archives(spark, str(folder / "in")), str(folder / "out")
    ).collect()


def test_sample_archived_pages_match_reference_sql(spark, sample_dir):
    assert as_multiset(queries.archived_pages(spark, sample_dir)) == as_multiset(
        sql_rows(ARCHIVED_PAGES_SQL, sample_dir, "pages")
    )


def test_writes_each_record_unchanged_as_separate_gzip_member(spark, tmp_path):
    raw_archive = b"".join(RECORDS)
    misaligned_members = gzip.compress(raw_archive[:100]) + gzip.compress(
        raw_archive[100:]
    )
    files = {
        "a b/x.warc.gz": gzip.compress(raw_archive),
        "c/x.warc.gz": misaligned_members,
        "empty.warc.gz": gzip.compress(b""),
    }
    outputs = run_normalisation(spark, tmp_path, files)
    assert sorted(row.records for row in outputs) == [0, 4, 4]
    index = warc.read_index(spark, str(tmp_path / "out")).orderBy("offset").collect()
    for name in (row.archive for row in outputs if row.records):
        content, entries = (tmp_path / "out" / name).read_bytes(), [
            row for row in index if row.archive.endswith(name)
        ]
        assert [
            zlib.decompress(content[row.offset : row.offset + row.length], 31)
            for row in entries
        ] == RECORDS
        assert gzip.decompress(content) == raw_archive
        assert [row.url for row in entries] == [
            None,
            'http://a.example/"x",y',
            None,
            None,
        ]


def test_reads_individual_records_via_index(spark, tmp_path):
    run_normalisation(spark, tmp_path, {"x.warc.gz": gzip.compress(b"".join(RECORDS))})
    filtered_index = warc.read_index(spark, str(tmp_path / "out")).filter(
        "url IS NOT NULL"
    )
    assert as_multiset(
        warc.read_records(filtered_index).select("record_type", "payload")
    ) == as_multiset([("resource", b"hi")])


# These archives are deliberately corrupted.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RECORDS[1])[:-12],
        gzip.compress(RECORDS[2][:-9]),
        gzip.compress(b"<html>"),
    ],
)
def test_corrupt_archive_raises_and_leaves_no_output(spark, tmp_path, content):
    with pytest.raises(PythonException, match="bad.warc.gz"):
        run_normalisation(spark, tmp_path, {"bad.warc.gz": content})
    assert not (tmp_path / "out").exists()


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(RuntimeError), create_file(str(tmp_path / "file")) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with create_file((tmp_path / "file").as_uri()) as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"whole"]


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_html = "é" * 2_000_000
    adversarial_html = "\r\n\r\nWARC/1.1\r\n\x00😀"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/ü\r\nWARC-Type: x", adversarial_html),
        (-4, "u", adversarial_html),
    ]
    rows += [
        (None, "u", adversarial_html),
        (5, "u", long_html),
        (5, "u", long_html),
        (4, "u", long_html),
        (None, "u", "alone"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "payload content response_id"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    refers_to = [2, None, None, 3, 3, None, None, 5, None]
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            sha1_base32(payload),
            "revisit" if ref_id else "response",
            ref_id,
        )
        for (page_id, _, html), ref_id in zip(rows, refers_to)
    ]
    assert expected[0][2] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert as_multiset(queries.archived_pages(spark, str(tmp_path))) == as_multiset(
        expected
    )


def test_small_payloads_are_not_deduplicated_and_revisits_have_no_payload(
    spark, tmp_path
):
    pages = make_df(
        spark,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGES_SCHEMA,
    )
    warc.write_archives(pages, str(tmp_path / "in"), min_revisit_bytes=4)
    run_normalisation(spark, tmp_path, {})
    records = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    assert as_multiset(
        records.select("page_id", "record_type", "payload")
    ) == as_multiset(
        [
            (1, "response", b"abc"),
            (2, "response", b"abc"),
            (3, "revisit", b""),
            (4, "response", b"abcd"),
        ]
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path / "in"))


def test_empty_input_returns_no_records(spark, tmp_path):
    make_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
