"""Tests for ARC and WARC handling. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import uuid
import zlib

import pytest

from swipelink.llm.arc import REVISIT_PROFILE, convert_to_warc, read_arc
from swipelink.llm.archive_files import scan_archives
from swipelink.llm.warc import read_warc
from tests.helpers import rows
from tests.llm.made_up import as_dicts, with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n"
    + bytes(range(256))
)


def make_arc_record(
    version, url, content, date="19961104142103", mime="text/html", length=None
):
    v2_fields = "200 - - 0 made-up.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {mime} {v2_fields}{length or len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version):
    return make_arc_record(
        version,
        "filedesc://made-up.arc",
        b"%d 0 tests\nURL IP-address\n" % version,
        mime="text/plain",
    )


def make_archives(spark, **contents):
    return spark.createDataFrame(
        list(contents.items()), "path string, content binary"
    ).coalesce(2)


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize(
    ("version", "pack"),
    [(1, bytes), (2, bytes), (1, gzip.compress), (2, gzip.compress)],
)
def test_maps_arc_headers_to_warc_fields(spark, version, pack):
    arc_records = [
        make_version_block(version),
        make_arc_record(
            version,
            "http://a.example/two words",
            HTTP_HEADER + RECORD_LIKE_PAYLOAD,
            mime="text/html; charset=x",
        ),
        make_arc_record(
            version, "dns:a.example", b"192.0.2.1", date="199611041421", mime="text/dns"
        ),
        make_arc_record(version, "ftp://a.example/empty", b"", mime="no-type"),
    ]
    info_row, http_row, dns_row, ftp_row = actual = as_dicts(
        read_arc(make_archives(spark, one=b"".join(map(pack, arc_records))))
    )
    assert [row["record_type"] for row in actual] == [
        "warcinfo",
        "response",
        "response",
        "resource",
    ]
    for i, row in enumerate(actual):
        uuid_name = f"one#{sum(map(len, arc_records[:i]))}"
        assert row["record_id"] == f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        assert (row["version"], row["problem"]) == (version, None)
    assert (http_row["http_headers"], http_row["payload"]) == (
        HTTP_HEADER,
        RECORD_LIKE_PAYLOAD,
    )
    assert (http_row["payload_digest"], http_row["warcinfo_id"]) == (
        digest(RECORD_LIKE_PAYLOAD),
        info_row["record_id"],
    )
    assert (http_row["target_uri"], http_row["date"]) == (
        "http://a.example/two%20words",
        "1996-11-04T14:21:03Z",
    )
    assert (dns_row["date"], dns_row["content_type"]) == (
        "1996-11-04T14:21:00Z",
        "text/dns",
    )
    assert (ftp_row["payload_bytes"], ftp_row["content_type"]) == (
        0,
        "application/octet-stream",
    )


def test_reports_corrupt_records_and_converts_valid_ones(spark, tmp_path):
    version_block = make_version_block(1)
    valid_record = make_arc_record(1, "ftp://good.example/", b"good")
    corrupt_df = make_archives(
        spark,
        noise=version_block + b"no header\nnor this\n" + valid_record,
        short=version_block
        + make_arc_record(1, "ftp://x/", b"longer than said", length=3)
        + valid_record,
        endless=version_block
        + valid_record
        + make_arc_record(1, "ftp://x/", b"cut", length=10**15),
        misdated=version_block
        + make_arc_record(1, "ftp://x/", b"x", date="19961340000000")
        + valid_record,
        other_version=make_version_block(2)
        + valid_record
        + make_arc_record(2, "ftp://good.example/", b"good"),
        torn=gzip.compress(version_block + valid_record)
        + gzip.compress(valid_record)[:12],
        headless=valid_record,
        nothing=None,
    )
    assert set(
        rows(convert_to_warc(corrupt_df, str(tmp_path / "out")), "archive", "problem")
    ) == {
        ("noise", "unreadable header"),
        ("short", "wrong length"),
        ("endless", "wrong length"),
        ("misdated", "impossible date"),
        ("other_version", "unreadable header"),
        ("torn", "broken compression"),
    }
    converted_df = read_warc(scan_archives(spark, str(tmp_path / "out"))).filter(
        "record_type != 'warcinfo'"
    )
    assert rows(converted_df, "payload", "problem") == {(b"good", None): 7}


def test_preserves_arc_v2_fields(spark):
    redirect_record = b"http://a.example/ 192.0.2.1 19961104142103 text/html 302 c0ffee http://b.example/ 209 made-up.arc 1\nx\n"
    archives_df = make_archives(
        spark,
        new=make_version_block(2) + redirect_record,
        old=make_version_block(1) + make_arc_record(1, "ftp://x/", b"x"),
    )
    records_df = read_arc(archives_df).filter("record_type != 'warcinfo'")
    assert set(
        rows(
            records_df, "status", "checksum", "location", "stated_offset", "stated_file"
        )
    ) == {
        (302, "c0ffee", "http://b.example/", 209, "made-up.arc"),
        (None, None, None, None, None),
    }


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_wrong_length_does_not_affect_other_records(spark, pack):
    valid_records = [
        make_arc_record(1, f"ftp://later.example/{i}", b"sound") for i in range(3)
    ]
    lengths = {
        "ends_at_a_space": 3,
        "ends_in_a_later_record": 100,
        "ends_beyond": 10**6,
        "absurd": 10**15,
    }
    contents = {
        name: b"".join(
            map(
                pack,
                [
                    make_version_block(1),
                    make_arc_record(1, "ftp://x/", b"two words", length=length),
                    *valid_records,
                ],
            )
        )
        for name, length in lengths.items()
    }
    records_df = read_arc(make_archives(spark, **contents)).filter("offset > 0")
    outcomes = {("wrong length", None): 1, (None, b"sound"): 3}
    expected = {
        (name, *outcome): count
        for name in lengths
        for outcome, count in outcomes.items()
    }
    assert rows(records_df, "archive", "problem", "payload") == expected


@pytest.mark.parametrize("size", [200, 200_000])
def test_corrupt_gzip_member_does_not_affect_other_records(spark, size):
    version_block = gzip.compress(make_version_block(2))
    valid_member = gzip.compress(make_arc_record(2, "ftp://good.example/", b"good"))
    member = gzip.compress(
        make_arc_record(2, "ftp://x/", random.Random(size).randbytes(size))
    )
    corrupt_members = {
        "changed": member[:150] + bytes(8) + member[158:],
        "cut": member[:-40],
        "foreign": b"not gzip",
    }
    contents = {
        name: version_block
        + valid_member
        + corrupt
        + valid_member
        + valid_member
        + bytes(9)
        for name, corrupt in corrupt_members.items()
    }
    records_df = read_arc(make_archives(spark, **contents))
    assert rows(
        records_df.filter("problem IS NULL AND offset > 0"),
        "archive",
        "version",
        "payload",
    ) == {(name, 2, b"good"): 3 for name in corrupt_members}
    assert rows(records_df.filter("problem = 'broken compression'"), "archive") == {
        (name,): 1 for name in corrupt_members
    }


def test_round_trip_with_revisit_records(spark, tmp_path):
    large_payload = b"0123456789abcdef" * (1 << 20) + b"\xff"
    pages = [
        ("late", b"same", "2001"),
        ("tiny", b"x", "2001"),
        ("huge", large_payload, "2001"),
    ]
    pages += [
        ("first", b"same", "2000"),
        ("tiny2", b"x", "2002"),
        ("binary", RECORD_LIKE_PAYLOAD, "2001"),
    ]
    arc_v1, arc_v2 = (
        make_version_block(version)
        + b"".join(
            make_arc_record(version, url, HTTP_HEADER + body, f"{year}0101")
            for url, body, year in archive_pages
        )
        for version, archive_pages in ((1, pages[:3]), (2, pages[3:]))
    )
    archives_df = with_conflicting_columns(
        make_archives(spark, old=gzip.compress(arc_v1), new=arc_v2), "offset"
    )
    output_dir = tmp_path / "out"
    assert convert_to_warc(archives_df, str(output_dir), min_revisit_bytes=2).isEmpty()

    rows_by_uri = {
        row["target_uri"]: row
        for row in as_dicts(read_warc(scan_archives(spark, str(output_dir))))
    }
    for url, body, _ in pages:
        expected_type, expected_payload = (
            ("revisit", b"") if url == "late" else ("response", body)
        )
        row = rows_by_uri[url]
        assert (row["record_type"], row["payload_digest"], row["problem"]) == (
            expected_type,
            digest(body),
            None,
        )
        assert row["http_headers"] == HTTP_HEADER and row["payload"] == expected_payload
    assert (rows_by_uri["late"]["refers_to"], rows_by_uri["late"]["profile"]) == (
        rows_by_uri["first"]["record_id"],
        REVISIT_PROFILE,
    )

    members = []
    remaining = b"".join(path.read_bytes() for path in output_dir.glob("*.warc.gz"))
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 8


def test_handles_ties_duplicate_archives_and_null_paths(spark, tmp_path):
    content = make_arc_record(1, "a", HTTP_HEADER) + make_arc_record(
        1, "b", HTTP_HEADER
    )
    convert_to_warc(
        spark.createDataFrame([(None, content)] * 2, "path string, content binary"),
        str(tmp_path / "out"),
    )
    counts = rows(
        read_warc(scan_archives(spark, str(tmp_path / "out"))),
        "record_id",
        "record_type",
    )
    assert [
        (record_type, counts[record_id, record_type])
        for record_id, record_type in sorted(counts)
    ] == [("response", 2), ("revisit", 2)]


def test_read_warc_detects_modified_and_truncated_records(spark):
    valid_record = f"WARC/1.0\r\nWARC-Block-Digest: {digest(b'abc')}\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n".encode()
    archives_df = make_archives(
        spark,
        sound=valid_record,
        changed=valid_record.replace(b"abc", b"abd"),
        cut=valid_record[:-6],
        other=b"text",
    )
    assert set(rows(read_warc(archives_df), "archive", "problem")) == {
        ("sound", None),
        ("changed", "wrong digest"),
        ("cut", "incomplete record"),
        ("other", "incomplete record"),
    }


def test_read_warc_resumes_after_corrupt_record(spark):
    valid_record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    corrupt_records = [
        b"stray\nlines\n",
        valid_record.replace(b"3", b"20"),
        valid_record.replace(b"3", b"9" * 5000),
    ]
    records_df = read_warc(
        make_archives(
            spark, one=b"".join(corrupt + valid_record for corrupt in corrupt_records)
        )
    )
    assert rows(records_df, "problem", "payload") == {
        (None, b"abc"): 3,
        ("incomplete record", None): 3,
    }


def test_accepts_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    assert convert_to_warc(make_archives(spark), str(tmp_path / "out")).isEmpty()
    assert read_warc(scan_archives(spark, str(tmp_path / "out"))).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        convert_to_warc(make_archives(spark), str(tmp_path / "out"))
