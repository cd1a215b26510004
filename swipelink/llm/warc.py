"""Read and write WARC 1.1 files (ISO 28500) as DataFrames with one row per record.

Each row holds the :data:`HEADER_FIELDS` as strings, the ``http_headers`` of an HTTP message (including the
terminating blank line), and the ``payload``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
)

from swipelink.llm.archive_files import (
    gzip_member,
    parse_archives,
    sha1_label,
    write_gzip_members,
)
from swipelink.llm.archive_reader import ArchiveReader
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps column names to standard WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
BLOCK_COLUMNS = "http_headers binary, payload binary, payload_bytes long"
_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n|\Z")


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 3) -> None:
    """Write ``.warc.gz`` files to a new directory, omitting null fields and adding lengths and block digests."""

    @arrow_udf("binary")
    def serialize_records(headers: pa.Array, blocks: pa.Array) -> pa.Array:
        template = b"WARC/1.1\r\n%b\r\nWARC-Block-Digest: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        pairs = (
            (header.as_py(), block.as_py()) for header, block in zip(headers, blocks)
        )
        serialized = (
            template % (header, sha1_label(block).encode(), len(block), block)
            for header, block in pairs
        )
        return pa.array(
            [gzip_member(record, compression_level) for record in serialized],
            pa.binary(),
        )

    header_lines = (
        concat(lit(f"{field}: "), regexp_replace(name, "[\r\n]", " "))
        for name, field in HEADER_FIELDS.items()
    )
    block = concat(
        *(coalesce(column, lit(b"")) for column in ("http_headers", "payload"))
    )
    members = records.select(
        serialize_records(concat_ws("\r\n", *header_lines).cast("binary"), block).alias(
            "member"
        )
    )
    write_gzip_members(members, output_dir, ".warc.gz")


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse the WARC records from each archive's ``path`` and ``content``.

    If ``payloads`` is false, the ``payload`` column is null but digests are still verified. A SHA-1 digest mismatch
    sets ``problem``. A byte range with no complete record yields one row with only a ``problem``, and parsing resumes
    at the next record.
    """
    header_schema = ", ".join(f"{name} string" for name in HEADER_FIELDS)
    return parse_archives(
        archives,
        partial(_parse_records, payloads=payloads),
        f"{header_schema}, {BLOCK_COLUMNS}",
    )


def split_block(block: bytes, is_http: bool) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (empty for non-HTTP content) and payload."""
    payload_start = _END_OF_HTTP_HEADERS.search(block).end() if is_http else 0
    return block[:payload_start], block[payload_start:]


def _parse_records(reader: ArchiveReader, payloads: bool) -> Iterator[dict]:
    column_to_field = {name: field.lower() for name, field in HEADER_FIELDS.items()}
    resyncing = False
    while line := reader.line():
        if line.isspace() or resyncing and not line.startswith(b"WARC/"):
            continue
        offset = reader.offset - len(line)
        header = _parse_header(reader) if line.startswith(b"WARC/") else {}
        content_length = header.get("content-length", "")
        block = (
            reader.block(int(content_length))
            if _LENGTH_PATTERN.fullmatch(content_length)
            else None
        )
        if resyncing := block is None:
            yield {"offset": offset, "problem": "incomplete record"}
            continue
        http_headers, payload = split_block(
            block, header.get("content-type", "").startswith("application/http")
        )
        digest_inputs = {"warc-block-digest": block}
        if header.get("warc-type") != "revisit":
            digest_inputs["warc-payload-digest"] = payload
        digest_checks = [
            (header[field], data)
            for field, data in digest_inputs.items()
            if header.get(field, "")[:5] == "sha1:"
        ]
        yield {
            "offset": offset,
            "problem": (
                None
                if all(digest == sha1_label(data) for digest, data in digest_checks)
                else "wrong digest"
            ),
            **{name: header.get(field) for name, field in column_to_field.items()},
            "http_headers": http_headers,
            "payload": payload if payloads else None,
            "payload_bytes": len(payload),
        }


def _parse_header(reader: ArchiveReader) -> dict[str, str]:
    header = {}
    while line := reader.line().strip():
        field, _, value = line.decode(errors="replace").partition(":")
        header[field.lower()] = value.strip()
    return header
