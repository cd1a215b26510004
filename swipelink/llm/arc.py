"""Convert legacy ARC archives (versions 1 and 2) to WARC.

An ARC record is a header line followed by content, whose length is given by the last header field. The first record,
the version block, determines the header format of the remaining records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from uuid import NAMESPACE_URL

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    rpad,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from swipelink.llm.archive_files import parse_archives, sha1_label
from swipelink.llm.archive_reader import ArchiveReader
from swipelink.llm.warc import BLOCK_COLUMNS, split_block, write_warc
from swipelink.operators.joins import broadcast_if_small
from swipelink.shipping import register_pickle_by_value
from swipelink.workspace import materialize_to_parquet

register_pickle_by_value(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Header patterns by ARC version. Legacy crawlers left spaces in URLs and content types, and truncated dates.
_HEADER_PREFIX_PATTERN = r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<arc_date>[0-9]{8,17}) (?P<mime>[^ ;]*(?:; ?[^ ;]*)*) "
_V2_FIELDS_PATTERN = (
    r"(?:-|(?P<status>[0-9]+)) (?:-|(?P<checksum>\S+)) (?:-|(?P<location>\S+)) "
    r"(?P<stated_offset>[0-9]+) (?P<stated_file>\S+) "
)
_LENGTH_PATTERN = r"(?P<length>[0-9]{1,18})"
_HEADER_PATTERNS = {
    2: re.compile(_HEADER_PREFIX_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
    1: re.compile(_HEADER_PREFIX_PATTERN + _LENGTH_PATTERN),
}
_VERSION_BLOCK_PREFIX = "filedesc:"


def read_arc(archives_df: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse ARC archives (``path``, ``content``) into records with the equivalent WARC fields.

    The version block maps to a ``warcinfo`` record, an HTTP or DNS response to ``response``, and anything else to
    ``resource``. Record IDs are deterministic version 5 UUIDs of the path and offset. Dates are UTC.

    ``status``, ``checksum``, ``location``, ``stated_offset`` and ``stated_file`` are null in version 1, and where
    version 2 has a dash. Checksums are not verified because the format does not specify an algorithm.

    Each corrupt section produces one row with ``problem`` set. Parsing resumes at the next header line, even if it
    falls within an incorrectly declared record length. If ``payloads`` is false, the ``payload`` column is null.
    """
    header_ddl = ", ".join(
        f"{name} string" for name in _HEADER_PATTERNS[2].groupindex if name != "length"
    )
    fields_ddl = f"version int, info_offset long, {header_ddl}, payload_digest string, {BLOCK_COLUMNS}"
    records_df = parse_archives(
        archives_df, partial(_parse_records, payloads=payloads), fields_ddl
    )
    is_info = col("url").startswith(_VERSION_BLOCK_PREFIX)
    is_http = length("http_headers") > 0
    is_response = is_http | col("url").startswith("dns:")
    iso_timestamp = regexp_replace(
        rpad("arc_date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    mime = when(col("mime").contains("/"), col("mime")).otherwise(
        "application/octet-stream"
    )
    return records_df.withColumns(
        {
            "problem": coalesce(
                "problem",
                when(
                    iso_timestamp.try_cast("timestamp_ntz").isNull(), "impossible date"
                ),
            ),
            "status": col("status").try_cast("int"),
            "stated_offset": col("stated_offset").try_cast("long"),
            "record_type": when(is_info, "warcinfo")
            .when(is_response, "response")
            .when(~is_response, "resource"),
            "record_id": _record_id("offset"),
            "date": concat(iso_timestamp, lit("Z")),
            "target_uri": when(~is_info, replace("url", lit(" "), lit("%20"))),
            "ip_address": when(~is_info & ~col("ip").isin("-", "0.0.0.0"), col("ip")),
            "warcinfo_id": when(~is_info, _record_id("info_offset")),
            "content_type": when(
                is_http, "application/http; msgtype=response"
            ).otherwise(mime),
        }
    )


def convert_to_warc(
    archives_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    order_by: Column | None = None,
) -> DataFrame:
    """Write valid :func:`read_arc` records to a new directory. Return each invalid one's archive, offset and problem.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by ``order_by``
    stays a response, and the rest become ``revisit`` records that keep their HTTP headers and refer to it. The default
    order is by date; nulls sort first and the lowest record ID breaks ties. An archive that appears twice in the input
    is converted twice, with identical output.

    The archives are scanned twice, the first time only for digests. Payloads are shuffled only if the table of
    duplicate digests is too large to broadcast.
    """
    is_dedup_candidate = (col("record_type") == "response") & (
        col("payload_bytes") >= min_revisit_bytes
    )
    capture = struct(
        (col("date") if order_by is None else order_by).alias("order"),
        "record_id",
        "target_uri",
        "date",
    )
    metadata_cols = [
        "archive",
        "offset",
        "problem",
        "payload_digest",
        when(is_dedup_candidate, capture).alias("capture"),
    ]
    metadata_df = materialize_to_parquet(
        read_arc(archives_df, payloads=False).select(*metadata_cols)
    )
    by_digest = metadata_df.filter("problem IS NULL AND capture IS NOT NULL").groupBy(
        "payload_digest"
    )
    originals_df = by_digest.agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")

    records_df = (
        read_arc(archives_df)
        .filter("problem IS NULL")
        .join(broadcast_if_small(originals_df), "payload_digest", "left")
    )
    is_revisit = is_dedup_candidate & (col("original.record_id") != col("record_id"))
    revisit_fields = {
        "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "profile": when(is_revisit, REVISIT_PROFILE),
        "refers_to": when(is_revisit, col("original.record_id")),
        "refers_to_uri": when(is_revisit, col("original.target_uri")),
        "refers_to_date": when(is_revisit, col("original.date")),
        "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
    }
    write_warc(records_df.withColumns(revisit_fields), output_dir)
    return metadata_df.filter("problem IS NOT NULL").select(
        "archive", "offset", "problem"
    )


def _record_id(offset_col: str) -> Column:
    name = concat(
        coalesce("archive", lit("")), lit("#"), col(offset_col).cast("string")
    )
    digest = sha1(concat(lit(NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _parse_records(reader: ArchiveReader, payloads: bool) -> Iterator[dict]:
    version = None
    info_offset = None
    resyncing = False
    while line := reader.line():
        if line.isspace():
            continue
        offset = reader.offset - len(line)
        text = line.decode(errors="replace").rstrip()
        is_info = text.startswith(_VERSION_BLOCK_PREFIX)
        # Try both header formats until a version block declares the version.
        patterns = (
            _HEADER_PATTERNS.values()
            if is_info or version is None
            else [_HEADER_PATTERNS[version]]
        )
        header = next(
            filter(None, (pattern.fullmatch(text) for pattern in patterns)), None
        )
        if not header:
            if not resyncing:
                yield {"offset": offset, "problem": "unreadable header"}
            resyncing = True
            continue

        # A line break follows each record. Writers differ on whether the version block's length includes it.
        block = reader.block(int(header["length"]), closed=not is_info)
        if resyncing := block is None:
            yield {"offset": offset, "problem": "wrong length", **header.groupdict()}
            continue

        if is_info:
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
            info_offset = offset
        http_headers, payload = split_block(block, block.startswith(b"HTTP/"))
        yield {
            "offset": offset,
            "version": version,
            "info_offset": info_offset,
            **header.groupdict(),
            "payload_digest": None if is_info else sha1_label(payload),
            "http_headers": http_headers,
            "payload": payload if payloads else None,
            "payload_bytes": len(payload),
        }
