"""Read and write archive files through Spark, so any file system that Spark supports can be used."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipelink.llm.archive_reader import ArchiveReader
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_BYTES = 4 << 20


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Load each file's ``path`` and ``content``. Tasks load whole files, so each is limited to 2 GB on disk."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_archives(
    archives_df: DataFrame,
    parse: Callable[[ArchiveReader], Iterator[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``parse`` to each archive, returning records with ``archive`` (the path), ``offset`` and ``problem``.

    Archives may be uncompressed or gzipped, and are decompressed incrementally. Offsets refer to decompressed bytes.
    A corrupt gzip member produces a row with ``problem`` set, and reading resumes at the next member. Null content is
    treated as an empty archive.
    """
    schema = StructType.fromDDL(
        f"archive string, offset long, problem string, {fields_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_record_batches(path: str, content: memoryview) -> Iterator[pa.RecordBatch]:
        reader, rows = ArchiveReader(content), []
        for record in parse(reader):
            if rows and record["offset"] - rows[0]["offset"] > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows = []
            rows.append({"archive": path, **record})
        rows += (
            {"archive": path, "offset": offset, "problem": "broken compression"}
            for offset in sorted(reader.breaks)
        )
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from iter_record_batches(
                    path.as_py(), memoryview(content.as_buffer() or b"")
                )

    return archives_df.select("path", "content").mapInArrow(parse_partition, schema)


def sha1_label(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a standalone gzip member for random access. The output always ends in a zero byte.

    A member ends with the most significant byte of the uncompressed length. This can be nonzero for records of 16 MB
    or more, in which case an empty member is appended.
    """
    member = zlib.compress(record, level, wbits=31)
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def write_gzip_members(members_df: DataFrame, output_dir: str, extension: str) -> None:
    """Concatenate a column of :func:`gzip_member` values into one file per task. ``output_dir`` must not exist.

    Spark's text writer passes bytes through unchanged, and its commit protocol discards output from failed tasks. It
    requires a separator after each row, so each member's trailing zero byte is stripped and written as the separator.
    """
    (member_col,) = members_df.columns
    trimmed_df = members_df.select(
        substring(member_col, 1, length(member_col) - 1).cast("string")
    )
    trimmed_df.write.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none", lineSep="\0"
    )

    spark = members_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for file_path in (
        status.getPath() for status in fs.listStatus(hadoop_path(output_dir))
    ):
        name = file_path.getName()
        if name.endswith(".txt") and not fs.rename(
            file_path, hadoop_path(output_dir, name.removesuffix(".txt") + extension)
        ):
            raise OSError(f"could not give {file_path.toString()} its final name")
