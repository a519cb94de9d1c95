"""Hash WARC files by byte range and by record, scaling the number of tasks with the input size.

Files ending in ``.gz`` are gzipped per record; all others are uncompressed. Records are detected by their
framing, so a scan can start at any offset and resynchronise after corrupt data.
"""

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, replace, substr, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.sources.files import HadoopFileSystem, escape_glob

SPLIT_BYTES = 32 << 20

_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_PLAIN_START = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 16

# Deflate expands data by at most about 1000x, so reading in blocks of this size bounds memory use per record.
_BLOCK_BYTES = 1 << 14

_RANGES_SCHEMA = (
    "file string, position long, length long, bytes_hash binary, hash binary, "
    "records array<struct<offset: long, length: long, digest: binary, record_id: string, target_uri: string>>"
)


class _Record(NamedTuple):
    """``offset`` and ``length`` refer to the stored bytes; ``digest`` is the SHA-256 of the uncompressed record."""

    offset: int
    length: int
    digest: bytes
    record_id: str | None
    target_uri: str | None


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the WARC files under ``directory`` without reading their contents.

    Returns ``file`` (the relative path), ``uri`` and ``length``. Empty files are omitted.
    """
    root = HadoopFileSystem(spark, directory).encoded(directory)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    uri = col("_metadata.file_path")
    relative_path = url_decode(
        replace(substr(uri, lit(len(root.rstrip("/")) + 2)), lit("+"), lit("%2B"))
    )
    return reader.load(escape_glob(directory)).select(
        relative_path.alias("file"), uri.alias("uri"), "length"
    )


def hash_ranges(
    archives: DataFrame, range_bytes: int, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Hash each listed file in ranges of ``range_bytes``, returning one row per range, indexed by ``position``.

    ``bytes_hash`` covers every byte in the range, including those outside valid records. ``records`` lists the
    complete records that start in the range, and ``hash`` covers both. Input rows are deduplicated, and those
    with a null field or zero length are dropped.
    """
    split_bytes = max(split_bytes // range_bytes, 1) * range_bytes
    files = (
        archives.select("file", "uri", col("length").cast("long"))
        .dropna()
        .where("length > 0")
        .distinct()
    )
    splits = files.withColumn(
        "start", explode(expr(f"sequence(0L, length - 1, {split_bytes}L)"))
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // split_bytes,
        archives.sparkSession.sparkContext.defaultParallelism,
    )
    schema = to_arrow_schema(StructType.fromDDL(_RANGES_SCHEMA))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(split["uri"])
            with filesystem.open_input_file(path) as stream:
                reader = _Split(
                    stream,
                    split["start"],
                    min(split["start"] + split_bytes, split["length"]),
                )
                yield pa.RecordBatch.from_pylist(
                    list(reader.ranges(split["file"], range_bytes)), schema
                )

    return splits.repartition(num_partitions).mapInArrow(scan_splits, _RANGES_SCHEMA)


class _Split:
    """A file split from byte ``start`` to ``end``. Its last record may extend past ``end``."""

    def __init__(self, stream: pa.NativeFile, start: int, end: int):
        self._stream = stream
        self._start = start
        self._end = end
        self._data = stream.read_at(end - start + _MAX_HEADER_BYTES, start)

    def ranges(self, file: str, range_bytes: int) -> Iterator[dict]:
        records_by_range = defaultdict(list)
        for record in self._records(is_gzipped=file.endswith(".gz")):
            records_by_range[record.offset // range_bytes].append(record)
        for offset in range(self._start, self._end, range_bytes):
            position = offset // range_bytes
            data = self._read(offset, min(range_bytes, self._end - offset))
            bytes_hash, records = (
                hashlib.sha256(data).digest(),
                records_by_range[position],
            )
            yield {
                "file": file,
                "position": position,
                "length": len(data),
                "bytes_hash": bytes_hash,
                "hash": hashlib.sha256(
                    bytes_hash + b"".join(record.digest for record in records)
                ).digest(),
                "records": records,
            }

    def _read(self, offset: int, size: int) -> bytes:
        size = max(0, min(size, self._stream.size() - offset))
        buffered = self._data[offset - self._start : offset - self._start + size]
        return buffered if len(buffered) == size else self._stream.read_at(size, offset)

    def _records(self, is_gzipped: bool) -> Iterator[_Record]:
        start_pattern, parse = (
            (_GZIP_START, self._gzip_record)
            if is_gzipped
            else (_PLAIN_START, self._plain_record)
        )
        cursor = 0
        while (
            match := start_pattern.search(self._data, cursor)
        ) and self._start + match.start() < self._end:
            record = parse(self._start + match.start())
            cursor = match.start() + (record.length if record else 1)
            if record:
                yield record

    def _plain_record(self, offset: int) -> _Record | None:
        """Parse the record at ``offset``. Return None unless a blank line follows its declared ``Content-Length``."""
        header = self._read(offset, _MAX_HEADER_BYTES).partition(_HEADER_TERMINATOR)[0]
        content_length = _parse_header_field(header, b"Content-Length", rb"\d{1,18}")
        if content_length is None:
            return None
        end = offset + len(header) + int(content_length) + 2 * len(_HEADER_TERMINATOR)
        if (
            self._read(end - len(_HEADER_TERMINATOR), len(_HEADER_TERMINATOR))
            != _HEADER_TERMINATOR
        ):
            return None
        hasher = hashlib.sha256()
        for cursor in range(offset, end, SPLIT_BYTES):
            hasher.update(self._read(cursor, min(SPLIT_BYTES, end - cursor)))
        return _record(offset, end, hasher.digest(), header)

    def _gzip_record(self, offset: int) -> _Record | None:
        """Parse the gzip member at ``offset``. Return None if it is truncated, corrupt or not a WARC record."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        hasher = hashlib.sha256()
        prefix = b""
        cursor = offset
        while not decompressor.eof and (block := self._read(cursor, _BLOCK_BYTES)):
            try:
                decompressed = decompressor.decompress(block)
            except zlib.error:
                return None
            hasher.update(decompressed)
            prefix = prefix + decompressed[: _MAX_HEADER_BYTES - len(prefix)]
            cursor = cursor + len(block)
        if not (decompressor.eof and prefix.startswith(b"WARC/")):
            return None
        return _record(
            offset,
            cursor - len(decompressor.unused_data),
            hasher.digest(),
            prefix.partition(_HEADER_TERMINATOR)[0],
        )


def _record(offset: int, end: int, digest: bytes, header: bytes) -> _Record:
    return _Record(
        offset,
        end - offset,
        digest,
        _parse_header_field(header, b"WARC-Record-ID"),
        _parse_header_field(header, b"WARC-Target-URI"),
    )


def _parse_header_field(
    header: bytes, name: bytes, value_pattern: bytes = rb"[^\r\n]*"
) -> str | None:
    match = re.search(rb"(?i)\r\n%s:[ \t]*(%s)" % (name, value_pattern), header)
    return match[1].decode(errors="replace") if match else None
