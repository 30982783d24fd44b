"""A side table that every task scans in full, in batches, without a broadcast or a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

_READ_BYTES = 1 << 20
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class SideTable:
    """The Parquet files of a materialized table, streamed by tasks directly from shared storage.

    The driver handles only the file paths. The storage must be a file system that Arrow supports,
    such as a mounted directory, HDFS or a common object store.
    """

    def __init__(self, materialized_df: DataFrame) -> None:
        uri_parts = (uri.split(":", 1) for uri in sorted(materialized_df.inputFiles()))
        self._files = [
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}" for scheme, path in uri_parts
        ]

    def batches(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Yield all rows in batches of at most ``batch_size``."""
        for uri in self._files:
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_file(path) as source:
                parquet_file = pq.ParquetFile(
                    source, buffer_size=_READ_BYTES, pre_buffer=False
                )
                yield from parquet_file.iter_batches(batch_size, use_threads=False)
