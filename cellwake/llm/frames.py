"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwake.llm.kernels import strings
from cellwake.session import set_conf_defaults

CHUNK_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_DOC_ID = 2**63 - 1

Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_utf8(name: str = "text") -> Column:
    """Return a text column with invalid UTF-8 bytes converted to replacement characters."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_utf8())


def map_chunks(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str | None = "text",
) -> DataFrame:
    """Apply ``work`` to chunks of rows, without a shuffle, and return its output columns.

    Each chunk holds about ``CHUNK_BYTES`` of the ``sized_by`` column, or a single oversized row, so
    task memory does not depend on partition size. Also sets the session's Arrow batch size limit to
    ``CHUNK_BYTES`` unless one is already configured.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    set_conf_defaults(df.sparkSession, {_BATCH_BYTES_CONFIG_KEY: str(CHUNK_BYTES)})

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                _get_row_sizes(batch[sized_by])
                if sized_by
                else np.ones(len(batch), np.int64)
            )
            for chunk_slice in _iter_chunk_slices(sizes):
                columns = work(batch[chunk_slice])
                yield pa.record_batch(
                    [columns[name] for name in arrow_schema.names], schema=arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose text satisfies ``predicate``.

    The predicate is evaluated in chunks, as in :func:`map_chunks`. Only the text column is sent to
    the Python workers, and there is no shuffle regardless of how many rows are dropped.
    """
    set_conf_defaults(docs.sparkSession, {_BATCH_BYTES_CONFIG_KEY: str(CHUNK_BYTES)})

    @F.arrow_udf("boolean")
    def evaluate_predicate(batch: pa.Array) -> pa.Array:
        mask = np.zeros(len(batch), bool)
        for chunk_slice in _iter_chunk_slices(_get_row_sizes(batch)):
            mask[chunk_slice] = predicate(batch[chunk_slice])
        return pa.array(mask)

    return docs.where(evaluate_predicate(sanitize_utf8()))


def _get_row_sizes(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def _iter_chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    # Spark ends a batch after the row that hits the limit; add headroom so that row fits the chunk.
    yield from strings.iter_slices_by_size(sizes, CHUNK_BYTES * 9 // 8)
    # Python workers are reused and would otherwise retain the peak memory of their largest task.
    pa.default_memory_pool().release_unused()


def document_key() -> Column:
    """Return the key that identifies and sorts documents: the id (nulls last), then a text hash.

    Rows with the same id and text are treated as one document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(sanitize_utf8()).alias("digest"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
