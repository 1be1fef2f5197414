"""Helpers for running vectorised code on size-limited batches of text and viewing the text as NumPy arrays."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronmap.llm.rows import quoted_col

# Vectorised code uses tens of bytes per byte of text, so it runs on slices that fit in the CPU cache.
SLICE_BYTES = 2**20
SLICE_ROWS = 2**12

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, Sequence]


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches, preserving order, until each slice is within the row and byte limits or has a single row."""
    for batch in batches:
        if batch.num_rows > SLICE_ROWS or (
            batch.num_rows > 1 and batch.nbytes > max_bytes
        ):
            yield from slice_batches(
                [batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]], max_bytes
            )
        elif batch.num_rows:
            yield batch


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    inputs: Sequence[Column],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `inputs`. Other columns stay in the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        parts = [
            pa.record_batch(dict(compute(*part.columns)), schema=arrow_schema)
            for part in slice_batches([batch])
        ]
        return pa.chunked_array(
            [part.to_struct_array() for part in parts], pa.struct(arrow_schema)
        ).combine_chunks()

    _set_default_batch_bytes(df.sparkSession)
    result_struct = F.arrow_udf(process_batch, spark_schema)(*inputs)
    passthrough_columns = [
        quoted_col(name)
        for name in df.columns
        if name.lower() not in spark_schema.names
    ]
    # Wrap the UDF in a generator so that a downstream filter on a new column cannot make Spark evaluate it twice.
    return df.select(*passthrough_columns, F.inline(F.array(result_struct)))


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each partition's Arrow batches and return the rows it produces."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        return (
            pa.record_batch(dict(columns), schema=arrow_schema)
            for columns in compute(batches)
        )

    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserialises it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: Sequence[int]) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: Sequence) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a space appended to each text, and each code point's text index."""
    padded = _append_space(texts)
    code_points = np.frombuffer(
        _get_data_buffer(padded).tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_segment_ids(np.asarray(pc.utf8_length(padded)))


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return the class of every code point, calling `classify` once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint8)
    present = np.flatnonzero(counts)
    lookup[present] = [classify(chr(code_point)) for code_point in present]
    return lookup[code_points]


class WordSpans(NamedTuple):
    """Words in a batch of texts, as byte ranges of `data`. Text i has the words from `first[i]` to `first[i + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: pa.Array, separators: bytes) -> WordSpans:
    """Lowercase ASCII letters and tokenise on the `separators` bytes, which must include the space."""
    padded = _append_space(pc.ascii_lower(texts))
    data = _get_data_buffer(padded)
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = bounds[0::2].copy()
    return WordSpans(
        data,
        in_word,
        starts,
        bounds[1::2],
        np.searchsorted(starts, lengths_to_offsets(pc.binary_length(padded))),
    )


class _SelfContainedPickle:
    """Unpickles as the wrapped model. A plain broadcast would need this package installed on the executors."""

    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )


def _get_data_buffer(computed_texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        computed_texts.buffers()[2],
        np.uint8,
        pc.sum(pc.binary_length(computed_texts)).as_py(),
    )


def _set_default_batch_bytes(spark: SparkSession) -> None:
    # Spark's default is tuned for short rows. With full documents it buffers hundreds of megabytes per task.
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
