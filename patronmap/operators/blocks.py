"""Customer rows packed into bounded-size matrix blocks for iterative model fitting.

Block assignment depends only on the customer ids and row count, and partial results are combined in block order.
Fits are therefore bitwise reproducible regardless of row order, cluster size or task retries.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from patronmap.functions.arrays import columns_to_matrix

ROWS_PER_BLOCK = 65_536

# Small tables are still split into this many blocks, provided there are enough rows per block.
MIN_BLOCKS = 8
MIN_BLOCK_ROWS = 256

# Maximum number of partial results combined at one node of the aggregation tree.
FAN_IN = 32
GATHERS_PER_TASK = 4

_SCHEMA = "block int, source int, payload binary"


def get_block_count(
    rows: int,
    rows_per_block: int = ROWS_PER_BLOCK,
    min_rows: int = MIN_BLOCK_ROWS,
    min_blocks: int = MIN_BLOCKS,
) -> int:
    """Return the number of blocks for a table with the given row count."""
    return max(
        1, math.ceil(rows / rows_per_block), min(min_blocks, math.ceil(rows / min_rows))
    )


def random_block_id(count: int, seed: int = 0) -> Column:
    """Hash `customer_id` to one of `count` blocks, uniformly and deterministically."""
    return F.expr(f"int(pmod(xxhash64(customer_id, 'block', {seed}), {count}))")


def by_block(rows: DataFrame, count: int, key: str = "block") -> GroupedData:
    """Group by an integer key, distributing the groups evenly across `count` partitions."""
    return rows.repartitionById(count, key).groupBy(key)


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of serialised NumPy arrays, each with a `block` id below `count`."""

    frame: DataFrame
    count: int

    def send(
        self,
        count: int,
        emit: Callable[[int, np.ndarray], Iterable[tuple[int, np.ndarray]]],
    ) -> "Blocks":
        """Flat-map each block to arrays, each keyed by one of `count` target blocks."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    for target, values in emit(row["block"], decode(row["payload"])):
                        yield _encode(target, row["block"], values)

        return Blocks(self.frame.mapInArrow(map_partition, _SCHEMA), count)

    def spread(self) -> "Blocks":
        """Repartition by block id so that each block is processed by its own task."""
        return Blocks(self.frame.repartitionById(self.count, "block"), self.count)

    def gather(self, combine: Callable[[Iterable[np.ndarray]], np.ndarray]) -> "Blocks":
        """Shuffle by block id and combine each block's arrays in source block order."""

        def reduce_block(table: pa.Table) -> pa.Table:
            block = table["block"][0].as_py()
            combined = combine(
                decode(payload.as_py())
                for payload in table.sort_by("source")["payload"]
            )
            return pa.Table.from_batches([_encode(block, block, combined)])

        num_tasks = get_block_count(
            self.count, rows_per_block=GATHERS_PER_TASK, min_rows=1
        )
        return Blocks(
            by_block(self.frame, num_tasks).applyInArrow(reduce_block, _SCHEMA),
            self.count,
        )

    def meet(
        self,
        count: int,
        emit: Callable[
            [int, Mapping[int, np.ndarray]], Iterable[tuple[int, np.ndarray]]
        ],
    ) -> "Blocks":
        """Shuffle to one task per block. `emit` receives the arrays keyed by source and returns pairs as in `send`."""

        def process_block(table: pa.Table) -> pa.Table:
            block = table["block"][0].as_py()
            arrays_by_source = {
                row["source"]: decode(row["payload"])
                for row in table.sort_by("source").to_pylist()
            }
            output_batches = [
                _encode(target, block, values)
                for target, values in emit(block, arrays_by_source)
            ]
            return (
                pa.Table.from_batches(output_batches)
                if output_batches
                else pa.table({})
            )

        return Blocks(
            by_block(self.frame, self.count).applyInArrow(process_block, _SCHEMA), count
        )

    def fold(
        self,
        map_block: Callable[[int, np.ndarray], Iterable[np.ndarray]],
        combine: Callable[[Iterable[np.ndarray]], np.ndarray],
        results: int = 1,
    ) -> "Blocks":
        """Compute `results` arrays per block and tree-reduce them to at most `FAN_IN` partials per result.

        Each remaining partial's block id is its result index. Call `gather` to complete the reduction.
        """
        num_groups = math.ceil(self.count / FAN_IN)
        partials = self.send(
            num_groups * results,
            lambda block, values: enumerate(
                map_block(block, values), block // FAN_IN * results
            ),
        )
        return partials.thinned(combine, results)

    def thinned(
        self, combine: Callable[[Iterable[np.ndarray]], np.ndarray], results: int
    ) -> "Blocks":
        """Run the tree reduction used by `fold` on arrays whose block id is group * `results` + result index."""
        partials, num_groups = self, self.count // results

        def emit_to_parent(
            block: int, values: np.ndarray
        ) -> list[tuple[int, np.ndarray]]:
            group, result_index = divmod(block, results)
            return [(group // FAN_IN * results + result_index, values)]

        while num_groups > 1:
            num_groups = math.ceil(num_groups / FAN_IN)
            partials = partials.gather(combine).send(
                num_groups * results, emit_to_parent
            )
        return partials

    def total(self, map_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum `map_block` over all blocks. Its output size must not depend on the block size."""
        return sum(
            values
            for _, values in self.fold(
                lambda _, points: [map_block(points)], sum
            ).collect()
        )

    def collect(self) -> list[tuple[int, np.ndarray]]:
        """Collect (block id, array) pairs to the driver. Use only for small, model-sized results."""
        rows = sorted(self.frame.collect(), key=lambda row: (row.block, row.source))
        return [(row.block, decode(row.payload)) for row in rows]


def pack(
    points: DataFrame, columns: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> Blocks:
    """Hash-partition customers into blocks and pack `columns` into float matrices sorted by customer id."""
    num_blocks = get_block_count(points.count(), rows_per_block)
    return pack_placed(
        points.withColumn("block", random_block_id(num_blocks)), columns, num_blocks
    )


def pack_placed(points: DataFrame, columns: Sequence[str], count: int) -> Blocks:
    """Like `pack`, but use the existing `block` column."""

    def to_matrix(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        return pa.Table.from_batches(
            [
                _encode(
                    block,
                    block,
                    columns_to_matrix(table.sort_by("customer_id"), columns),
                )
            ]
        )

    selected = points.select("block", "customer_id", *columns)
    return Blocks(by_block(selected, count).applyInArrow(to_matrix, _SCHEMA), count)


@contextmanager
def cached(blocks: Blocks) -> Iterator[Blocks]:
    """Persist blocks on the executors for the duration of a `with` statement. Lost blocks are recomputed."""
    blocks.frame.persist()
    try:
        yield blocks
    finally:
        blocks.frame.unpersist()


def decode(payload: bytes) -> np.ndarray:
    """Deserialise the payload of a `Blocks` row into a NumPy array."""
    return np.load(io.BytesIO(payload))


def _encode(block: int, source: int, values: np.ndarray) -> pa.RecordBatch:
    payload = io.BytesIO()
    np.save(payload, values, allow_pickle=False)
    return pa.record_batch(
        {
            "block": np.int32([block]),
            "source": np.int32([source]),
            "payload": [payload.getvalue()],
        }
    )
