"""Rows packed into blocks of NumPy arrays, for iterative algorithms that make many passes over the same data.

Blocks are checkpointed to shared storage, so losing an executor only loses its running tasks. Each pass maps every
block to a bounded-size summary and merges the summaries with a tree reduce. Rows are never collected to the driver.
"""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, islice
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from mastlens.runtime import checkpoint

Block = dict[str, Any]
Sums = dict[Hashable, np.ndarray]
Summary = TypeVar("Summary")

# Approximate maximum number of summaries merged by a single task or by the driver.
FAN_IN = 32
_SERIALIZED_SCHEMA = StructType().add("packed", BinaryType())


@dataclass(frozen=True)
class BlockDataset:
    """One or more checkpointed blocks, spread over ``tasks`` partitions."""

    stored: DataFrame
    tasks: int

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        num_partitions: int,
        convert: Callable[[pa.RecordBatch], Iterable[Block]],
        batches_per_chunk: int = 1,
    ) -> Self:
        """Convert the Arrow batches of ``rows``, which has ``num_partitions`` partitions, to checkpointed blocks."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            non_empty_batches = filter(len, batches)
            while chunk := list(islice(non_empty_batches, batches_per_chunk)):
                for combined_batch in (
                    pa.Table.from_batches(chunk).combine_chunks().to_batches()
                ):
                    yield from map(_serialize_to_batch, convert(combined_batch))

        return cls(
            checkpoint(rows.mapInArrow(pack_partition, _SERIALIZED_SCHEMA)),
            num_partitions,
        )

    def updated(self, update_fn: Callable[[Block], Block]) -> Self:
        """Return a new checkpointed dataset with ``update_fn`` applied to every block."""
        return replace(
            self,
            stored=checkpoint(
                self.emit(
                    lambda block: [_serialize_to_batch(update_fn(block))],
                    _SERIALIZED_SCHEMA,
                )
            ),
        )

    def emit(
        self,
        map_fn: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Flat-map every block to DataFrame rows with the given ``schema``."""
        return self.stored.mapInArrow(
            lambda batches: chain.from_iterable(
                map(map_fn, _deserialize_batches(batches))
            ),
            schema,
        )

    def summarise(
        self,
        measure: Callable[[Block], Summary],
        merge: Callable[[Summary, Summary], Summary],
        conclude: Callable[[Summary], Any] | None = None,
    ) -> Any:
        """Map every block with ``measure`` and tree-reduce with ``merge``, in one pass and in a deterministic order.

        If ``conclude`` is given, the final merge also runs on an executor, and the driver receives only the result of
        applying ``conclude`` to the merged summary.
        """
        summaries_df = self.stored.mapInArrow(
            partial(_merged, measure, merge), _SERIALIZED_SCHEMA
        )
        num_partitions = self.tasks
        while num_partitions > FAN_IN:
            num_partitions = -(-num_partitions // FAN_IN)
            repartitioned_df = summaries_df.repartition(
                num_partitions
            ).sortWithinPartitions("packed")
            summaries_df = repartitioned_df.mapInArrow(
                partial(_merged, lambda summary: summary, merge), _SERIALIZED_SCHEMA
            )
        if conclude:
            summaries_df = summaries_df.repartition(1).mapInArrow(
                partial(_merge_and_finalize, merge, conclude), _SERIALIZED_SCHEMA
            )
        return reduce(merge, _deserialize_batches(summaries_df.toArrow().to_batches()))

    def total(
        self,
        measure: Callable[[Block], Sums],
        conclude: Callable[[Sums], Any] | None = None,
    ) -> Any:
        """Sum by key the arrays that ``measure`` returns for each block. See ``summarise`` for ``conclude``."""
        return self.summarise(measure, _merge_sums, conclude)


def _serialize_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch([pa.array([pickle.dumps(value)], pa.binary())], ["packed"])


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(value.as_buffer())
        for batch in batches
        for value in batch["packed"]
    )


def _merged(
    measure: Callable, merge: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries = map(measure, _deserialize_batches(batches))
    if (first := next(summaries, None)) is not None:
        yield _serialize_to_batch(reduce(merge, summaries, first))


def _merge_and_finalize(
    merge: Callable, conclude: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries = sorted(
        serialized for batch in batches for serialized in batch["packed"].to_pylist()
    )
    yield _serialize_to_batch(conclude(reduce(merge, map(pickle.loads, summaries))))


def _merge_sums(sums: Sums, more: Sums) -> Sums:
    return sums | {
        key: sums[key] + values if key in sums else values
        for key, values in more.items()
    }
