"""Streaming deduplication that mitigates skew from heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Drop duplicate rows. ``key`` lists the columns that identify a row; only these are kept in the state store.

    Unlike an aggregation, Spark's streaming deduplication has no map-side step, so all duplicates of a frequently
    resent message would be shuffled to one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key or stream.columns)
    )
