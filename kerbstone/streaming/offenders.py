"""Live table of repeat offenders."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbstone.operators.dedup import deduplicate_stream
from kerbstone.plans.offenders.repeat import REPEAT_THRESHOLD
from kerbstone.plans.tickets import with_timestamp, filter_usable_plates
from kerbstone.streaming.live_table import UpsertedTable

# Each state key that Spark passes to Python costs milliseconds, so plates are hashed into buckets.
# Changing the bucket count breaks existing checkpoints: plates would no longer map to their state.
STATE_BUCKETS = 2**14

# A plate's state has one row for each of its earliest tickets, with the arrival time in
# microseconds. `tickets` holds the plate's total count on the last of those rows and 0 on the rest.
_COUNT_STATE_SCHEMA = "plate_id string, ticket string, arrival bigint, tickets bigint"
_COUNT_STATE_ARROW_SCHEMA = pa.schema(
    {
        "plate_id": pa.string(),
        "ticket": pa.string(),
        "arrival": pa.int64(),
        "tickets": pa.int64(),
    }
)


class RepeatOffenders(UpsertedTable):
    """Plates with at least `threshold` distinct tickets, and when each reached the threshold.

    A ticket's arrival time is that of its earliest delivery, which may be read out of order.
    Arrival times can only decrease, so a plate's state needs only its count and its `threshold`
    earliest tickets. A micro-batch loads only the state buckets of its own plates and never reads
    the stored table. Deliveries are partially aggregated before the shuffle, so hot keys such as
    fleet plates do not cause skew.
    """

    schema = "plate_id string, violation_count bigint, reached_at timestamp_ntz"
    keys = ("plate_id",)

    def __init__(
        self, spark: SparkSession, location: str, threshold: int = REPEAT_THRESHOLD
    ):
        super().__init__(spark, location)
        self._threshold = threshold

    def _updates(self, source: DataFrame) -> DataFrame:
        ticket_key = F.to_json(
            F.struct("issued_at", "street_name", "violation_code")
        ).alias("ticket")
        violations = filter_usable_plates(with_timestamp(source))
        deliveries = violations.select(
            "plate_id", ticket_key, "received_at", F.lit(0).alias("new")
        )
        new_tickets = deduplicate_stream(
            deliveries.select("plate_id", "ticket")
        ).withColumn("new", F.lit(1))
        return (
            deliveries.unionByName(new_tickets, allowMissingColumns=True)
            .mapInArrow(
                partial(_compute_partial_counts, self._threshold), _COUNT_STATE_SCHEMA
            )
            .select(
                F.pmod(F.xxhash64("plate_id"), F.lit(STATE_BUCKETS)).alias("bucket"),
                "*",
            )
            .groupBy("bucket")
            .applyInPandasWithState(
                partial(_update_state, self._threshold),
                self.schema,
                "tallies binary",
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )


def _compute_partial_counts(
    threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each Arrow batch into partial counts per plate."""
    max_timestamp = np.iinfo(np.int64).max
    for batch in batches:
        arrival = batch["received_at"].cast(pa.int64()).fill_null(max_timestamp)
        columns = [batch["plate_id"], batch["ticket"], arrival, batch["new"]]
        yield from _merge_counts(
            threshold, pa.table(columns, schema=_COUNT_STATE_ARROW_SCHEMA)
        ).to_batches()


def _update_state(
    threshold: int,
    bucket: tuple[int],
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update one bucket's state and emit the repeat offenders that appear in this micro-batch."""
    batch_counts = pa.concat_tables(
        pa.Table.from_pandas(
            pdf, _COUNT_STATE_ARROW_SCHEMA, preserve_index=False, nthreads=1
        )
        for pdf in frames
    )
    previous_counts = [_from_bytes(*state.get)] if state.exists else []
    counts = _merge_counts(
        threshold, pa.concat_tables([*previous_counts, batch_counts])
    )
    state.update((_to_bytes(counts),))
    in_batch = pc.is_in(counts["plate_id"], batch_counts["plate_id"])
    offenders = counts.filter(
        pc.and_(in_batch, pc.greater_equal(counts["tickets"], threshold))
    )
    if len(offenders):
        yield pd.DataFrame(
            {
                "plate_id": offenders["plate_id"].to_numpy(),
                "violation_count": offenders["tickets"].to_numpy(),
                "reached_at": offenders["arrival"].to_numpy().astype("datetime64[us]"),
            }
        )


def _merge_counts(threshold: int, partial_counts: pa.Table) -> pa.Table:
    """Merge partial counts, keeping each plate's total and its `threshold` earliest tickets."""
    rows = (
        partial_counts.group_by(["plate_id", "ticket"], use_threads=False)
        .aggregate([("arrival", "min"), ("tickets", "sum")])
        .sort_by([("plate_id", "ascending"), ("arrival_min", "ascending")])
    )
    plate_idx = rows["plate_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    group_sizes = np.bincount(plate_idx)
    first_idx = group_sizes.cumsum() - group_sizes
    last_idx = first_idx + np.minimum(group_sizes, threshold) - 1
    ticket_counts = np.zeros(len(rows), np.int64)
    ticket_counts[last_idx] = np.add.reduceat(rows["tickets_sum"].to_numpy(), first_idx)
    columns = [rows["plate_id"], rows["ticket"], rows["arrival_min"], ticket_counts]
    return pa.table(columns, schema=_COUNT_STATE_ARROW_SCHEMA).filter(
        np.arange(len(rows)) <= last_idx[plate_idx]
    )


def _to_bytes(counts: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, counts.schema, options=options) as writer:
        writer.write_table(counts)
    return sink.getvalue().to_pybytes()


def _from_bytes(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
