"""Shuffle small records, one per word of a corpus, in compressed batches.

As individual Spark rows, these records would be several times larger than the text. Instead, each task packs the
records for a bucket into one compressed row, called a parcel, and Spark groups the parcels by bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.llm import ragged
from closemark.session import IntSetting

PACKED_RECORDS_SCHEMA = "kind string, bucket long, records binary"

# Above this bucket count, parcels would hold only a few records each, so the shuffle adds an intermediate relay stage.
MAX_FAN_OUT = IntSetting("spark.closemark.llm.maxFanOut", 16_384)


@dataclass(frozen=True)
class Route:
    """Shuffles one kind of record, consisting of ``fields`` 64-bit integers, to its destination bucket."""

    kind: str
    fields: int
    relays: int = 0

    @classmethod
    def to_buckets(
        cls, kind: str, fields: int, num_buckets: int, df: DataFrame
    ) -> "Route":
        """Create a route for an all-to-all shuffle, where every task has records for all ``num_buckets`` buckets."""
        return cls(
            kind,
            fields,
            (
                math.isqrt(num_buckets) + 1
                if num_buckets > MAX_FAN_OUT.of(df.sparkSession)
                else 0
            ),
        )

    def pack(
        self, bucket: np.ndarray | int, *fields: np.ndarray | int
    ) -> pa.RecordBatch:
        bucket, *fields = np.broadcast_arrays(bucket, *fields)
        if self.relays:
            return _pack(self.kind, bucket % self.relays, [bucket, *fields])
        return _pack(self.kind, bucket, fields)

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Deserialize this route's records from ``parcels`` into one array per field, in no particular order."""
        return _unpack(parcels.filter(pc.field("kind") == self.kind), self.fields)

    def others(self, parcels: pa.Table) -> list[pa.RecordBatch]:
        """Return the parcels that belong to other routes, for forwarding."""
        return (
            parcels.filter(pc.field("kind") != self.kind)
            .select(["kind", "bucket", "records"])
            .to_batches()
        )

    def deliver(
        self,
        parcels: DataFrame,
        handler: Callable[[int, pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``handler(bucket, parcels)`` once per bucket, with all of that bucket's parcels regardless of kind."""
        if self.relays:
            # Salt the relay key so that each group has about as many records as one bucket.
            salted = parcels.withColumn(
                "salt", F.pmod(F.xxhash64("records"), F.lit(self.relays))
            )
            parcels = salted.groupBy("bucket", "salt").applyInArrow(
                _make_group_handler(self._relay), PACKED_RECORDS_SCHEMA
            )
        return parcels.groupBy("bucket").applyInArrow(
            _make_group_handler(handler), schema
        )

    def _relay(self, _: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket, *fields = _unpack(
            parcels.filter(pc.field("kind") == self.kind), self.fields + 1
        )
        yield _pack(self.kind, bucket, fields)
        yield from self.others(parcels)


def _make_group_handler(
    handler: Callable[[int, pa.Table], Iterator[pa.RecordBatch]],
) -> Callable:
    def handle_group(key: tuple[pa.Scalar, ...], parcels: pa.Table) -> pa.Table:
        batches = list(handler(key[0].as_py(), parcels))
        return pa.Table.from_batches(
            [batch.cast(batches[0].schema) for batch in batches]
        )

    return handle_group


def _pack(kind: str, buckets: np.ndarray, fields: list[np.ndarray]) -> pa.RecordBatch:
    """Serialize the records into one compressed parcel per bucket.

    To improve compression, each field is stored as offsets from its minimum (frame-of-reference encoding) and split
    into one plane per significant byte.
    """
    bucket_ids, parcels = [], []
    if len(buckets):
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        minima = [int(field.min()) for field in fields]
        widths = [
            max(((int(field.max()) - base).bit_length() + 7) // 8, 1)
            for field, base in zip(fields, minima)
        ]
        planes = np.empty((sum(widths), len(order)), np.uint8)
        for field, base, (start, end) in zip(
            fields, minima, pairwise(ragged.lengths_to_offsets(widths))
        ):
            planes[start:end] = (
                (field[order] - base)
                .astype("<i8")
                .view(np.uint8)
                .reshape(-1, 8)
                .T[: end - start]
            )
        header = np.array([minima, widths], "<i8").tobytes()
        compressor = zstandard.ZstdCompressor(level=1)
        starts = np.flatnonzero(ragged.flag_run_starts(buckets[order]))
        bucket_ids = buckets[order[starts]]
        parcels = [
            compressor.compress(header + part.tobytes())
            for part in np.split(planes, starts[1:], axis=1)
        ]
    columns = (
        pa.repeat(kind, len(parcels)),
        pa.array(bucket_ids, pa.int64()),
        pa.array(parcels, pa.binary()),
    )
    return pa.record_batch(list(columns), ["kind", "bucket", "records"])


def _unpack(parcels: pa.Table, num_fields: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((num_fields, 0), np.int64)]
    for parcel in parcels["records"]:
        payload = decompressor.decompress(parcel.as_py())
        minima, widths = np.frombuffer(payload, "<i8", 2 * num_fields).reshape(
            2, num_fields
        )
        planes = np.frombuffer(payload, np.uint8, offset=16 * num_fields).reshape(
            widths.sum(), -1
        )
        values = np.zeros((num_fields, planes.shape[1], 8), np.uint8)
        values.transpose(0, 2, 1)[np.arange(8) < widths[:, None]] = planes
        parts.append(values.view("<i8")[:, :, 0] + minima[:, None])
    return np.concatenate(parts, axis=1)
