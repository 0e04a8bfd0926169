"""Leave out rows that cannot meet a partner before a join moves their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the filter: about ``BITS_PER_ID`` bits for each id, but never more than 32 MB.
BITS_PER_ID, LEAST_BITS, MOST_BITS = 16, 2**24, 2**28


def _share_bits(ids: DataFrame) -> tuple[Column, Broadcast]:
    """A table of bits that the ``doc_id`` of ``ids`` set, held by every task, and the place of a ``doc_id`` in it."""
    bits = LEAST_BITS
    total = ids.count()
    while bits < min(total * BITS_PER_ID, MOST_BITS):
        bits *= 2
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    table = np.zeros(bits // 8, np.uint8)
    for part, found in parts.toLocalIterator():  # at most MOST_BITS / 32768 rows of 4 KB
        table[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
    return place, ids.sparkSession.sparkContext.broadcast(table)


def _is_set(table: np.ndarray, places: pa.Array) -> pa.Array:
    at = places.to_numpy(zero_copy_only=False) - 1
    return pa.array(((table[at >> 3] >> (at & 7)) & 1).astype(bool))


def likely_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of rows whose ``doc_id`` is among ``ids``, and of a few others.

    Ids set bits of a table that every task holds. With more than 100 million ids the table no longer
    grows and more of the others pass, which costs time and changes no result.
    """
    place, shared = _share_bits(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_is_set(shared.value, batch.column("place"))).select(["doc_id", "text"])

    return docs.select("doc_id", "text", place.alias("place")).mapInArrow(run, docs.select("doc_id", "text").schema)


def likely_member(ids: DataFrame) -> Column:
    """Whether a row's ``doc_id`` is among ``ids``, as in :func:`likely_members`; also true of a few others. Null counts as an id."""
    place, shared = _share_bits(ids)

    @F.arrow_udf("boolean")
    def found(places: pa.Array) -> pa.Array:
        return _is_set(shared.value, places)

    return found(place)
