"""How many texts hold each of their hashes, and which holds it first, without a row per hash.

Texts are dealt into shards. A shard tallies its own hashes and sends them, as one packed array for
each bucket of hashes, to be added up. It gets back the totals of those that two texts or more hold.
A hash that is in every text thus costs one entry per shard, and no group grows with the corpus.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckwright.llm.words import mix64

SHARD_BYTES = 4 << 20

# `count` texts hold `key`; the earliest has the number `text`, and has it first at `place`.
HASH_COUNT_DTYPE = np.dtype(
    [("key", "<u8"), ("count", "<i8"), ("text", "<i8"), ("place", "<i4")]
)

_SHARDS_PER_BUCKET = 2
_PAYLOAD_SCHEMA = "shard long, bucket long, tallies binary"


def aggregate_counts(keys: np.ndarray, counts, texts=0, places=0) -> np.ndarray:
    """One `TALLY` per key, in ascending order. A number may stand for an array of equal ones."""
    return aggregate_counts_with_inverse(keys, counts, texts, places)[0]


def aggregate_counts_with_inverse(
    keys: np.ndarray, counts, texts, places
) -> tuple[np.ndarray, np.ndarray]:
    """As `tally`, with the index in it of each of `keys`."""
    keys, counts, texts, places = np.broadcast_arrays(keys, counts, texts, places)
    order = np.argsort(keys)
    keys = keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    indices = np.empty_like(order)
    indices[order] = np.cumsum(fresh) - 1

    # Most keys occur once, so one entry of each is taken as it is and the others are added to it.
    heads = order.compress(fresh)
    others = order.compress(~fresh)
    count = counts[heads]
    earliest = texts[heads]
    place = places[heads]
    into = indices[others]
    np.add.at(count, into, counts[others])
    np.minimum.at(earliest, into, texts[others])
    place[into[texts[heads[into]] != earliest[into]]] = np.iinfo(np.int32).max
    is_earliest = texts[others] == earliest[into]
    np.minimum.at(place, into[is_earliest], places[others[is_earliest]])

    totals = np.empty(len(heads), HASH_COUNT_DTYPE)
    totals["key"], totals["count"] = keys.compress(fresh), count
    totals["text"], totals["place"] = earliest, place
    return totals, indices


def map_with_totals(
    texts: DataFrame,
    total_bytes: int,
    count: Callable[[pa.Table], np.ndarray],
    finish: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply `finish` to each shard of `texts` and the totals of its shared hashes, if it has any.

    `texts` has a `node` and about `total_bytes` of text; rows of one node are in one shard.
    `count` gives the `tally` of a shard.
    """
    shards = total_bytes // shard_bytes + 1
    buckets = math.ceil(shards / _SHARDS_PER_BUCKET)
    result = to_arrow_schema(StructType.fromDDL(schema))

    def counted(shard: pa.Table) -> pa.Table:
        own = count(shard)
        targets, parcels = _serialize_counts(
            own, (mix64(own["key"]) % buckets).astype(np.int64)
        )
        return _build_payload_table(
            np.full(len(targets), shard["shard"][0].as_py()), targets, parcels
        )

    def added(bucket: pa.Table) -> pa.Table:
        parts, lengths = _deserialize_counts(bucket)
        kept = _find_shared_key_candidates(parts)
        totals, own_total = aggregate_counts_with_inverse(
            *(parts[name][kept] for name in HASH_COUNT_DTYPE.names)
        )
        is_shared = (totals["count"] > 1)[own_total]
        senders = np.repeat(bucket["shard"].to_numpy(), lengths)[kept]
        targets, parcels = _serialize_counts(
            totals.take(own_total[is_shared]), senders[is_shared]
        )
        return _build_payload_table(
            targets, np.full(len(targets), bucket["bucket"][0].as_py()), parcels
        )

    def finished(shard: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers):
            return result.empty_table()
        totals = _deserialize_counts(answers)[0]
        return finish(shard, totals.take(np.argsort(totals["key"]))).cast(result)

    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)))
    sharded = dealt.groupBy(F.col("shard"))
    answers = (
        sharded.applyInArrow(counted, _PAYLOAD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(added, _PAYLOAD_SCHEMA)
    )
    return sharded.cogroup(answers.groupBy("shard")).applyInArrow(finished, schema)


def _find_shared_key_candidates(tallies: np.ndarray) -> np.ndarray:
    """The places of all tallies of keys that several texts hold, and of the odd other one.

    A key's lower bits are sorted with its place in one number, which is much faster than `argsort`.
    """
    bits = len(tallies).bit_length()
    ordered = np.sort(tallies["key"] << bits | np.arange(len(tallies), dtype=np.uint64))
    keys = ordered >> bits
    places = (ordered & (1 << bits) - 1).view(np.int64)
    again = np.flatnonzero(keys[1:] == keys[:-1])
    is_kept = tallies["count"] > 1
    is_kept[places[again]] = is_kept[places[again + 1]] = True
    return is_kept.nonzero()[0]


def _serialize_counts(
    tallies: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Each target with its tallies. Like bytes of all tallies lie together, and so compress."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    data = tallies.take(order).view(np.uint8).reshape(-1, HASH_COUNT_DTYPE.itemsize)
    heads = np.flatnonzero(np.diff(targets[order], prepend=-1))
    return targets[order[heads]], [
        part.T.tobytes() for part in np.split(data, heads)[1:]
    ]


def _deserialize_counts(parcels: pa.Table) -> tuple[np.ndarray, list[int]]:
    """The tallies of all parcels, and how many each parcel has."""
    parts = [
        np.frombuffer(parcel, np.uint8).reshape(HASH_COUNT_DTYPE.itemsize, -1).T.copy()
        for parcel in parcels["tallies"].to_pylist()
    ]
    return np.concatenate(parts).ravel().view(HASH_COUNT_DTYPE), list(map(len, parts))


def _build_payload_table(
    shards: np.ndarray, buckets: np.ndarray, parcels: list[bytes]
) -> pa.Table:
    return pa.table(
        {"shard": shards, "bucket": buckets, "tallies": pa.array(parcels, pa.binary())}
    )
