from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from deckwright.llm.ragged import Ragged
from deckwright.llm.tallies import HASH_COUNT_DTYPE, map_with_totals, aggregate_counts


@pytest.mark.parametrize("shard_bytes", [7, 1000])
def test_shared_hashes_have_count_and_first_occurrence_for_any_shard_size(
    spark, shard_bytes
):
    rows = [(node, [1000 + node, 100 + node % 40, 5]) for node in range(60)] + [
        (60, [])
    ]
    occurrences_by_key = defaultdict(list)
    for node, keys in rows:
        for position, key in enumerate(keys):
            occurrences_by_key[key].append((node, position))

    def count_keys(shard: pa.Table) -> np.ndarray:
        keys = Ragged.of_lists(shard["keys"].combine_chunks())
        positions = Ragged.of_ranges(0, keys.lengths).values
        return aggregate_counts(
            keys.values.astype(np.uint64),
            1,
            shard["node"].to_numpy()[keys.rows],
            positions,
        )

    def totals_to_table(shard: pa.Table, totals: np.ndarray) -> pa.Table:
        return pa.table(
            {name: totals[name].astype(np.int64) for name in HASH_COUNT_DTYPE.names}
        )

    keys_df = spark.createDataFrame(rows, "node long, keys array<long>")
    schema = "key long, count long, text long, place long"
    actual = map_with_totals(
        keys_df, 100, count_keys, totals_to_table, schema, shard_bytes
    ).collect()
    expected = {
        (key, len(occurrences), *min(occurrences))
        for key, occurrences in occurrences_by_key.items()
        if len(occurrences) > 1
    }
    assert set(map(tuple, actual)) == expected
    assert sum(row.key == 5 for row in actual) <= 100 // shard_bytes + 1


@pytest.mark.parametrize("size", [0, 1, 2000])
def test_aggregate_counts_keeps_first_position_in_earliest_text(size):
    rng = np.random.default_rng(1)
    keys, counts, text_ids, positions = rng.integers([300, 3, 4, 99], size=(size, 4)).T
    expected = [
        (
            key,
            counts[keys == key].sum(),
            *min(zip(text_ids[keys == key], positions[keys == key])),
        )
        for key in sorted(set(keys))
    ]
    assert (
        aggregate_counts(keys.astype(np.uint64), counts, text_ids, positions).tolist()
        == expected
    )
