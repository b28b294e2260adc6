from deckwright.operators import overlap


def test_rare_overlaps_partitions_small_input_by_pair_count(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MEETINGS_PER_TASK", 500, raising=False)
    index = overlap.SetIndex.of(
        spark.range(400).selectExpr("id AS set_id", "id % 20 AS item")
    )
    partition_ids_df = index._rare_overlaps(index.as_probes()).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 400 * 20
    assert max(partition_sizes) <= 1000
