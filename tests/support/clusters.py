"""Shared assertions for k-means clustering of sets with k=2."""

import numpy as np
import pytest


def assert_two_means(rows: list[tuple], sets_by_key: dict[tuple, set]) -> float:
    """Validate sorted (group, id, cluster, cluster size, distance) rows against `sets_by_key`.

    Returns the ratio of the within-cluster sum of squares to the total sum of squares, which is
    the baseline with one cluster per group.
    """
    assert [row[:2] for row in rows] == sorted(sets_by_key)
    total_sum_squares = num_misassigned = 0
    for group in {row[0] for row in rows}:
        _, ids, clusters, sizes, distances = zip(
            *(row for row in rows if row[0] == group)
        )
        items = list(set().union(*(sets_by_key[group, set_id] for set_id in ids)))
        vectors = np.array(
            [[item in sets_by_key[group, set_id] for item in items] for set_id in ids]
        )
        labels = np.array(clusters)
        centroids = [
            vectors[labels == cluster].mean(axis=0) for cluster in sorted(set(clusters))
        ]
        centroid_distances = np.array(
            [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        group_sum_squares = ((vectors - vectors.mean(axis=0)) ** 2).sum()

        assert clusters[0] == 0 and (len(centroids) == 2 or group_sum_squares == 0)
        assert list(sizes) == [clusters.count(cluster) for cluster in clusters]
        assert distances == pytest.approx(
            np.choose(labels, centroid_distances), abs=1e-9
        )
        num_misassigned += (
            np.array(distances) > centroid_distances.min(axis=0) + 1e-9
        ).sum()
        total_sum_squares += group_sum_squares
    assert num_misassigned <= 0.01 * len(rows)
    return sum(row[-1] for row in rows) / total_sum_squares
