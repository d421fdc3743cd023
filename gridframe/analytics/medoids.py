"""Executor-side clustering of one region's daily curves. Has no gridframe imports, so it can be pickled by value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _squared_distances(curves: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((curves - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def _init_clusters_by_bisection(curves: np.ndarray, groups: int) -> np.ndarray:
    """Initialise labels deterministically by repeatedly bisecting the highest-inertia cluster on its principal axis."""
    labels = np.zeros(len(curves), dtype=np.intp)
    for new_label in range(1, groups):
        cluster_indices = [
            np.flatnonzero(labels == label) for label in np.unique(labels)
        ]
        split_indices = max(
            cluster_indices,
            key=lambda indices: curves[indices].var(axis=0).sum() * len(indices),
        )
        centred = curves[split_indices] - curves[split_indices].mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        labels[split_indices[centred @ principal_axis > 0]] = new_label
    return labels


def representatives(curves: np.ndarray, groups: int) -> np.ndarray:
    """Return the row index of each curve's nearest medoid, where medoids are the curves closest to the k-means centroids."""
    if len(curves) <= groups:
        return np.arange(len(curves))
    curves = curves / (np.abs(curves).max() or 1.0)
    labels, inertia = _init_clusters_by_bisection(curves, groups), np.inf
    while True:
        distances = _squared_distances(
            curves,
            np.stack(
                [curves[labels == label].mean(axis=0) for label in np.unique(labels)]
            ),
        )
        labels, previous_inertia, inertia = (
            distances.argmin(axis=1),
            inertia,
            distances.min(axis=1).sum(),
        )
        if not inertia < previous_inertia:
            break
    medoids = np.unique(distances.argmin(axis=0))
    return medoids[_squared_distances(curves, curves[medoids]).argmin(axis=1)]


def group_days(days: pa.Table, groups: int) -> pa.Table:
    """Add ``representative_day`` and ``group_days`` (cluster size) to one region's ``demand_day`` and ``curve`` rows."""
    days = days.sort_by("demand_day")
    medoid_indices = representatives(
        days["curve"].combine_chunks().flatten().to_numpy().reshape(len(days), -1),
        groups,
    )
    days = days.append_column(
        "representative_day", days["demand_day"].take(medoid_indices)
    )
    return days.append_column(
        "group_days", pa.array(np.bincount(medoid_indices)[medoid_indices], pa.int32())
    )
