"""Douglas-Peucker (1973) line simplification on arrays, using vertical distance as the error.

The point farthest from a line is a vertex of the convex hull, so a long segment is searched only at
the hull vertices of its blocks. This keeps the algorithm fast even on zigzags, where the point of
maximum error is always next to an endpoint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Number of points, or of blocks from the level below, in each block.
_BRANCHING_FACTOR = 16
_MAX_SHORT_SEGMENT_LENGTH = 256


def thin_series(series: pa.Table, allowed_error: str) -> pa.Table:
    """Simplify a whole series and return the retained rows."""
    series = series.sort_by("ts")
    times = series["ts"].cast(pa.int64()).to_numpy()
    values = series["value"].to_numpy()
    return series.take(
        simplify_polyline(times, values, series[allowed_error][0].as_py())
    )


def thin_between_ends(stretch: pa.Table, allowed_error: str) -> pa.Table:
    """Apply ``thin_series`` and drop both endpoints."""
    return thin_series(stretch, allowed_error)[1:-1]


def simplify_polyline(
    times: np.ndarray, values: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the indices to keep: both endpoints, then max-error points until within tolerance."""
    keep_mask = np.zeros(len(times), dtype=bool)
    keep_mask[[0, -1]] = True
    vertices = _compute_hull_vertices(times, values)
    stack = [(0, len(times) - 1)]
    short_segments = [(0, 0)]
    while stack:
        left, right = stack.pop()
        if right - left <= _MAX_SHORT_SEGMENT_LENGTH:
            short_segments.append((left, right))
            continue
        candidates = _get_candidate_vertices(vertices, left + 1, right)
        errors = np.abs(
            _interpolation_residuals(times, values, left, candidates, right)
        )
        if errors.max() > tolerance:
            split_idx = int(candidates[errors.argmax()])
            keep_mask[split_idx] = True
            stack += [(left, split_idx), (split_idx, right)]
    _refine_segments(times, values, tolerance, *np.array(short_segments).T, keep_mask)
    return np.flatnonzero(keep_mask)


def _interpolation_residuals(
    times: np.ndarray, values: np.ndarray, left, interior: np.ndarray, right
) -> np.ndarray:
    fraction = (times[interior] - times[left]) / (times[right] - times[left])
    return values[interior] - (values[left] * (1 - fraction) + values[right] * fraction)


def _compute_hull_vertices(times: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Return, for each level, a superset of the convex hull vertices of its blocks."""
    levels = [np.arange(len(times))]
    block_size = _BRANCHING_FACTOR
    while len(times) > max(block_size, _MAX_SHORT_SEGMENT_LENGTH):
        half_hulls = []
        for sign in (1, -1):
            points, previous_count = levels[-1], np.inf
            while len(points) < 0.9 * previous_count:
                left = points[:-2]
                interior = points[1:-1]
                right = points[2:]
                is_inside = (
                    sign
                    * _interpolation_residuals(times, values, left, interior, right)
                    <= 0
                )
                redundant = (
                    np.flatnonzero(
                        is_inside & (left // block_size == right // block_size)
                    )
                    + 1
                )
                points, previous_count = np.delete(points, redundant), len(points)
            half_hulls.append(points)
        levels.append(np.union1d(*half_hulls))
        block_size *= _BRANCHING_FACTOR
    return levels


def _get_candidate_vertices(
    vertices: list[np.ndarray], start: int, end: int, level: int = 0
) -> np.ndarray:
    """Return the sorted hull vertices of the fewest blocks that make up ``[start, end)``."""

    def vertices_between(low: int, high: int) -> np.ndarray:
        return vertices[level][slice(*vertices[level].searchsorted((low, high)))]

    block_size = _BRANCHING_FACTOR ** (level + 1)
    low = start + -start % block_size
    high = end - end % block_size
    if low >= high or level + 1 == len(vertices):
        return vertices_between(start, end)
    middle = _get_candidate_vertices(vertices, low, high, level + 1)
    return np.concatenate(
        [vertices_between(start, low), middle, vertices_between(high, end)]
    )


def _refine_segments(
    times: np.ndarray,
    values: np.ndarray,
    tolerance: float,
    left: np.ndarray,
    right: np.ndarray,
    keep_mask: np.ndarray,
) -> None:
    """Update ``keep_mask`` in place. Each pass splits all segments that exceed the tolerance."""
    while (has_interior := right - left > 1).any():
        left = left[has_interior]
        right = right[has_interior]
        sizes = right - left - 1
        offsets = sizes.cumsum() - sizes
        interior = np.arange(sizes.sum()) + (left + 1 - offsets).repeat(sizes)
        errors = np.abs(
            _interpolation_residuals(
                times, values, left.repeat(sizes), interior, right.repeat(sizes)
            )
        )
        max_errors = np.maximum.reduceat(errors, offsets)
        max_error_idx = np.flatnonzero(errors == max_errors.repeat(sizes))
        needs_split = max_errors > tolerance
        split_idx = interior[max_error_idx[max_error_idx.searchsorted(offsets)]][
            needs_split
        ]
        keep_mask[split_idx] = True
        left = np.append(left[needs_split], split_idx)
        right = np.append(split_idx, right[needs_split])
