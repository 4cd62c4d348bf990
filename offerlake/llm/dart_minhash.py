"""DartMinHash (Christiani, 2020): signatures for estimating weighted Jaccard similarity.

Each element has a (weight, rank) quadrant containing random points, or darts, at a density of one
per unit area. Dart positions are hashed from the element, so all sets share the same darts. A dart
hits a set if it lies below the set's weight for that element. Each dart maps to one signature
coordinate, which stores the lowest-ranked hit.

Only low-ranked darts can be selected, so only the regions containing them are visited. For ``k``
coordinates, a set of ``n`` elements costs about ``n + k log k`` steps instead of ``n * k``.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from offerlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    get_segment_ids,
    concat_ranges,
    segment_sums,
)

# Poisson CDF of the number of darts per unit area, scaled to the 64-bit hash range.
_POISSON_CDF = (
    np.cumsum([1 / math.e / math.factorial(k) for k in range(15)]) * 2**64
).astype(np.uint64)


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one row of ``num_hashes`` dart hashes for each set delimited by ``offsets``.

    A set's ``elements`` must be distinct 64-bit hashes with positive ``weights``. Empty sets get an
    all-zero signature.
    """
    set_ids = get_segment_ids(np.diff(offsets))
    total_weights = segment_sums(weights.astype(float), offsets)
    signatures = np.zeros(len(total_weights) * num_hashes, np.uint64)
    min_ranks = np.full(len(total_weights) * num_hashes, np.inf)
    expected_darts = num_hashes * (math.log(num_hashes) + 2)
    pending = np.arange(len(elements))
    while len(pending):
        pending_sets = set_ids[pending]
        rank_limits = expected_darts / total_weights[pending_sets]
        for element_idx, darts, ranks in _generate_darts(
            elements[pending], weights[pending], rank_limits
        ):
            slots = pending_sets[element_idx] * num_hashes + (
                (darts >> 32) * np.uint64(num_hashes) >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            is_min = min_ranks[slots] == ranks
            signatures[slots[is_min]] = darts[is_min]
        pending = pending[
            np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)[pending_sets]
        ]
        expected_darts *= 2
    return signatures.reshape(-1, num_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per region, the element index, hash and rank of darts within the weight and rank limits.

    Both axes are split at 1, 3, 7, 15 and so on, and each region into a grid of unit-area cells.
    """
    weight_eligible = np.arange(len(elements))
    for weight_level in count():
        min_weight = 2.0**weight_level - 1
        active = weight_eligible = weight_eligible[
            weights[weight_eligible] > min_weight
        ]
        if not len(weight_eligible):
            return
        for rank_level in count():
            min_rank = 2.0**rank_level - 1
            active = active[rank_limits[active] > min_rank]
            if not len(active):
                break
            cell_width = 2.0 ** (weight_level - rank_level)
            columns = np.minimum(
                (weights[active] - min_weight) / cell_width, 2.0**rank_level
            )
            rows = np.minimum(
                (rank_limits[active] - min_rank) * cell_width, 2.0**weight_level
            )
            seeds = mix64(
                elements[active] * GOLDEN_GAMMA
                + np.uint64(weight_level << 16 | rank_level)
            )
            grid_idx, darts, y = _darts_in_grids(seeds, columns, rows)
            yield active[grid_idx], darts, min_rank + y / cell_width


def _darts_in_grids(
    seeds: np.ndarray, columns: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each in-bounds dart's grid index, hash and y coordinate. Bounds may be fractional."""
    whole_columns = np.ceil(columns).astype(np.int64)
    cell_counts = whole_columns * np.ceil(rows).astype(np.int64)
    grid_idx = get_segment_ids(cell_counts)
    row, column = np.divmod(concat_ranges(0, cell_counts), whole_columns[grid_idx])
    cell_seeds = mix64(
        seeds[grid_idx] + (row << 32 | column).view(np.uint64) * GOLDEN_GAMMA
    )
    dart_counts = np.searchsorted(_POISSON_CDF, cell_seeds)
    cell_idx = get_segment_ids(dart_counts)
    positions = mix64(
        cell_seeds[cell_idx]
        + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
    )
    x = column[cell_idx] + (positions >> 32) / 2**32
    y = row[cell_idx] + (positions & 0xFFFFFFFF) / 2**32
    grid_idx = grid_idx[cell_idx]
    in_bounds = (x < columns[grid_idx]) & (y < rows[grid_idx])
    return grid_idx[in_bounds], mix64(positions[in_bounds]), y[in_bounds]
