"""Test rectangle coverage with densely packed edges against a sweep-line reference."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest

from tests.support import make_rectangles_df
from tilewise.operators import coverage


def sweep_line_areas(boxes: np.ndarray) -> list[float]:
    y_order = np.argsort(boxes[:, [1, 3]], axis=None)
    heights = np.diff(boxes[:, [1, 3]].ravel()[y_order])
    areas = np.zeros(2)
    for left, right in pairwise(np.unique(boxes[:, [0, 2]])):
        is_active = (boxes[:, 0] <= left) & (right <= boxes[:, 2])
        depths = np.cumsum(np.outer(is_active, [1, -1]).ravel()[y_order])[:-1]
        areas += (right - left) * np.array(
            [heights[depths > 0].sum(), heights[depths > 1].sum()]
        )
    return list(areas)


def test_fragment_count_is_bounded_for_near_duplicates_and_thin_strips(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    near_duplicates = [0.3, 0.3, 0.5, 0.5] + rng.random((200, 4)) * 1e-7
    offsets = 0.1 + rng.random((10_000, 1)) * 0.5
    strips = [1.3, 0, 1.5, 2e-5] + offsets * [0, 1, 0, 1]
    horizontal = [2, 0, 3, 1e-3] + offsets[:300] * [0, 1, 0, 1]
    vertical = [2, 0, 2.001, 1] + offsets[:300] * [1, 0, 1, 0]
    lattice = np.vstack([horizontal, vertical, [2.1, 0.2, 2.2, 0.3] + offsets[:20]])

    original_clip = coverage._clip_to_cells
    fragment_counts = []

    def clip_and_count(*args):
        clipped_df = original_clip(*args)
        fragment_counts.append(clipped_df.count())
        return clipped_df

    monkeypatch.setattr(coverage, "_clip_to_cells", clip_and_count)
    tiles_df = coverage.rectangle_coverage(
        make_rectangles_df(spark, np.vstack([near_duplicates, strips, lattice]))
    )
    for tile, boxes in zip(
        sorted(tiles_df.collect()), (near_duplicates, strips, lattice), strict=True
    ):
        assert list(tile[2:]) == pytest.approx(
            [len(boxes), *sweep_line_areas(boxes)], rel=1e-9
        )
    assert max(fragment_counts) < 150_000 and fragment_counts[-1] < 20_000
