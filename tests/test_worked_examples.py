"""Tests for catalog queries on small synthetic inputs, with expected results computed by hand or with NumPy."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    neighborhood_sums,
    dense_gi_star_scores,
    make_trip_fields,
    make_trip_line,
    write_tables,
)
from tilewise.operators import coverage
from tilewise.plans.catalog import catalog

# Two points in grid cells (-7399, 4075) and (-7381, 4065), a zone containing each, and a zone containing both.
A, B = "(-73.985,40.755)", "(-73.805,40.655)"
WEST = "-74,40.75,-73.875,40.875"
EAST = "-73.875,40.625,-73.75,40.75"
BOTH = "-74,40.5,-73.5,41"
SUNDAY_TIMESTAMP = "2012-01-15 17:30:00"


def trip(
    time: str | None = SUNDAY_TIMESTAMP,
    point: str | None = A,
    file: str = "f",
    **others: str | None,
) -> tuple:
    return (file, *make_trip_fields(time, point, **others))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, trips=(), zones=(), **others) -> list[tuple]:
        indexed_trips = [(index, *row) for index, row in enumerate(trips)]
        tables = write_tables(
            tmp_path, trips=indexed_trips, zones=[(zone,) for zone in zones], **others
        )
        return [tuple(row) for row in catalog()[name](spark, tables).collect()]

    return run_query


def assert_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def get_sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if not isinstance(value, float)]

    approx_expected = [
        tuple(
            pytest.approx(value, rel=1e-7) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected, key=get_sort_key)
    ]
    assert sorted(actual, key=get_sort_key) == approx_expected


def gi_star(
    neighborhood_sum: int,
    neighborhood_size: int,
    counts: list[int],
    num_cells: int = 81 * 41 * 31,
) -> float:
    mean = sum(counts) / num_cells
    stddev = math.sqrt(sum(count * count for count in counts) / num_cells - mean * mean)
    return (
        (neighborhood_sum - mean * neighborhood_size)
        / stddev
        / math.sqrt(
            (num_cells * neighborhood_size - neighborhood_size**2) / (num_cells - 1)
        )
    )


def make_trips_from_cube(cube: np.ndarray) -> list[tuple]:
    """Generate trips matching the counts in a dense (x, y, day) cube over the city grid and analysis period."""
    return [
        trip(
            f"{date(2011, 12, 1) + timedelta(int(z))} 12:00:00",
            f"({(x - 7449.5) / 100},{(y + 4050.5) / 100})",
        )
        for x, y, z in np.argwhere(cube)
        for _ in range(cube[x, y, z])
    ]


def test_kernel_density(run):
    offsets = [
        (i, j) for i in range(-2, 3) for j in range(-2, 3) if i * i + j * j < 6.25
    ]
    expected = [
        (-37000 + i, 20350 + j, 2 * (1 - (i * i + j * j) / 6.25) ** 2)
        for i, j in offsets
    ]
    expected_from_outside = [
        (-37250, 20300 + j, (1 - (4 + j * j) / 6.25) ** 2) for j in (-1, 0, 1)
    ]
    actual = run(
        "kernel_density",
        [trip(None, "(-74,40.7)")] * 2 + [trip(point="(-74.504,40.6)")],
    )
    assert_rows(actual, expected + expected_from_outside)


def test_cell_pyramid(run):
    actual = run(
        "cell_pyramid",
        [trip(point=f"({x},0.0005)") for x in (0.0005, 0.0035, -0.0025, 181)],
    )
    east_cells = [
        (0, 0, 0, 1),
        (0, 3, 0, 1),
        (1, 0, 0, 1),
        (1, 1, 0, 1),
        *((level, 0, 0, 2) for level in range(2, 8)),
    ]
    assert_rows(
        actual,
        [
            *east_cells,
            (0, -3, 0, 1),
            (1, -2, 0, 1),
            *((level, -1, 0, 1) for level in range(2, 8)),
        ],
    )


def test_adaptive_grid_splits_101_pickups_but_not_100(run):
    trips = [trip(point="(-74.49995,40.50005)")] * 100 + [
        trip(point="(-73.99995,40.50075)")
    ] * 101
    assert_rows(run("adaptive_grid", trips), [(1, 0, 0, 100), (13, 5000, 7, 101)])


def test_morans_i(run):
    cube = np.zeros((81, 41, 1), int)
    cube[0, 0], cube[0, 1], cube[40, 20] = 5, 3, 9
    counts = cube[:, :, 0]
    deviations = counts - counts.mean()
    neighbor_counts = neighborhood_sums(np.ones_like(counts)) - 1
    spatial_lag = neighborhood_sums(deviations) - deviations
    global_i = (
        counts.size
        / neighbor_counts.sum()
        * (deviations * spatial_lag).sum()
        / (deviations**2).sum()
    )
    empty_days = [
        (date(2011, 12, 1) + timedelta(day), 0, None) for day in range(1, 122)
    ]
    assert_rows(
        run("global_moran", make_trips_from_cube(cube)),
        [(date(2011, 12, 1), 17, global_i), *empty_days],
    )
    local_i = deviations * spatial_lag / neighbor_counts / counts.var()
    expected = [
        (
            x - 7450,
            y + 4050,
            n,
            local_i[x, y],
            "LH"[int(deviations[x, y] > 0)] + "LH"[int(spatial_lag[x, y] > 0)],
        )
        for (x, y), n in np.ndenumerate(counts)
    ]
    assert_rows(run("local_moran", make_trips_from_cube(cube)), expected)


def test_trends_with_tied_scores(run):
    cube = np.zeros((81, 41, 122), int)
    cube[10, 10], cube[30, 0, :40], cube[50, 30, 60:62] = np.arange(122) // 30, 2, 5
    scores, expected = dense_gi_star_scores(cube), []
    for x, y in np.argwhere((scores >= 1.96).any(axis=2)):
        series = scores[x, y]
        s = int(np.triu(np.sign(series - series[:, None])).sum())
        tie_correction = sum(
            t * (t - 1) * (2 * t + 5) for t in Counter(series).values()
        )
        z = float((s - np.sign(s)) / math.sqrt((122 * 121 * 249 - tie_correction) / 18))
        trend = "rising" if z >= 1.96 else "falling" if z <= -1.96 else "steady"
        expected.append((x - 7450, y + 4050, (series >= 1.96).sum(), s, z, trend))
    assert {row[-1] for row in expected} == {"rising", "falling", "steady"}
    assert_rows(run("hot_spot_trends", make_trips_from_cube(cube)), expected)


def test_diagonally_adjacent_hot_cells_form_one_region(run):
    cube = np.zeros((81, 41, 122), int)
    cube[10, 10, 10], cube[13, 13, 13], cube[17, 13, 13] = 4, 2, 1
    peak_scores = [gi_star(count, 27, [4, 2, 1], cube.size) for count in (4, 1)]
    expected = [
        (-7441, 4059, 10, 15, 54, 6, peak_scores[0]),
        (-7434, 4062, 13, 15, 27, 1, peak_scores[1]),
    ]
    assert_rows(run("hot_regions", make_trips_from_cube(cube)), expected)


def test_month_overlap(run):
    trips = [
        trip(),
        trip(point=B),
        *(
            trip(f"{day} 00:00:00")
            for day in ("2011-12-15", "2011-12-16", "2013-02-15")
        ),
    ]
    pairs_with_one_empty_month = [
        (a, b, 0, 0.0, 0.0)
        for a in ("2011-12", "2012-01")
        for b in ("2012-02", "2012-03")
    ]
    expected = [
        ("2011-12", "2012-01", 1, 1 / 3, 1 / 2),
        *pairs_with_one_empty_month,
        ("2012-02", "2012-03", 0, None, None),
    ]
    assert_rows(run("hot_cells_month_overlap", trips), expected)


def test_fine_grid(run):
    times = [
        "2011-12-01 00:59:59",
        "2011-12-01 01:00:00",
        "2011-12-01 01:30:00",
        "2011-11-30 23:59:59",
    ]
    actual = run(
        "hot_cells_fine_grid", [trip(time, "(-73.9855,40.7555)") for time in times]
    )
    boundary_score, interior_score = (
        gi_star(3, cells, [1, 2], 801 * 401 * 2928) for cells in (18, 27)
    )
    assert_rows(
        actual,
        [
            (1, -73986, 40755, 0, 1, boundary_score),
            (2, -73986, 40755, 1, 2, interior_score),
        ],
    )


def test_hot_cells_by_passengers(run):
    passenger_counts = ["2", " 3.0 ", "99", "100", "0", "1.5", "two", None]
    trips = [
        trip(
            None, None, dropoff_time=SUNDAY_TIMESTAMP, dropoff_point=B, passengers=count
        )
        for count in passenger_counts
    ]
    assert_rows(
        run("hot_cells_dropoff_passengers", trips),
        [(1, -7381, 4065, 15, 104, gi_star(104, 27, [104]))],
    )


def test_equal_densities_share_a_rank(run):
    zero_area_zone = "-73.985,40,-73.985,41"
    actual = run(
        "zone_density_ranking",
        [trip(None), trip(point=B)],
        [WEST, WEST, EAST, BOTH, zero_area_zone],
    )
    assert_rows(
        actual,
        [
            (WEST, 2, 1, 64.0, 1),
            (EAST, 1, 1, 64.0, 1),
            (BOTH, 1, 2, 8.0, 3),
            (zero_area_zone, 1, 1, None, None),
        ],
    )


def test_top_zones_by_day_breaks_ties_by_zone_text(run):
    zone_variants = [WEST + "0" * zeros for zeros in range(11)]
    actual = run(
        "top_zones_by_day",
        [trip(), trip(point=B), trip("2032-01-01 00:00:00", B)],
        [*zone_variants, BOTH, BOTH],
    )
    tied_rows = [
        (date(2012, 1, 15), rank, zone, 1)
        for rank, zone in enumerate(zone_variants[:9], 2)
    ]
    assert_rows(
        actual,
        [(date(2012, 1, 15), 1, BOTH, 2), *tied_rows, (date(2032, 1, 1), 1, BOTH, 1)],
    )


def test_week_profile(run):
    times = [
        SUNDAY_TIMESTAMP,
        "2012-01-22 17:59:59",
        "2012-01-16 00:00:00",
        "2012-03-11 02:30:00",
        None,
    ]
    actual = run("zone_week_profile", map(trip, times), [WEST, WEST, EAST])
    assert_rows(
        actual, [(WEST, 7, 17, 2, 0.5), (WEST, 1, 0, 1, 0.25), (WEST, 7, 2, 1, 0.25)]
    )


def test_zone_flows_average_only_positive_durations(run):
    dropoff_times = [
        "2012-01-15 17:31:00",
        "2012-01-15 17:33:00",
        SUNDAY_TIMESTAMP,
        "2012-01-15 17:00:00",
        None,
    ]
    trips = [
        *(trip(dropoff_point=B, dropoff_time=time) for time in dropoff_times),
        trip(dropoff_point=A),
    ]
    assert_rows(
        run("zone_flows", trips, [WEST, EAST, EAST]),
        [(WEST, EAST, 5, 120.0), (WEST, WEST, 1, None)],
    )


def test_unzoned_pickups(run):
    trips = [trip(), trip(point="(-73.984,40.755)"), trip(point=B), trip(point="(0,0)")]
    assert_rows(
        run("unzoned_pickups", trips, ["-74,40,-73.985,41"] * 2 + [EAST]),
        [(-7399, 4075, 2, 1)],
    )


def test_daily_anomalies(run):
    cube = np.zeros((81, 41, 122), int)
    cube[51, 25, :29] = [1, 3] * 14 + [7]
    actual = sorted(run("zone_daily_anomalies", make_trips_from_cube(cube), [WEST]))
    assert len(actual) == 94
    assert_rows(actual[:1], [(WEST, date(2011, 12, 29), 7, 2.0, 5.0)])
    last_scored_row = (WEST, date(2012, 1, 26), 0, 0.25, -1 / math.sqrt(27))
    assert_rows(
        actual[28:30], [last_scored_row, (WEST, date(2012, 1, 27), 0, 0.0, None)]
    )


def test_zones_that_share_only_a_corner_are_neighbors(run):
    trips = [trip(), trip(), trip(point="(-73.875,40.75)")]
    zones = [WEST, EAST, "0,0,1,1"]
    adjacent_score = gi_star(4, 2, [3, 1], 3)
    isolated_score = gi_star(0, 1, [3, 1], 3)
    assert_rows(
        run("zone_getis_ord", trips, zones),
        [
            (WEST, 3, 2, adjacent_score),
            (EAST, 1, 2, adjacent_score),
            ("0,0,1,1", 0, 1, isolated_score),
        ],
    )
    overlaps = [(EAST, WEST, 0.0, 1), (BOTH, WEST, 1 / 64, 3), (EAST, BOTH, 1 / 64, 1)]
    assert_rows(run("zone_overlaps", trips, [*zones, BOTH]), overlaps)


def test_hot_cell_without_zones_still_occupies_its_rank(run):
    trips = [*[trip(point=B)] * 5, trip(), *[trip(point="(-73.984,40.755)")] * 3]
    zone = "-74,40,-73.985,41"
    assert_rows(
        run("hot_cell_zones", trips, [zone, zone]),
        [(2, -7399, 4075, 15, zone, 1, 0.25)],
    )


def test_file_quality(run):
    trips = [
        trip(),
        trip(),
        trip(tip=None),
        trip(tip=""),
        trip("2013-01-01 00:00:00"),
        trip(None, None),
    ]
    trips += [trip(None, None), trip("soon", "(0,0)"), trip(point="(0,0)", file="g")]
    assert_rows(
        run("trip_file_quality", trips),
        [("f", 8, 2, 1, 0, 5, 2, 2), ("g", 1, 0, 0, 1, 0, 0, 0)],
    )


def test_streamed_line_is_late_only_after_24_hours(run):
    ts = datetime.fromisoformat(SUNDAY_TIMESTAMP)
    line = make_trip_line(SUNDAY_TIMESTAMP, A)
    lines = [
        *(
            (1 + offset, "f", ts + timedelta(days=1, seconds=offset), line)
            for offset in (0, 1)
        ),
        (3, "f", ts, ";"),
    ]
    actual = run("stream_load_trips", trip_lines=lines * 2)
    assert_rows(
        actual, [(1, ts, -73.985, 40.755, False), (2, ts, -73.985, 40.755, True)]
    )


def test_streamed_counts_by_hour_and_by_cell(run):
    trips = [
        trip("2012-01-15 17:00:00"),
        trip("2012-01-15 18:00:00"),
        trip("2012-01-15 17:59:59"),
        trip(None),
    ]
    trips += [trip("2001-01-01 00:30:00", B)] * 2
    expected_hourly = [
        (WEST, datetime(2012, 1, 15, 17), 2),
        (WEST, datetime(2012, 1, 15, 18), 1),
    ]
    expected_hourly += [(EAST, datetime(2001, 1, 1), 2)]
    assert_rows(
        run("stream_zone_hourly_counts", trips, [WEST, WEST, EAST]), expected_hourly
    )
    expected_cells = [
        (1, -7399, 4075, 15, 3, gi_star(3, 27, [3, 2])),
        (2, -7381, 4065, 1, 2, gi_star(2, 18, [3, 2])),
    ]
    assert_rows(run("stream_hot_cells", trips), expected_cells)


def test_alert_window_includes_start_and_excludes_end(run):
    times = [
        "2012-01-31 23:15:00",
        "2012-02-01 00:14:59",
        "2012-01-31 23:30:00",
        "2012-02-01 00:30:00",
    ]
    actual = run(
        "stream_stand_alerts",
        map(trip, times),
        stands=[(7, "-73.985,40.756"), (8, "-73.985,40.758")],
    )
    assert_rows(actual, [(7, datetime(2012, 1, 31, 23, 15), 3)])


def test_session_spans_600_second_gap_across_month_boundary(run):
    times = [
        "2012-01-31 23:45:00",
        "2012-02-01 00:05:00",
        "2012-02-01 00:15:01",
        "2012-01-31 23:55:00",
    ]
    expected_session = (
        -7399,
        4075,
        datetime(2012, 1, 31, 23, 45),
        datetime(2012, 2, 1, 0, 5),
        3,
    )
    assert_rows(run("stream_busy_spells", map(trip, times)), [expected_session])


def test_dropoff_pickup_pairs_include_waits_of_0_and_300_seconds(run):
    dropoff_ts = datetime(2012, 1, 31, 23, 58)
    lines = [
        make_trip_line(str(dropoff_ts + timedelta(seconds=wait)), A)
        for wait in (300, -1, 301, 0)
    ]
    lines.insert(
        2,
        make_trip_line(
            str(dropoff_ts), A, dropoff_time=str(dropoff_ts), dropoff_point=A
        ),
    )
    actual = run(
        "stream_dropoff_pickup_pairs",
        trip_lines=[(n, "f", dropoff_ts, line) for n, line in enumerate(lines)],
    )
    assert_rows(actual, [(2, 0, 300), (2, 4, 0)])


def test_route_touching_zone_corner_counts_as_through_traffic(run):
    routes = [(A, A), (A, B), (B, A), (A, "(0,0)")]
    routes += [("(-74,40.625)", "(-73.75,40.875)"), ("(-74,40.624)", "(-73.75,40.874)")]
    trips = [trip(point=start, dropoff_point=end) for start, end in routes]
    expected = [(WEST, 1, 1, 1, 1), (EAST, 0, 1, 1, 2), ("0,0,1,1", 0, 0, 0, 0)]
    assert_rows(
        run("zone_through_traffic", trips, [WEST, WEST, EAST, "0,0,1,1"]), expected
    )


def test_enriched_trips(run):
    stands = [(9, "-73.985,40.756"), (4, "-73.985,40.756"), (1, "-73.985,40.758")]
    trips = [trip(dropoff_point=B), trip("soon", B), trip(point=None, dropoff_point=A)]
    actual = run("enrich_trips", trips, [BOTH, WEST + "0", WEST], stands=stands)
    ts = datetime.fromisoformat(SUNDAY_TIMESTAMP)
    fully_enriched_row = (0, ts, WEST, BOTH, 4, gi_star(1, 27, [1], 81 * 41 * 122))
    assert_rows(
        actual,
        [
            fully_enriched_row,
            (1, None, BOTH, None, None, None),
            (2, ts, None, WEST, None, None),
        ],
    )


@pytest.mark.parametrize("max_pieces", [128, 3])
def test_coverage_matches_raster_reference(run, monkeypatch, max_pieces):
    monkeypatch.setattr(coverage, "MAX_PIECES", max_pieces)
    corners = np.random.default_rng(6).integers(0, 100, (40, 2))
    boxes = [(x, y, x + index % 25, y + 9) for index, (x, y) in enumerate(corners)] + [
        (64, 64, 128, 128)
    ] * 2
    masks = np.zeros((len(boxes), 128, 128), bool)
    for mask, (x1, y1, x2, y2) in zip(masks, boxes):
        mask[x1:x2, y1:y2] = True
    tiles = {
        (x - 1, y - 1): masks[:, 64 * x :, 64 * y :][:, :64, :64]
        for x in (0, 1)
        for y in (0, 1)
    }
    expected = [
        (
            *tile,
            tile_masks.any(axis=(1, 2)).sum(),
            np.mean(tile_masks.sum(axis=0) > 0),
            np.mean(tile_masks.sum(axis=0) > 1),
        )
        for tile, tile_masks in tiles.items()
    ]
    rectangles = [
        (index, ",".join(str(bound / 64 - 1) for bound in box))
        for index, box in enumerate(boxes)
    ]
    assert_rows(run("rectangle_coverage", rectangles=rectangles), expected)


def test_outlier_scores(run):
    actual = run(
        "point_outlier_scores", points=list(enumerate(["0,0", "1,0", "1.0,-0", "3,0"]))
    )
    outer_metrics = (3.0, 2, (2.5 / 3 + 1) / 2)
    middle_metrics = (2.0, 2, 3 / 2.5)
    assert_rows(
        actual,
        [
            (0, *outer_metrics),
            (1, *middle_metrics),
            (2, *middle_metrics),
            (3, *outer_metrics),
        ],
    )
    assert run("point_outlier_scores", points=[(0, "5,5")]) == [(0, None, 0, None)]
