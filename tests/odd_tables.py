"""Add edge-case rows to the smallest tables. All added rows are synthetic, and many are intentionally malformed."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_trip_fields, make_trip_line

FIRST_ID = 2**40

POINTS = [
    *(
        None,
        "",
        " \t ",
        ",",
        "5",
        "1d,2",
        "1,2f",
        "0x1p3,1",
        "inf,1",
        "1e999,1",
        "1_0,2",
        "١,٢",
        "(1,2)",
    ),
    *(
        "﻿-93.5,33.1",
        '"-93.5,33.1',
        "#-93.5,33.1",
        "-93.5,33.1\x7f",
        "-93.5 ,33.1",
        "%2D93.5,33.1",
    ),
    *(
        "\t-93.5\n,\r33.1\x00",
        '-93.5,33.1,"a\\b;c%+',
        "-935e-1,+33.1",
        "-93.63173,33.219456",
        "-88.331492,33.324142",
    ),
    *(
        "0,0",
        "-0.0,0.",
        ".0,-0",
        "0,0",
        "0,0",
        "0,0.01",
        "1e-200,0",
        "1e18,-1e18",
        "-9.3e7,33",
        "1e140,1e140",
    ),
    *(
        "180,10",
        "-180,10",
        "179.99,10",
        "-179.99,10.01",
        "0,90",
        "120,89.99",
        "-60,89.97",
        "181,10",
        "0,-90",
    ),
]

RECTANGLES = [
    *(
        None,
        "",
        "  ",
        "1,2,3",
        "1,2,3,",
        "1,2,3,4d",
        "NaN,1,2,3",
        "0,0,0,0",
        "-0.0,0,0,-0.0",
        "0,0,0,1",
    ),
    *(
        "-1e140,-1e140,1e140,1e140",
        "1e9,33.2,-1e9,33.0",
        "-93.6,-1e12,-93.4,1e12",
        "-93.5,33.1,-93.5,33.1",
    ),
    *(
        "10,10,11,11",
        "11,11,10,10",
        "10.1,10,11.1,11",
        "10.2,10,11.2,11",
        "11,11,12,12",
        "\t10 ,10,\n11,11,x",
    ),
]

ZONES = [
    *(
        None,
        None,
        "",
        "-73.99,40.75",
        "-73.98,40.76,-73.99,40.75",
        "-73.98,40.76,-73.99,40.75",
        "-1,-1,1,1",
    ),
    *(
        '-73.99,40.75,-73.98,40.76,"a" \\b\\',
        "\t-73.99,40.75,\n-73.98,40.76\r",
        "-73.985,40.755,-73.985,40.755",
    ),
    *(
        "-73.99,40.75,-73.98,40.76,～",
        "-73.99,40.75,-73.98,40.76,\U0001f695",
        "-73.99,40.75,-73.98,40.76,100%+;",
    ),
    *("-73990000,40.754,-73.98,40.756", "50,50,51,51"),
]

TRIP_POINTS = [
    *(
        "(-73.985,40.755)",
        "-73.985,40.755",
        "((-73.9)85,\t40.755\n)",
        "(-73.985,40.755,;%)",
        "(-73.9855,40.7555)",
    ),
    *(
        "(-74.5,40.5)",
        "(-73.695,40.905)",
        "(-74.502,40.499)",
        "(-73.98,40.76)",
        "(0,0)",
        "(-0.0,0)",
    ),
    *(
        "(-73985000,40.755)",
        "(1e30,-1e30)",
        "(-73.985,40.755d)",
        '"(-73.985,40.755)',
        None,
        "()",
    ),
]

# The first four timestamps span New York's spring daylight saving time (DST) gap.
TRIP_TIMES = [
    *(
        "2012-03-11 01:55:00",
        "2012-03-11 02:05:00",
        "2012-03-11 02:30:00",
        "2012-03-11 03:05:00",
    ),
    *(
        "2012-01-31 23:55:00",
        "2012-02-01 00:05:00",
        "2012-02-01 00:00:00",
        "\t2012-02-29 12:30:00\n",
    ),
    *(
        "2011-11-30 23:59:59",
        "0001-01-01 01:00:00",
        "1969-12-31 23:59:59",
        "9999-12-30 23:00:00",
    ),
    *(
        "2011-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "2012-01-01 24:00:00",
        "2012-01-01 23:59:60",
    ),
    *("2012-01-01T10:00:00", "2012-1-01 10:00:00", None),
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    trips = [
        {
            "time": pickup_time,
            "point": point,
            "dropoff_time": dropoff_time,
            "dropoff_point": point,
            "passengers": passengers,
        }
        for pickup_time, dropoff_time in zip(
            TRIP_TIMES, TRIP_TIMES[2:] + TRIP_TIMES[:2]
        )
        for point, passengers in zip(
            TRIP_POINTS, cycle(["2.0", "1e1", "1.5", "100", "0", " 3 ", "2,3"])
        )
    ]
    file_names = cycle(["", "_odd/../naïve *[1]%41=.csv", "trips_2012-03.csv"])
    lines = [make_trip_line(**trip) for trip in trips] + [
        None,
        "",
        " ",
        ";;;;",
        ";;;;;",
        'a;"b',
        "x;" * 30_000,
    ]
    numbered_lines = [
        (FIRST_ID + i, "odd.csv", datetime(2012, 3, 12, 2, 30), line)
        for i, line in enumerate(lines)
    ]
    changes = [
        (
            FIRST_ID + i,
            point_id,
            datetime(2012, 3, 11, 2, 30) - timedelta(days=17 * (i % 5)),
            i % 7 == 0,
            point,
        )
        for i, (point, point_id) in enumerate(
            zip(POINTS, cycle([1, 1, FIRST_ID + 20, -5, 1]))
        )
    ]
    calls = [
        *(("rangequery", [text]) for text in RECTANGLES),
        *(
            ("DistanceQuery", [text, max_distance])
            for text, max_distance in zip(
                POINTS, cycle(["0", "1e30", "0.01", "-1", " 1 "])
            )
        ),
        *(
            (None, None),
            ("rangequery", None),
            ("rangequery", []),
            ("distancequery", ["0,0", None]),
        ),
        *(
            ("distancequery", ["0,0", "1,2"]),
            ("dİstancequery", ["0,0", "1"]),
            ("rangequery\n", ["0,0,1,1"]),
        ),
    ]
    return {
        "points": list(enumerate(POINTS, FIRST_ID)),
        "sites": list(enumerate(reversed(POINTS), FIRST_ID)),
        "rectangles": list(enumerate(RECTANGLES, FIRST_ID)),
        "zones": [(text,) for text in ZONES],
        "stands": list(
            enumerate(["-73.985,40.755", "-73.9850,40.7550", "0,0", "1e30,0", None], -5)
        ),
        "trips": [
            (FIRST_ID + i, next(file_names), *make_trip_fields(**trip, vendor='"a;\n'))
            for i, trip in enumerate(trips)
        ],
        "trip_lines": numbered_lines + numbered_lines[::3],
        "point_changes": changes + changes[::4],
        "events": list(
            enumerate(
                [None, "", '{"k": 1} x', '{"k": [1, "2", {"a.b": null}]}'], FIRST_ID
            )
        ),
        "query_calls": [(FIRST_ID + i, *call) for i, call in enumerate(calls)],
    }


def write_with_edge_case_rows(source_dir: str, folder: Path) -> str:
    for name, rows in make_edge_case_rows().items():
        edge_case_table = make_arrow_table(name, rows)
        base_table = pq.read_table(
            f"{source_dir}/{name}.parquet", columns=edge_case_table.schema.names
        ).cast(edge_case_table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, base_table]), folder / f"{name}.parquet"
        )
    return str(folder)
