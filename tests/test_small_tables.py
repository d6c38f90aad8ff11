"""Jobs over a handful of legs and zones whose results can be told by hand.

Zones are squares one degree wide: internal 1 and 2 side by side, internal 3 over the right
half of 1, external 9 to the right of 2, and travel analysis zone 50 over 1 and 2.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from tripflow.plans import od, stats
from tripflow.sources.legs import LEG_COLUMNS
from tripflow.sources.zones import ZONE_COLUMNS

LEFT, MIDDLE, RIGHT, OUT = 0.25, 0.75, 1.5, 2.5      # longitudes: in 1, in 1 and 3, in 2, in 9
FIRST, LATER = datetime(2024, 11, 2), datetime(2024, 11, 5, 15, 20)
EIGHT, QUARTER_PAST = "2024-11-01 08:00:00-07:00", "2024-11-01 08:15:00-07:00"

# made up for the test: id, flow, start time, start and end longitude, file, line, arrival
LEGS = [
    (11, "internal", "2024-11-01 15:07:00", LEFT, RIGHT, "f1.csv", 1, FIRST),
    (12, "internal", "2024-11-01 15:07:00", MIDDLE, LEFT, "f1.csv", 2, FIRST),
    (12, "internal", "2024-11-01 15:07:00", MIDDLE, LEFT, "f1.csv", 2, FIRST),       # the line was loaded twice
    (13, "internal", "unknown", LEFT, LEFT, "f1.csv", 3, FIRST),
    (11, "internal", "2024-11-01 15:20:00", LEFT, RIGHT, "f1_resend.csv", 1, LATER),
    (14, "starting", "2024-11-03T16:59:59Z", RIGHT, OUT, "f2.csv", 1, LATER),
    (15, "starting", "2024-11-03 16:30:00", LEFT, None, "f2.csv", 2, LATER),
    (16, "ending", "2024-11-01 15:00:00", OUT, LEFT, "f3.csv", 1, FIRST),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("small"))
    legs = [(i, flow, time, 100, 0.5, x0, None if x1 is None else 200, None if x1 is None else 0.5, x1, "car",
             " Work" if line % 2 else "work ", name, line, at) for i, flow, time, x0, x1, name, line, at in LEGS]
    box = lambda x0, x1: [[(float(x), float(y)) for x, y in ((x0, 0), (x1, 0), (x1, 1), (x0, 1), (x0, 0))]]
    zones = [(1, "internal", "1", box(0, 1)), (2, "internal", "2.0", box(1, 2)), (3, "internal", "3", box(0.5, 1)),
             (4, "external", "9", box(2, 3)), (5, "taz", "50", box(0, 2)), (6, "internal", "n/a", box(0, 1))]
    schema = lambda columns: ", ".join(f"{c} {t}" for c, t in columns.items())
    spark.createDataFrame(legs, schema(LEG_COLUMNS)).write.parquet(f"{path}/trip_legs.parquet")
    spark.createDataFrame([(*z, "EPSG:4326") for z in zones], schema(ZONE_COLUMNS)).write.parquet(f"{path}/zones.parquet")
    return path


I, S, E = "internal", "starting", "ending"
ONE, TWO = "2024-11-01", "2024-11-03"


def test_points_and_viewports(spark, folder):
    points = {(r.flow, r.OBJECTID, r.end): r.point and tuple(r.point) for r in od.leg_endpoints(spark, folder).collect()}
    assert len(points) == 16 and points[I, 1, "O"] == (LEFT, 0.5) and points[S, 2, "D"] is None
    seen = stats.viewport_legs(spark, folder, (0.0, 0.0, 2.0, 1.0)).collect()
    assert sorted((r.flow, r.OBJECTID) for r in seen) == [(I, i) for i in range(1, 6)]
    assert {r.zone_id for r in stats.viewport_zones(spark, folder, (1.5, 0.2, 1.8, 0.4)).collect()} == {2, 5}


def test_another_coordinate_system_is_refused(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/trip_legs.parquet").write.parquet(f"{tmp_path}/trip_legs.parquet")
    zones = spark.read.parquet(f"{folder}/zones.parquet")
    zones.replace("EPSG:4326", "EPSG:3857", "crs").write.parquet(f"{tmp_path}/zones.parquet")
    with pytest.raises(ValueError, match="EPSG:3857"):
        od.od_int_int(spark, str(tmp_path))
