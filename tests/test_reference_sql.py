"""OD tables, matrices and parsing against independent DuckDB SQL on the same files."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_same_multiset, duck_rows, spark_rows
from tripflow.plans import od, quality
from tripflow.plans import reference_sql as ref

CASES = [
    ("leg_object_ids", od.leg_object_ids, ref.LEG_OBJECT_IDS),
    ("endpoint_zone_matches", od.endpoint_zone_matches, ref.ENDPOINT_ZONE_MATCHES),
    ("od_int_int", od.od_int_int, ref.OD_INT_INT),
    ("od_int_ext", od.od_int_ext, ref.OD_INT_EXT),
    ("od_ext_int", od.od_ext_int, ref.OD_EXT_INT),
    ("od_all_flows", od.od_all_flows, ref.OD_ALL_FLOWS),
    ("matrix_15min_int_int", od.matrix_15min_int_int, ref.MATRIX_15MIN_INT_INT),
    ("matrix_15min_int_ext", od.matrix_15min_int_ext, ref.MATRIX_15MIN_INT_EXT),
    ("matrix_15min_ext_int", od.matrix_15min_ext_int, ref.MATRIX_15MIN_EXT_INT),
    ("matrix_all_flows", od.matrix_all_flows, ref.MATRIX_ALL_FLOWS),
    ("od_counts_daily", od.od_counts_daily, ref.OD_COUNTS_DAILY),
    ("start_time_parse", quality.start_time_parse, ref.START_TIME_PARSE),
    ("interval_labels", quality.interval_labels, ref.INTERVAL_LABELS),
    ("zone_id_coercion", quality.zone_id_coercion, ref.ZONE_ID_COERCION),
]


def _plain(rows):
    # DuckDB returns naive datetimes for TIMESTAMP; Spark returns the same for TIMESTAMP_NTZ.
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    got = _plain(spark_rows(df))
    want = _plain(duck_rows(folder, sql, df.columns))
    assert_same_multiset(got, want, name)
