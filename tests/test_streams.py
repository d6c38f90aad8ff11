"""Streamed counts over legs, run here on a table at rest."""

from __future__ import annotations

import re

from tripflow.plans.tables import TripTables
from tripflow.streaming import od_stream as st


def test_each_start_time_is_read_once_to_tell_whether_it_counts(spark, small_dir, capsys):
    t = TripTables(spark, small_dir)
    index = t.index(["internal", "external"])
    for counts in (st.stream_interval_counts(t.legs, index), st.stream_arrival_counts(t.legs, index)):
        counts.explain()
        filters = [line for line in capsys.readouterr().out.splitlines() if re.search(r"\bFilter\b.*RLIKE", line)]
        assert filters and all(line.count("RLIKE") == 1 for line in filters)
