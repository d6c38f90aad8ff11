"""Plain leg CSV files with columns in any order."""

from __future__ import annotations

import pytest

from tripflow.operators.numbering import number_rows
from tripflow.sources.legs import read_leg_csv

HEADER = "leg_id,start_time,start_node_lat,start_node_lng,end_node_lat,end_node_lng"


def test_columns_follow_each_header_and_lines_keep_their_order(spark, tmp_path):
    (tmp_path / "b day.csv").write_text(f"{HEADER}\n" + "".join(f"{i}, 2024-10-28 07:15:00 ,1.5,2.5,3.5,4.5\n" for i in range(300)))
    (tmp_path / "a.csv").write_text("note,end_node_lng,end_node_lat,start_node_lng,start_node_lat,start_time,leg_id\n"
                                    "\"said \"\"hi\"\", left\",4.5,NaN,,1.5,\"\",900\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # many blocks in one file
    try:
        rows = number_rows(read_leg_csv(spark, str(tmp_path), "internal")).orderBy("OBJECTID").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r.leg_id for r in rows] == [900, *range(300)]
    assert [r.OBJECTID for r in rows] == list(range(1, 302))
    first, second = rows[:2]
    assert (first.start_time, first.start_node_lat, first.start_node_lng, first.end_node_lat, first.end_node_lng) == \
        (None, 1.5, None, None, 4.5)
    assert (second.start_time, second.start_node_lng, second.end_node_lat) == (" 2024-10-28 07:15:00 ", 2.5, 3.5)


def test_a_file_without_a_needed_column_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,,1,2,3,4\n")
    (tmp_path / "b.csv").write_text("leg_id,start_time,start_node_lat,start_node_lng,end_node_lat\n1,,1,2,3\n")
    with pytest.raises(ValueError, match="end_node_lng"):
        read_leg_csv(spark, str(tmp_path), "internal")
