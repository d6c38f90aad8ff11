"""tripflow: origin-destination travel-demand analytics on Spark DataFrames.

Trip legs and zone polygons go in; OD tables, 15-minute OD matrices, audits
and Voronoi-derived zones come out. Every job is a composition of DataFrame
operations so Catalyst plans it and the executors do the work.
"""

WGS84 = "EPSG:4326"
LOCAL_TZ = "America/Los_Angeles"  # US/Pacific
