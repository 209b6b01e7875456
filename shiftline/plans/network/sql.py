"""DuckDB reference SQL for the network analyses, run on the input datasets."""

from shiftline.plans.fleet.sql import great_circle_miles
from shiftline.plans.shifts.sql import QUALIFIES, week

FLOW_MATRIX = f"""
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY trip_week, pickup_area) AS share
FROM (
    SELECT {week("trip_start")} AS trip_week, pickup_community_area AS pickup_area,
        dropoff_community_area AS dropoff_area, count(*) AS n_trips, sum(trip_total) AS total,
        median(trip_seconds::DOUBLE) FILTER (trip_seconds > 0) AS median_seconds
    FROM trips WHERE {QUALIFIES} AND pickup_area IS NOT NULL AND dropoff_area IS NOT NULL
    GROUP BY ALL)"""

HOTSPOTS = f"""
WITH RECURSIVE points AS (
    SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS id
    FROM (
        SELECT pickup_centroid_latitude AS latitude, pickup_centroid_longitude AS longitude,
            count(*) AS pickups
        FROM trips WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        GROUP BY ALL)),
near AS (
    SELECT a.id, b.id AS other, b.pickups FROM points a JOIN points b
        ON {great_circle_miles("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.5),
measured AS (SELECT id, sum(pickups)::BIGINT AS nearby_pickups FROM near GROUP BY id),
dense AS (SELECT id FROM measured WHERE nearby_pickups * 200 >= (SELECT sum(pickups) FROM points)),
reached AS (
    SELECT id, id AS other FROM dense
    UNION
    SELECT r.id, n.other
    FROM reached r JOIN near n ON n.id = r.other JOIN dense d ON d.id = n.other),
numbered AS (
    SELECT id, dense_rank() OVER (ORDER BY min(other))::INT AS hotspot_no FROM reached GROUP BY id)
SELECT latitude, longitude, pickups, nearby_pickups, hotspot_no
FROM points JOIN measured USING (id) LEFT JOIN numbered USING (id)"""

# Area-to-area edges used to compute the fastest routes.
AREA_LINKS = """
SELECT pickup_community_area, dropoff_community_area,
    list(trip_seconds ORDER BY trip_seconds)[(count(*) + 1) // 2] AS direct_seconds
FROM trips WHERE pickup_community_area != dropoff_community_area AND trip_seconds > 0
GROUP BY ALL"""

# Tract-to-tract edges used for PageRank and service zone clustering.
TRACT_MOVES = """
SELECT pickup_census_tract, dropoff_census_tract, count(*) AS n_trips
FROM trips WHERE pickup_census_tract IS NOT NULL AND dropoff_census_tract IS NOT NULL
GROUP BY ALL"""
