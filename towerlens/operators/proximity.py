"""Nearby high-rent towers: a grid instead of comparing every site with every tower.

Towers are bucketed into grid cells one search radius wide, and each site lists the cells its search
box touches (wider in longitude away from the equator, wrapped at 180 degrees). Both sides are shuffled
once, together, by cell. There each cell's towers and searching sites are counted; cells that lack one of
the two go. Candidate pairs per true pair stay bounded because a cell is as wide as the radius.

Dense metro cells are the skew risk: a cell may hold a large share of all towers and of all sites. It is
dealt into blocks of about ``block_rows`` towers by as many sites: each tower goes to one row of blocks
and each site to one column, so every pair meets in one block, and no task compares more than a few
blocks. Within a block the haversine filter keeps the pairs within the radius. All of it is one lazy
plan that reads each table once, the same for every input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.config import EARTH_RADIUS_MILES, NEARBY_OWNER_COLUMNS, SEARCH_RADIUS_MILES
from towerlens.functions.geo import grid_cell, haversine_miles, search_cells, usual_coordinates
from towerlens.functions.text import owner_group
from towerlens.operators.dedup import first_per_key
from towerlens.sources.tables import ORDER_COL

# Towers and sites that meet in one block of a grid cell.
BLOCK_ROWS = 2_000


def search_requests(sites: DataFrame, radius_miles: float = SEARCH_RADIUS_MILES, keys: Sequence[str] = ("site_no",)) -> DataFrame:
    """One search request per distinct site: the coordinates of its first row in storage order."""
    cols = [*keys, "site_name", "latitude", "longitude"]
    if ORDER_COL in sites.columns:
        slim = sites.select(*cols, ORDER_COL)
        first = first_per_key(slim, list(keys), [F.col(ORDER_COL)]).drop(ORDER_COL)
    else:
        first = sites.select(*cols).dropDuplicates(list(keys))
    return first.withColumn("radius", F.lit(float(radius_miles)))


def radius_join(
    requests: DataFrame,
    towers: DataFrame,
    radius_miles: float = SEARCH_RADIUS_MILES,
    earth_radius: float = EARTH_RADIUS_MILES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """All (site, tower) pairs within ``radius_miles``, with their haversine distance.

    ``requests`` needs site_no, latitude, longitude; ``towers`` needs tower_id,
    site_owner, site_name, latitude, longitude. Sites or towers with a null coordinate
    pair with nothing; angles beyond 180 or 90 degrees go round the earth. Output: site_no,
    tower_id, site_owner, site_name, distance_miles.
    """
    cell_deg = math.degrees(radius_miles / earth_radius)
    t = with_place(towers).select(grid_cell("lat", "lon", cell_deg).alias("cell"), F.struct("tower_id", "site_owner", "site_name", "lat", "lon").alias("tower"))
    touched = F.explode(search_cells("lat", "lon", radius_miles, cell_deg, earth_radius)).alias("cell")
    s = with_place(requests).select(touched, F.struct("site_no", "lat", "lon").alias("site"))

    def dealt(column: str, n: str) -> Column:
        """One of ``n`` blocks for rows that have ``column``, all of them for the others."""
        return F.expr(f"explode(if({column} is not null, array(pmod(xxhash64({column}), {n})), sequence(0L, {n} - 1)))")

    in_cell = "ceil(count({}) over (partition by cell) / {})"
    met = t.unionByName(s, allowMissingColumns=True).selectExpr("*", f"{in_cell.format('tower', block_rows)} as rows", f"{in_cell.format('site', block_rows)} as columns")
    met = met.where("rows > 0 and columns > 0").withColumn("row", dealt("tower", "rows")).withColumn("column", dealt("site", "columns"))
    block = met.repartition("cell", "row", "column").groupBy("cell", "row", "column").agg(F.collect_list("site").alias("sites"), F.collect_list("tower").alias("towers"))
    pairs = block.select(F.explode("sites").alias("site"), "towers").select("site", F.explode("towers").alias("tower"))
    dist = haversine_miles("site.lat", "site.lon", "tower.lat", "tower.lon", earth_radius)
    return pairs.withColumn("distance_miles", dist).where(F.col("distance_miles") <= F.lit(float(radius_miles))).select(
        "site.site_no", "tower.tower_id", "tower.site_owner", "tower.site_name", "distance_miles"
    )


def with_place(located: DataFrame) -> DataFrame:
    """Rows that have both coordinates, with ``lat`` and ``lon`` inside the usual degree ranges."""
    lat, lon = usual_coordinates("latitude", "longitude")
    return located.where("latitude is not null and longitude is not null").withColumns({"lat": lat, "lon": lon}).where("not isnan(lat) and not isnan(lon)")


def with_owner_group(pairs: DataFrame) -> DataFrame:
    """Add owner_group and drop pairs whose tower has no owner."""
    return pairs.where(F.col("site_owner").isNotNull()).withColumn("owner_group", owner_group(F.col("site_owner")))


def nearest_per_owner(pairs: DataFrame, tie_decimals: int = 9) -> DataFrame:
    """Per (site, owner group): the nearest tower; near-equal distances go to the smallest tower_id."""
    grouped = with_owner_group(pairs).select("site_no", "owner_group", "tower_id", "site_name", "distance_miles")
    order = [F.round(F.col("distance_miles"), tie_decimals), F.col("tower_id")]
    return first_per_key(grouped, ["site_no", "owner_group"], order)


def pivot_nearby(nearest: DataFrame, owners=NEARBY_OWNER_COLUMNS) -> DataFrame:
    """One row per site naming its nearest tower of each reported owner group; null where none.

    A conditional aggregate with fixed owner values: one pass, no discovery job.
    """
    aggs = [F.max(F.when(F.col("owner_group") == F.lit(g), F.col("site_name"))).alias(c) for g, c in owners]
    return nearest.groupBy("site_no").agg(*aggs)


def hrr_counts_within_radius(pairs: DataFrame) -> DataFrame:
    """Per (site, owner group): number of towers within the radius and the nearest distance."""
    return (
        with_owner_group(pairs)
        .groupBy("site_no", "owner_group")
        .agg(F.count_distinct("tower_id").alias("towers"), F.min("distance_miles").alias("nearest_miles"))
    )
