"""Great-circle distance and the grid cells used to find nearby towers.

Expressions are written as SQL text over column names: one call to Spark builds each of them, however
many operations it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerlens.config import EARTH_RADIUS_MILES


def haversine_miles(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Haversine distance in miles between two points given in degrees."""
    apart = f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    # Held to 1 against rounding just above it for opposite points.
    return F.expr(f"{2 * radius!r}D * asin(sqrt(least(greatest({apart}, 0D), 1D)))")


def usable_coordinates(lat: Column, lon: Column) -> Column:
    """Both coordinates present and inside the valid degree ranges."""
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def usual_coordinates(lat: str, lon: str) -> tuple[Column, Column]:
    """The same point with latitude in -90..90 and longitude in -180..180.

    Ordinary coordinates stay as they are. A latitude that passes a pole comes down on the
    other side of the earth. Infinite coordinates become NaN.
    """
    turned = f"pmod({lat} + 90D, 360D)"
    over_pole = f"({lat} not between -90D and 90D and {turned} > 180D)"
    inside = f"case when {lat} between -90D and 90D then {lat} when {over_pole} then 270D - {turned} else {turned} - 90D end"
    round_earth = f"if({over_pole}, {lon} + 180D, {lon})"
    return F.expr(inside), F.expr(f"if({round_earth} between -180D and 180D, {round_earth}, pmod({round_earth} + 180D, 360D) - 180D)")


def _lat_cell(lat: str, cell_deg: float) -> str:
    return f"cast(floor({lat} / {cell_deg!r}D) as int)"


def _band_lon_cells(band: str, cell_deg: float) -> str:
    """Number of longitude cells in a latitude band: about 360 * cos(lat) / cell, at least 1.

    Cells stay roughly square in miles, so a search touches a few cells at any latitude,
    and each band's cells tile 360 degrees exactly.
    """
    edge = f"least(greatest(abs({band} * {cell_deg!r}D), abs(({band} + 1) * {cell_deg!r}D)), 90D)"
    return f"cast(greatest(floor({360.0 / cell_deg!r}D * cos(radians({edge}))), 1) as int)"


def grid_cell(lat: str, lon: str, cell_deg: float) -> Column:
    """The cell (lat_cell, lon_cell) of a point; each latitude band has its own longitude grid."""
    n = _band_lon_cells(_lat_cell(lat, cell_deg), cell_deg)
    lon_cell = f"pmod(cast(floor(({lon} + 180D) / (360D / {n})) as int), {n})"
    return F.expr(f"named_struct('lat_cell', {_lat_cell(lat, cell_deg)}, 'lon_cell', {lon_cell})")


def search_cells(lat: str, lon: str, radius_miles: float, cell_deg: float, earth_radius: float = EARTH_RADIUS_MILES) -> Column:
    """Array of the cells that points within the radius can fall in.

    The latitude span is the radius in degrees; the longitude span is
    asin(sin(d) / cos(lat)) taken at the box's most poleward latitude, wrapped at
    180 degrees. A box that reaches a pole covers its bands' whole circles, which near
    the pole hold a single cell or a few.
    """
    d = radius_miles / earth_radius  # angular radius, radians
    dlat = math.degrees(d) * (1 + 1e-9) + 1e-12
    low, high = f"({lat} - {dlat!r}D)", f"({lat} + {dlat!r}D)"
    ratio = f"({math.sin(d)!r}D / cos(radians(least(greatest(abs({low}), abs({high})), 90D))))"
    dlon = f"(degrees(asin(least({ratio}, 1D))) * {1 + 1e-9!r}D + 1e-12D)"
    n = _band_lon_cells("band", cell_deg)
    first, last = (f"cast(floor(({lon} {sign} {dlon} + 180D) / (360D / {n})) as int)" for sign in "-+")
    columns = f"if({high} >= 90D or {low} <= -90D or {ratio} >= 1D, sequence(0, {n} - 1), sequence({first}, least({last}, {first} + {n} - 1)))"
    cells = f"transform(array_distinct(transform({columns}, c -> pmod(c, {n}))), c -> named_struct('lat_cell', band, 'lon_cell', c))"
    bands = f"sequence({_lat_cell(f'greatest({low}, -90D)', cell_deg)}, {_lat_cell(f'least({high}, 90D)', cell_deg)})"
    return F.expr(f"flatten(transform({bands}, band -> {cells}))")
