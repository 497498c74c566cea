"""Places where drivers speed: dense cells of a grid over the map, joined into areas.

Only cells are ever linked, never events.  The map is cut into tiles of a
bounded number of cells, and each tile is joined up on its own.  What is left
is a small graph of tile parts that touch across a border; its components are
found by a few joins, however long an area winds through the map.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesure.functions import rules as R
from telesure.operators.dedup import distinct_events
from telesure.session import new_work_path

CELL_MICRO = 1_000
MIN_EVENTS = 10
TILE_CELLS = 256

#: A cell's two numbers in one, in the order of latitude, then longitude.
_SHIFT, _HALF = 32, 1 << 31


def _cell_id(lat: Column, lon: Column) -> Column:
    return F.shiftleft(lat, _SHIFT) + lon + _HALF


def _join_up(tile: pd.DataFrame) -> pd.DataFrame:
    """The smallest cell of the part of the tile that each cell belongs to."""
    cells, part = np.sort(tile["cell"].to_numpy()), {}
    present = set(cells.tolist())
    around = [(a << _SHIFT) + b for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b]
    for first in cells.tolist():
        if first in part:
            continue
        part[first], reached = first, [first]
        while reached:
            cell = reached.pop()
            for near in around:
                if cell + near in present and cell + near not in part:
                    part[cell + near] = first
                    reached.append(cell + near)
    return pd.DataFrame({"cell": list(part), "part": list(part.values())})


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (a, b): node, component.

    Every round links a node's larger neighbours, then the node itself, to
    the smallest of them, until all links lead to the smallest node of their
    component.  The number of rounds grows with the logarithm of the longest
    path; each round is stored, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    links, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        path = new_work_path(spark, "area-links")
        down.select("l.a", "l.b").where("a <> b").distinct().write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def dense_areas(cells: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """The area of each cell (lat_cell, lon_cell), named by its smallest cell: cell, area.

    Cells that touch at a side or a corner share an area.
    """
    lat, lon = F.col("lat_cell"), F.col("lon_cell")
    tile = [F.floor(c / tile_cells).cast("long") for c in (lat, lon)]
    placed = cells.select(_cell_id(lat, lon).alias("cell"), tile[0].alias("tile_lat"), tile[1].alias("tile_lon"))
    parts = placed.groupBy("tile_lat", "tile_lon").applyInPandas(_join_up, "cell long, part long")
    path = new_work_path(cells.sparkSession, "area-parts")
    parts.write.parquet(path)
    parts = cells.sparkSession.read.parquet(path)

    lon_of = F.pmod(F.col("cell"), F.lit(1 << _SHIFT)) - _HALF
    edge = [F.pmod(c, F.lit(tile_cells)) for c in (F.shiftright("cell", _SHIFT), lon_of)]
    on_edge = edge[0].isin(0, tile_cells - 1) | edge[1].isin(0, tile_cells - 1)
    # Half of the neighbours is enough, as the others find this cell.
    around = F.array(*[F.lit((a << _SHIFT) + b) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    near = parts.where(on_edge).select(F.col("part").alias("a"), F.explode(F.transform(around, lambda n: F.col("cell") + n)).alias("cell"))
    links = near.join(parts, "cell").select("a", F.col("part").alias("b")).where("a <> b").distinct()
    joined = components(links)
    return parts.join(joined, parts["part"] == joined["node"], "left").select("cell", F.coalesce("component", "part").alias("area"))


def speeding_areas(telemetry: DataFrame, cell_micro: int = CELL_MICRO, min_events: int = MIN_EVENTS) -> DataFrame:
    """One row per area: its smallest cell, cells, speeding events, vehicles and mean excess over the limit.

    A cell is a square of ``cell_micro`` millionths and counts with
    ``min_events`` speeding events.  Events without coordinates are left out;
    re-sent ones count once.
    """
    events = distinct_events(telemetry, ["EventID", "AutoID", "vehicle_speed", "road_speed_limit", "latitude", "longitude"])
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("latitude", "longitude")]
    cell = [F.floor(F.round(F.col(c) * 1_000_000).cast("long") / cell_micro).cast("long") for c in ("latitude", "longitude")]
    speeding = events.where(R.priced_speeding() & finite[0] & finite[1])
    # One row per cell and vehicle, stored: a frequent cell is counted before any join.
    path = new_work_path(telemetry.sparkSession, "speeding-cells")
    speeding.groupBy(cell[0].alias("lat_cell"), cell[1].alias("lon_cell"), "AutoID").agg(
        F.count("*").alias("n"), F.sum(R.relative_excess()).alias("excess")
    ).write.parquet(path)
    counts = telemetry.sparkSession.read.parquet(path)
    dense = counts.groupBy("lat_cell", "lon_cell").agg(F.sum("n").alias("n")).where(F.col("n") >= min_events)
    located = counts.withColumn("cell", _cell_id(F.col("lat_cell"), F.col("lon_cell"))).join(dense_areas(dense), "cell")
    return located.groupBy("area").agg(
        F.count_distinct("cell").alias("n_cells"),
        F.sum("n").alias("n_events"),
        F.count_distinct("AutoID").alias("n_vehicles"),
        (F.sum("excess") / F.sum("n")).alias("mean_excess"),
    ).select(
        F.shiftright("area", _SHIFT).alias("lat_cell"),
        (F.pmod(F.col("area"), F.lit(1 << _SHIFT)) - _HALF).alias("lon_cell"),
        "n_cells",
        "n_events",
        "n_vehicles",
        "mean_excess",
    )
