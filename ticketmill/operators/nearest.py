"""An exact nearest-neighbour join from points to sites, with no distance limit and no cross join.

Points are bucketed into grid cells, and each cell gets a candidate list of the sites that could be nearest
to any of its points. If ``d`` is the distance from the cell's centre to its nearest site and no point lies
further than ``r`` from the centre, the triangle inequality rules out every site beyond ``d + 2r``.
The grid starts as one cell per key and is refined, with each cell inheriting its parent's candidates,
until the candidate lists are small enough. Pruning never removes a possible nearest site.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.geo import EARTH_RADIUS_KM, distance_km, grid_index, position
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.ordering import first_per_key
from ticketmill.storage.scratch import materialize, materialize_measured

# Grid resolutions in cells per degree, from one global cell down to cells of about 30 m. Each level splits
# a cell of the previous level into 8 by 8.
_GRIDS = tuple(8.0**level / 512 for level in range(8))
_KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
_ROUNDING_TOLERANCE_KM = 0.001


def join_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    point_id: str,
    tie_breakers: Sequence[Column],
    max_candidates: int = 64,
) -> DataFrame:
    """Join each point to the nearest site with the same keys, adding the site's columns and ``distance_km``.

    Points have a ``position`` and sites a ``site_position``. Ties go to the site with the greatest
    ``tie_breakers`` values, and a point with no matching site gets nulls. The grid is refined while any cell
    has more than ``max_candidates`` candidate sites; this affects only performance, not the result.
    """
    points, sites = materialize(points, "points"), materialize(sites, "sites")
    candidates = sites.withColumn("_cell", _cell("site_position", _GRIDS[0]))
    parent_resolution = _GRIDS[0]
    for resolution in _GRIDS:
        candidates, max_list_size = _refine_candidates(
            points, candidates, keys, parent_resolution, resolution
        )
        parent_resolution = resolution
        if max_list_size <= max_candidates:
            break

    # Collect each cell's candidates into one array, or several if densely clustered sites kept a list too long.
    num_chunks = max(math.ceil(max_list_size / max_candidates), 1)
    site = F.struct(
        F.struct(*tie_breakers).alias("_preference"),
        *(name for name in sites.columns if name not in keys),
    )
    chunk_id = F.pmod(F.xxhash64(site), F.lit(num_chunks)).alias("_pack")
    candidate_chunks = candidates.groupBy(*keys, "_cell", chunk_id).agg(
        F.collect_list(site).alias("_sites")
    )
    indexed_points = points.withColumn("_cell", _cell("position", parent_resolution))
    joined = join_lookup(
        indexed_points,
        materialize(candidate_chunks, "shortlists"),
        [*keys, "_cell"],
        spread_by=point_id,
    )

    def score_candidate(candidate: Column) -> Column:
        negated_distance = -distance_km(F.col("position"), candidate["site_position"])
        return F.struct(negated_distance.alias("closeness"), candidate.alias("site"))

    best_candidate = F.explode(
        F.array(F.array_max(F.transform("_sites", score_candidate)))
    )
    nearest = joined.select(*points.columns, best_candidate.alias("_best"))
    if num_chunks > 1:
        nearest = first_per_key(nearest, [point_id], [F.desc("_best")])
    distance = F.abs("_best.closeness").alias("distance_km")
    return nearest.select(*points.columns, "_best.site.*", distance).drop("_preference")


def _cell(position_col: str, cells_per_degree: float) -> Column:
    row = grid_index(F.col(f"{position_col}.latitude") + 90, cells_per_degree)
    column = grid_index(F.col(f"{position_col}.longitude") + 180, cells_per_degree)
    return F.shiftleft(row.cast("bigint"), 32) + column


def _refine_candidates(
    points: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    parent_resolution: float,
    resolution: float,
) -> tuple[DataFrame, int]:
    """Return the candidate sites for each occupied cell at ``resolution``, and the largest candidate list size."""
    south = F.min("position.latitude")
    north = F.max("position.latitude")
    west = F.min("position.longitude")
    east = F.max("position.longitude")
    cells = points.groupBy(
        *keys,
        _cell("position", parent_resolution).alias("_parent"),
        _cell("position", resolution).alias("_cell"),
    ).agg(
        position((south + north) / 2, (west + east) / 2).alias("_centre"),
        (((north - south) + (east - west)) / 2 * _KM_PER_DEGREE).alias("_radius"),
    )
    inherited = cells.join(
        candidates.withColumnRenamed("_cell", "_parent"), [*keys, "_parent"]
    )
    inherited = inherited.withColumn(
        "_away", distance_km(F.col("_centre"), F.col("site_position"))
    )

    cell_keys = [*keys, "_cell"]
    distance_bounds = inherited.groupBy(*cell_keys).agg(
        F.min(F.col("_away") + 2 * F.col("_radius")).alias("_reach")
    )
    pruned = inherited.join(distance_bounds, cell_keys).filter(
        F.col("_away") <= F.col("_reach") + _ROUNDING_TOLERANCE_KM
    )
    materialized, metrics = materialize_measured(
        pruned.select(*candidates.columns), "shortlists"
    )
    max_list_size = (
        materialized.groupBy(*cell_keys).count().agg(F.max("count")).first()[0]
        if metrics["row_count"]
        else 0
    )
    return materialized, max_list_size
