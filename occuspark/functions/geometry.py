"""Planar geometry on WKT text with built-in expressions.

Geometries are parsed into an array of parts, each an array of vertices
(x, y) held as exact decimals, so a point lying on an edge shared by two zones
is found on both.  The tests are higher-order functions evaluated in the JVM:
a point is in an area when it lies on an edge or crosses an odd number of
edges (all rings of all polygons together, which handles holes and
multipolygons); two geometries share a point when a vertex of one lies in the
other, or when their segments intersect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COORD_TYPE = "decimal(14,4)"
AREA_TYPES = ("POLYGON", "MULTIPOLYGON")
LINE_TYPES = ("LINESTRING", "MULTILINESTRING") + AREA_TYPES
POINT_TYPES = ("POINT", "MULTIPOINT")

_PART = r"\(([^()]*)\)"


def geometry_type(wkt: Column) -> Column:
    """Leading run of upper-case ASCII letters ('' when the text starts otherwise)."""
    return F.regexp_extract(wkt, r"^([A-Z]+)", 1)


def _vertex(text: Column) -> Column:
    xy = F.split(F.trim(text), r"\s+")
    return F.struct(F.get(xy, 0).try_cast(COORD_TYPE).alias("x"),
                    F.get(xy, 1).try_cast(COORD_TYPE).alias("y"),
                    F.size(xy).alias("n"))


_POINT = r"^POINT\s*\(\s*(\S+)\s+(\S+)\s*\)$"


def plain_point(wkt: Column) -> tuple[Column, Column, Column]:
    """(is a plain 'POINT(x y)', x, y): the most common value, read with one pattern."""
    return (wkt.rlike(_POINT), F.regexp_extract(wkt, _POINT, 1).try_cast(COORD_TYPE),
            F.regexp_extract(wkt, _POINT, 2).try_cast(COORD_TYPE))


def parts(wkt: Column) -> Column:
    """array<array<struct<x, y>>>: the vertex lists of the innermost parentheses."""
    raw = F.regexp_extract_all(wkt, F.lit(_PART), 1)
    return F.transform(raw, lambda p: F.transform(F.split(F.trim(p), r"\s*,\s*"), _vertex))


def is_valid(parsed: Column, gtype: Column) -> Column:
    """Known type, at least one vertex, and every vertex a pair of numbers."""
    vertices = F.flatten(parsed)
    return (gtype.isin(*(POINT_TYPES + LINE_TYPES))
            & (F.size(vertices) > 0)
            & F.forall(vertices, lambda v: v["x"].isNotNull() & v["y"].isNotNull() & (v["n"] == 2)))


def segments(parsed: Column) -> Column:
    """array<struct<ax, ay, bx, by>> of consecutive vertices within each part."""
    def of_part(p):
        return F.when(F.size(p) >= 2, F.transform(
            F.sequence(F.lit(0), F.size(p) - 2),
            lambda i: F.struct(p[i]["x"].alias("ax"), p[i]["y"].alias("ay"),
                               p[i + 1]["x"].alias("bx"), p[i + 1]["y"].alias("by")))) \
            .otherwise(F.array().cast("array<struct<ax:decimal(14,4),ay:decimal(14,4),"
                                      "bx:decimal(14,4),by:decimal(14,4)>>"))
    return F.flatten(F.transform(parsed, of_part))


def vertices(parsed: Column) -> Column:
    return F.transform(F.flatten(parsed), lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    """Sign of the turn a -> b -> c (exact on decimals)."""
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_segment(px, py, e) -> Column:
    return ((_orient(e["ax"], e["ay"], e["bx"], e["by"], px, py) == 0)
            & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
            & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])))


def _crosses_ray(px, py, e) -> Column:
    """The edge crosses the horizontal ray going right from the point."""
    straddles = (e["ay"] > py) != (e["by"] > py)
    side = F.signum(e["by"] - e["ay"]) * ((e["bx"] - e["ax"]) * (py - e["ay"]) - (px - e["ax"]) * (e["by"] - e["ay"]))
    return straddles & (side > 0)


def point_in_area(px: Column, py: Column, edges: Column) -> Column:
    """Point inside or on the boundary of the area bounded by ``edges``."""
    on_edge = F.exists(edges, lambda e: _on_segment(px, py, e))
    crossings = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(_crosses_ray(px, py, e), 1).otherwise(0))
    return on_edge | (crossings % 2 == 1)


def segments_intersect(s, e) -> Column:
    o1 = _orient(s["ax"], s["ay"], s["bx"], s["by"], e["ax"], e["ay"])
    o2 = _orient(s["ax"], s["ay"], s["bx"], s["by"], e["bx"], e["by"])
    o3 = _orient(e["ax"], e["ay"], e["bx"], e["by"], s["ax"], s["ay"])
    o4 = _orient(e["ax"], e["ay"], e["bx"], e["by"], s["bx"], s["by"])
    boxes = ((F.least(s["ax"], s["bx"]) <= F.greatest(e["ax"], e["bx"]))
             & (F.least(e["ax"], e["bx"]) <= F.greatest(s["ax"], s["bx"]))
             & (F.least(s["ay"], s["by"]) <= F.greatest(e["ay"], e["by"]))
             & (F.least(e["ay"], e["by"]) <= F.greatest(s["ay"], s["by"])))
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & boxes


def intersects_area(g_type: Column, g_vertices: Column, g_segments: Column,
                    a_edges: Column, a_first: Column) -> Column:
    """Geometry g shares at least one point with the area bounded by ``a_edges``."""
    vertex_in = F.exists(g_vertices, lambda v: point_in_area(v["x"], v["y"], a_edges))
    crossing = F.exists(g_segments, lambda s: F.exists(a_edges, lambda e: segments_intersect(s, e)))
    area_inside_g = g_type.isin(*AREA_TYPES) & point_in_area(a_first["x"], a_first["y"], g_segments)
    return vertex_in | crossing | area_inside_g
