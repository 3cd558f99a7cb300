"""Geometry as Spark column expressions.

Geometries are plain Spark types:

* a point is ``struct<x: double, y: double>`` with x = longitude, y = latitude;
* a line is ``array<point>``;
* an area is ``array<array<array<point>>>``: parts, rings, points; the first
  ring of each part is its outer ring, later rings are holes.

All functions build SQL higher-order expressions (``transform``,
``aggregate``, ``exists``), so the work stays inside the JVM; there is no
Python UDF on these paths. Planar functions work in degrees, as the saved
analysis did; great-circle distance uses a sphere of radius 6371 km.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

POINT_TYPE = "struct<x:double,y:double>"
LINE_TYPE = f"array<{POINT_TYPE}>"
AREA_TYPE = f"array<array<array<{POINT_TYPE}>>>"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km (haversine; the term is clamped to [0, 1])."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def coordinate_pairs(coords_text: Column) -> Column:
    """``[[lon, lat], ...]`` JSON text -> ``array<array<double>>``.

    Put the result in its own projection before testing or converting it:
    higher-order functions are interpreted, so a parse written inline would
    run once per use."""
    return F.from_json(coords_text, "array<array<double>>")


def pairs_are_line(pairs: Column) -> Column:
    """True when every element is a pair of numbers."""
    return pairs.isNotNull() & F.forall(pairs, lambda p: (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull())


def pairs_to_line(pairs: Column) -> Column:
    return F.transform(pairs, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def line_from_json(coords_text: Column) -> Column:
    """``[[lon, lat], ...]`` JSON text -> line, or null unless every element
    is a pair of numbers. For use on few rows; on many rows, split the parse
    into its own projection (see :func:`coordinate_pairs`)."""
    pairs = coordinate_pairs(coords_text)
    return F.when(pairs_are_line(pairs), pairs_to_line(pairs))


def linestring_wkt(line: Column) -> Column:
    """Line -> ``LINESTRING (x y, x y, ...)``; numbers in their shortest
    round-trip decimal form."""
    body = F.array_join(
        F.transform(line, lambda p: F.concat(p["x"].cast("string"), F.lit(" "), p["y"].cast("string"))),
        ", ")
    return F.when(line.isNotNull(), F.concat(F.lit("LINESTRING ("), body, F.lit(")")))


_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_LINESTRING_RE = rf"^\s*LINESTRING\s*\(\s*{_NUM}\s+{_NUM}\s*(,|\))"


def linestring_first_point(wkt: Column) -> Column:
    """First vertex of a well-formed ``LINESTRING (x y, ...)`` text, as a
    point; null for null, blank or malformed text."""
    t = F.trim(wkt)
    inner = F.regexp_extract(t, r"^LINESTRING\s*\((.*)\)$", 1)
    pts = F.transform(F.split(inner, ","), lambda s: F.split(F.trim(s), r"\s+"))
    ok = (t.rlike(r"^LINESTRING\s*\(.*\)$") & (F.length(inner) > 0) &
          F.forall(pts, lambda p: (F.size(p) == 2) &
                   p[0].rlike(rf"^{_NUM}$") & p[1].rlike(rf"^{_NUM}$")))
    first = F.get(pts, 0)
    return F.when(ok, F.struct(first[0].cast("double").alias("x"), first[1].cast("double").alias("y")))


def polygons_from_wkt(wkt: Column) -> Column:
    """POLYGON or MULTIPOLYGON WKT -> area (parts, rings, points), or null
    when the text is null or not well formed. Points keep their written
    order, repeats and closing point."""
    t = F.trim(wkt)
    kind = F.upper(F.regexp_extract(t, r"^([A-Za-z]+)", 1))
    body = F.trim(F.regexp_replace(t, r"^[A-Za-z]+\s*", ""))
    multi = F.when(kind == "POLYGON", F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)
    inner = F.regexp_extract(multi, r"^\(\s*\(\s*\(([\s\S]*)\)\s*\)\s*\)$", 1)
    parts = F.split(inner, r"\)\s*\)\s*,\s*\(\s*\(")
    area = F.transform(parts, lambda part: F.transform(
        F.split(part, r"\)\s*,\s*\("),
        lambda ring: F.transform(
            F.split(ring, ","),
            lambda pt: F.split(F.trim(pt), r"\s+"))))
    good_point = lambda p: (F.size(p) == 2) & p[0].rlike(rf"^{_NUM}$") & p[1].rlike(rf"^{_NUM}$")
    ok = (kind.isin("POLYGON", "MULTIPOLYGON") &
          body.rlike(r"^[0-9eE+\-.,()\s]+$") & (F.length(inner) > 0) &
          F.forall(area, lambda part: F.forall(part, lambda ring: F.forall(ring, good_point))))
    typed = F.transform(area, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda p: F.struct(p[0].cast("double").alias("x"), p[1].cast("double").alias("y")))))
    return F.when(ok, typed)


def area_bbox(area: Column) -> list[Column]:
    """``min_x, min_y, max_x, max_y`` over every point of an area."""
    xs = F.flatten(F.flatten(F.transform(area, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: p["x"])))))
    ys = F.flatten(F.flatten(F.transform(area, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: p["y"])))))
    return [F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)]


def shoelace_totals_sql(area: str) -> str:
    """SQL for ``struct<area, mx, my, x0, y0>`` of an area column: total
    signed-corrected area and first moments about a local origin.

    Each ring's shoelace sums are taken around the area's first point (to keep
    digits); outer rings count positive and holes negative whatever their
    written direction; repeated vertices add nothing. The centroid is
    ``(x0 + mx / area, y0 + my / area)``."""
    x0 = f"{area}[0][0][0].x"
    y0 = f"{area}[0][0][0].y"
    px = lambda i: f"(ring[({i}) % size(ring)].x - {x0})"
    py = lambda i: f"(ring[({i}) % size(ring)].y - {y0})"
    cr = f"({px('i')} * {py('i + 1')} - {px('i + 1')} * {py('i')})"
    ring_sums = (
        "aggregate(sequence(0, size(ring) - 1), named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
        f"(acc, i) -> named_struct('a', acc.a + {cr}, "
        f"'mx', acc.mx + ({px('i')} + {px('i + 1')}) * {cr}, "
        f"'my', acc.my + ({py('i')} + {py('i + 1')}) * {cr}))")
    rings = (f"flatten(transform({area}, part -> transform(part, (ring, ri) -> "
             f"named_struct('sgn', IF(ri = 0, 1D, -1D), 's', {ring_sums}))))")
    return (f"aggregate({rings}, named_struct('area', 0D, 'mx', 0D, 'my', 0D, 'x0', {x0}, 'y0', {y0}), "
            "(t, r) -> named_struct("
            "'area', t.area + r.sgn * abs(r.s.a) / 2, "
            "'mx', t.mx + r.sgn * signum(r.s.a) * r.s.mx / 6, "
            "'my', t.my + r.sgn * signum(r.s.a) * r.s.my / 6, 'x0', t.x0, 'y0', t.y0))")


def area_edges_sql(area: str) -> str:
    """SQL: every ring edge of an area as ``struct<ax, ay, bx, by>``
    (the closing edge included; a degenerate edge is harmless)."""
    return (f"flatten(flatten(transform({area}, part -> transform(part, ring -> "
            "transform(sequence(0, size(ring) - 1), i -> named_struct("
            "'ax', ring[i].x, 'ay', ring[i].y, "
            "'bx', ring[(i + 1) % size(ring)].x, 'by', ring[(i + 1) % size(ring)].y))))))")


def line_segments_sql(line: str) -> str:
    """SQL: a line's segments; a one-point line is one degenerate segment."""
    return (f"IF(size({line}) = 1, array(named_struct('ax', {line}[0].x, 'ay', {line}[0].y, "
            f"'bx', {line}[0].x, 'by', {line}[0].y)), "
            f"transform(sequence(0, size({line}) - 2), i -> named_struct("
            f"'ax', {line}[i].x, 'ay', {line}[i].y, 'bx', {line}[i + 1].x, 'by', {line}[i + 1].y)))")


def _point_segment(px: str, py: str, ax: str, ay: str, bx: str, by: str) -> str:
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (f"IF({len2} = 0, 0D, least(1D, greatest(0D, "
         f"(({px} - {ax}) * {dx} + ({py} - {ay}) * {dy}) / {len2})))")
    return f"hypot({px} - ({ax} + {t} * {dx}), {py} - ({ay} + {t} * {dy}))"


def _orient(ax: str, ay: str, bx: str, by: str, cx: str, cy: str) -> str:
    return f"(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def segment_distance_sql(s: str, e: str) -> str:
    """SQL: planar distance between two segments given as structs with
    ``ax, ay, bx, by``: 0 when they cross, else the least endpoint-to-segment
    distance taken both ways."""
    a = (f"{s}.ax", f"{s}.ay")
    b = (f"{s}.bx", f"{s}.by")
    c = (f"{e}.ax", f"{e}.ay")
    d = (f"{e}.bx", f"{e}.by")
    d1 = _orient(*c, *d, *a)
    d2 = _orient(*c, *d, *b)
    d3 = _orient(*a, *b, *c)
    d4 = _orient(*a, *b, *d)
    crossing = f"(({d1} * {d2} < 0) AND ({d3} * {d4} < 0))"
    dists = [_point_segment(*a, *c, *d), _point_segment(*b, *c, *d),
             _point_segment(*c, *a, *b), _point_segment(*d, *a, *b)]
    return f"IF({crossing}, 0D, least({', '.join(dists)}))"


def ray_crossing_sql(px: str, py: str, e: str) -> str:
    """SQL: 1 when the rightward ray from (px, py) crosses edge ``e``
    (even-odd rule), else 0."""
    return (f"IF((({e}.ay > {py}) != ({e}.by > {py})) AND "
            f"({px} < ({e}.bx - {e}.ax) * ({py} - {e}.ay) / ({e}.by - {e}.ay) + {e}.ax), 1, 0)")
