"""Queries over city demographics and airfields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions import degrees_from_hemisphere, great_circle_km
from wayfare.operators.merge import materialize
from wayfare.plans.loads import CodeBook, demographics
from wayfare.sources.raw import RawSources


def listed_cities(demo: DataFrame) -> DataFrame:
    """One row per (state_code, city): city figures are repeated on each race row,
    so each takes the largest non-NULL value among its rows."""
    return demo.groupBy("state_code", "city").agg(
        F.max("total_population").alias("total_population"),
        F.max("foreign_born").alias("foreign_born"),
        F.max("median_age").alias("median_age"),
    )


def city_totals(demo: DataFrame) -> DataFrame:
    """Per state: its listed cities, their residents and foreign-born residents."""
    return listed_cities(demo).groupBy("state_code").agg(
        F.count("*").alias("cities"),
        F.sum("total_population").alias("city_population"),
        F.sum("foreign_born").alias("foreign_born"),
    )


def _demographics(spark: SparkSession, source_dir: str) -> tuple[DataFrame, CodeBook]:
    src = RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    return demographics(src.demographics, codes), codes


def state_population_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: listed cities, their residents, foreign-born share and mean median age.

    Only cities of the demographics file count, each once; this is never a
    state's population.
    """
    demo, codes = _demographics(spark, source_dir)
    per_state = listed_cities(demo).groupBy("state_code").agg(
        F.count("*").alias("cities"),
        F.sum("total_population").alias("total_population"),
        F.sum("foreign_born").alias("foreign_born"),
        F.avg("median_age").alias("avg_median_age"),
    )
    states = codes.dim("state").withColumnRenamed("code", "state_code")
    return per_state.join(states, "state_code", "left").select(
        "state_code", "state", "cities", "total_population", "foreign_born",
        F.try_divide(F.col("foreign_born").cast("double"), F.col("total_population").cast("double")).alias(
            "foreign_born_share"
        ),
        "avg_median_age",
    )


def state_race_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and race group: residents of listed cities and their share of those cities."""
    demo, _ = _demographics(spark, source_dir)
    residents = demo.groupBy("state_code", "race").agg(F.sum("count").alias("residents"))
    totals = listed_cities(demo).groupBy("state_code").agg(F.sum("total_population").alias("_total"))
    return residents.join(totals, "state_code", "left").select(
        "state_code", "race", "residents",
        F.try_divide(F.col("residents").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def largest_foreign_born_cities(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` listed cities with most foreign-born residents (ties by state, then city)."""
    demo, _ = _demographics(spark, source_dir)
    order = [F.desc("foreign_born"), F.asc("state_code"), F.asc("city")]
    top = listed_cities(demo).where(F.col("foreign_born").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "city", "state_code", "foreign_born", "total_population",
    )


def arrivals_vs_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state with listed cities: their population, foreign-born, arrivals and arrivals per 1,000."""
    from wayfare.plans.arrivals import arrivals_of

    facts, codes = arrivals_of(spark, source_dir)
    src = RawSources(spark, source_dir)
    cities = city_totals(demographics(src.demographics, codes))
    per_state = (
        facts.groupBy(F.col("i94addr").alias("state_code"))
        .agg(F.count("*").alias("arrivals"))
    )
    out = cities.join(per_state, "state_code", "left").withColumn(
        "arrivals", F.coalesce("arrivals", F.lit(0)).cast("long")
    )
    per_1000 = F.when(
        F.col("city_population") > 0,
        F.col("arrivals").cast("double") * 1000 / F.col("city_population").cast("double"),
    )
    return out.select(
        "state_code", "cities", "city_population", "foreign_born", "arrivals",
        per_1000.alias("arrivals_per_1000"),
    )


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation from running sums; NULL below two rows or for a constant variable."""
    n = F.count("*").cast("double")
    sx, sy = F.sum(F.col(x).cast("double")), F.sum(F.col(y).cast("double"))
    sxx = F.sum(F.col(x).cast("double") * F.col(x).cast("double"))
    syy = F.sum(F.col(y).cast("double") * F.col(y).cast("double"))
    sxy = F.sum(F.col(x).cast("double") * F.col(y).cast("double"))
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    r = (n * sxy - sx * sy) / F.sqrt(vx * vy)
    return F.when((n >= 2) & (vx > 0) & (vy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def state_arrival_population_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of arrivals with the population of listed cities across states."""
    per_state = arrivals_vs_demographics(spark, source_dir).where(F.col("city_population").isNotNull())
    return per_state.agg(
        F.count("*").alias("states"), pearson("arrivals", "city_population").alias("correlation")
    )


def airports_by_country_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airfields per country and type, those with a passenger (IATA) code and mean elevation."""
    airports = RawSources(spark, source_dir).airports
    return airports.groupBy("iso_country", "type").agg(
        F.count("*").alias("airports"),
        F.count("iata_code").alias("with_iata"),
        F.avg("elevation_ft").alias("avg_elevation_ft"),
    )


def airport_elevation_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region: airfields, lowest and highest elevation and the highest airfield."""
    airports = RawSources(spark, source_dir).airports
    elev = F.col("elevation_ft")
    rank_key = F.when(elev.isNotNull(), F.struct((-elev).alias("e"), F.col("ident").alias("i")))
    return airports.groupBy("iso_region").agg(
        F.count("*").alias("airports"),
        F.min(elev).alias("min_elevation_ft"),
        F.max(elev).alias("max_elevation_ft"),
        F.min(rank_key)["i"].alias("highest_ident"),
    )


# Two decimal numbers separated by ', ': latitude then longitude.
COORDINATE_PAIR = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)), ([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# Cell edges (chord length on the unit sphere) of the successive search grids.
# The last edge exceeds the sphere's diameter, so its neighbourhood holds every airfield.
SEARCH_CELL_EDGES = (0.001, 0.004, 0.016, 0.064, 0.256, 2.5)


def _unit_vector(lat: F.Column, lon: F.Column) -> list[F.Column]:
    p, l = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def nearest_points(places: DataFrame, points: DataFrame, edges: tuple[float, ...] = SEARCH_CELL_EDGES) -> DataFrame:
    """Exact nearest point (ties to the smallest id) for every place, without a cross join.

    ``places(pid, plat, plon)`` and ``points(id, lat, lon)`` are in degrees.
    Points sit in a cubic grid over their 3-D unit vectors.  A place looks at
    the 27 cells around its own; a candidate closer (as a chord) than one cell
    edge is provably the nearest, since everything outside that block is at
    least one edge away.  Places not settled move on to a coarser grid; the
    last grid's block spans the whole sphere.
    """
    spark = points.sparkSession
    pts = points.select("id", "lat", "lon", *[c.alias(n) for c, n in zip(_unit_vector(F.col("lat"), F.col("lon")), "xyz")])
    todo = places.select("pid", "plat", "plon", *[c.alias("p" + n) for c, n in zip(_unit_vector(F.col("plat"), F.col("plon")), "xyz")])
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    settled = []
    for level, h in enumerate(edges):
        last = level == len(edges) - 1
        cells = pts.select("id", "lat", "lon", "x", "y", "z", *[F.floor(F.col(n) / h).alias("c" + n) for n in "xyz"])
        probes = (
            todo.withColumn("ox", F.explode(offsets))
            .withColumn("oy", F.explode(offsets))
            .withColumn("oz", F.explode(offsets))
            .select("*", *[(F.floor(F.col("p" + n) / h) + F.col("o" + n)).alias("c" + n) for n in "xyz"])
            .drop("ox", "oy", "oz")
        )
        cand = probes.join(cells, ["cx", "cy", "cz"])
        chord = F.sqrt(F.pow(F.col("x") - F.col("px"), 2) + F.pow(F.col("y") - F.col("py"), 2) + F.pow(F.col("z") - F.col("pz"), 2))
        best = cand.groupBy("pid").agg(
            F.min(F.struct(great_circle_km(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon")).alias("d"), F.col("id").alias("id"), chord.alias("chord"))).alias("b")
        )
        ok = F.lit(True) if last else (F.col("b.chord") <= F.lit(h))
        found = best.where(ok).select("pid", F.col("b.id").alias("id"), F.col("b.d").alias("distance_km"))
        if last:
            settled.append(found)
            break
        # Materialise each level so later levels do not recompute earlier ones.
        found = materialize(spark, found)
        settled.append(found)
        todo = materialize(spark, todo.join(found.select("pid"), "pid", "left_anti"))
        if todo.limit(1).count() == 0:
            break
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return places.select("pid").join(out, "pid", "left")


def nearest_airport_to_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every temperature place, the nearest open airfield and its great-circle distance."""
    src = RawSources(spark, source_dir)
    places = src.temperatures.select(
        F.col("City").alias("city"), F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude")
    ).distinct()
    places = places.withColumns(
        {
            "pid": F.struct("city", "latitude", "longitude"),
            "plat": degrees_from_hemisphere("latitude"),
            "plon": degrees_from_hemisphere("longitude"),
        }
    )
    fields = src.airports.where(
        (F.col("type") != "closed") & F.col("coordinates").rlike(COORDINATE_PAIR)
    ).select(
        F.col("ident").alias("id"),
        F.regexp_extract("coordinates", COORDINATE_PAIR, 1).cast("double").alias("lat"),
        F.regexp_extract("coordinates", COORDINATE_PAIR, 2).cast("double").alias("lon"),
    )
    located = places.where(F.col("plat").isNotNull() & F.col("plon").isNotNull())
    nearest = nearest_points(located.select("pid", "plat", "plon"), fields)
    return places.join(nearest, "pid", "left").select(
        "city", "latitude", "longitude", F.col("id").alias("ident"), "distance_km"
    )
