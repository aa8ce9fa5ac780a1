"""Table contracts of the warehouse.

A contract holds what the warehouse promises about a table: its typed
schema, which columns are required, text widths, the primary key, the
foreign keys into the code tables, and the folder layout.  Loads cast to
the schema, the quality checks test the promises, and the writer uses the
layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "code"


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, str], ...]  # (name, Spark SQL type)
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c, T._parse_datatype_string(t), c not in self.required)
                for c, t in self.columns
            ]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append((name, typ))
    return tuple(out)


I94COUNTRY = TableContract(
    "i94country", _cols("code int, country string"), required=("code",),
    widths={"country": 100}, primary_key=("code",),
)
I94PORT = TableContract(
    "i94port", _cols("code string, port string"), required=("code",),
    widths={"code": 5, "port": 100}, primary_key=("code",),
)
I94MODE = TableContract(
    "i94mode", _cols("code int, mode string"), required=("code",),
    widths={"mode": 100}, primary_key=("code",),
)
I94ADDRESS = TableContract(
    "i94address", _cols("code string, state string"), required=("code",),
    widths={"code": 5, "state": 100}, primary_key=("code",),
)
I94VISA = TableContract(
    "i94visa", _cols("code int, type string"), required=("code",),
    widths={"type": 100}, primary_key=("code",),
)

IMMIGRATION = TableContract(
    "immigration",
    _cols(
        "cicid bigint, i94yr int, i94mon int, i94cit int, i94res int, i94port string, "
        "arrdate bigint, i94mode int, i94addr string, depdate bigint, i94bir int, i94visa int, "
        "count int, dtadfile bigint, visapost string, occup string, entdepa string, "
        "entdepd string, entdepu string, matflag string, biryear int, dtaddto string, "
        "gender string, insnum string, airline string, admnum string, fltno string, "
        "visatype string"
    ),
    required=("cicid", "i94yr", "i94mon"),
    widths={
        "i94port": 5, "i94addr": 5, "visapost": 5, "occup": 5, "entdepa": 1, "entdepd": 1,
        "entdepu": 1, "matflag": 1, "gender": 1, "airline": 5, "fltno": 50, "visatype": 5,
    },
    primary_key=("cicid",),
    foreign_keys=(
        ForeignKey("i94cit", "i94country"),
        ForeignKey("i94res", "i94country"),
        ForeignKey("i94port", "i94port"),
        ForeignKey("i94mode", "i94mode"),
        ForeignKey("i94addr", "i94address"),
        ForeignKey("i94visa", "i94visa"),
    ),
    partition_by=("i94yr", "i94mon"),
)

DEMOGRAPHICS = TableContract(
    "demographics",
    _cols(
        "city string, median_age double, male_population bigint, female_population bigint, "
        "total_population bigint, no_of_veterans bigint, foreign_born bigint, "
        "avg_household_size double, state_code string, race string, count bigint"
    ),
    required=("city", "state_code", "race"),
    widths={"city": 50, "state_code": 5, "race": 100},
    primary_key=("state_code", "city", "race"),
    foreign_keys=(ForeignKey("state_code", "i94address"),),
)

AIRPORT_CODES = TableContract(
    "airport_codes",
    _cols(
        "ident string, type string, name string, elevation_ft double, continent string, "
        "iso_country string, iso_region string, municipality string, gps_code string, "
        "iata_code string, local_code string, coordinates string, latitude string, "
        "longitude string"
    ),
    required=("ident",),
    widths={
        "ident": 10, "type": 100, "continent": 50, "iso_country": 50, "iso_region": 50,
        "gps_code": 50, "iata_code": 50, "local_code": 50, "coordinates": 50,
        "latitude": 50, "longitude": 50,
    },
    primary_key=("ident",),
)

GLOBAL_TEMPERATURE = TableContract(
    "global_temperature",
    _cols(
        "date timestamp_ntz, avg_temperature double, avg_temperature_uncertainty double, "
        "city string, country string, latitude string, longitude string"
    ),
    required=("date", "city", "latitude", "longitude"),
    widths={"city": 100, "country": 100, "latitude": 100, "longitude": 100},
    primary_key=("date", "latitude", "longitude", "city"),
)

CODE_TABLES = (I94COUNTRY, I94PORT, I94MODE, I94ADDRESS, I94VISA)
WAREHOUSE_TABLES: dict[str, TableContract] = {
    t.name: t
    for t in (*CODE_TABLES, IMMIGRATION, DEMOGRAPHICS, AIRPORT_CODES, GLOBAL_TEMPERATURE)
}


def dependants(table: str) -> list[str]:
    """Tables holding a foreign key into ``table``."""
    return [
        t.name
        for t in WAREHOUSE_TABLES.values()
        if any(fk.parent == table for fk in t.foreign_keys)
    ]
