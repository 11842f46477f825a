"""Declared schemas of the input tables and of the modelled output tables.

Inputs are read with these schemas rather than inferred, so a drifting file fails at
the scan instead of silently changing a join key's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()
RATING = T.DecimalType(3, 1)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "actor_films": _schema(
        ("actor", S), ("actorid", S), ("film", S), ("year", I), ("votes", I),
        ("rating", RATING), ("filmid", S),
    ),
    "game_details": _schema(
        ("id", L), ("game_id", L), ("team_id", L), ("player_id", L), ("player_name", S),
        ("start_position", S), ("comment", S), ("min", S), ("pts", I), ("reb", I), ("ast", I),
    ),
    "web_events": _schema(
        ("url", S), ("referrer", S), ("user_id", L), ("device_id", L), ("browser_type", S),
        ("host", S), ("event_time", TS), ("received_at", TS),
    ),
    "devices": _schema(
        ("device_id", L), ("browser_type", S), ("browser_version_major", I), ("os_type", S),
        ("device_type", S),
    ),
    "match_records": _schema(
        ("match_id", S), ("mapid", S), ("is_team_game", B), ("playlist_id", S), ("game_mode", S),
        ("is_match_over", B), ("completion_date", TS), ("match_duration", S),
    ),
    "match_details": _schema(
        ("match_id", S), ("player_gamertag", S), ("previous_spartan_rank", I),
        ("spartan_rank", I), ("player_total_kills", I), ("player_total_headshots", I),
        ("player_total_weapon_damage", D), ("player_total_shots", I),
        ("player_total_assists", I), ("player_total_deaths", I), ("team_id", I), ("did_win", I),
    ),
    "medals_matches_players": _schema(
        ("match_id", S), ("player_gamertag", S), ("medal_id", L), ("count", I),
    ),
    "medals": _schema(
        ("medal_id", L), ("classification", S), ("name", S), ("description", S),
        ("sprite_uri", S), ("difficulty", I),
    ),
    "maps": _schema(("mapid", S), ("name", S), ("description", S)),
}

FILM = T.StructType([
    T.StructField("film", S), T.StructField("votes", I),
    T.StructField("rating", RATING), T.StructField("filmid", S),
])

ACTORS = T.StructType([
    T.StructField("actorid", S), T.StructField("actor", S), T.StructField("current_year", I),
    T.StructField("films", T.ArrayType(FILM)), T.StructField("quality_class", S),
    T.StructField("is_active", B),
])

ACTORS_HISTORY_SCD = _schema(
    ("actorid", S), ("is_active", B), ("quality_class", S), ("current_year", I),
    ("start_date", I), ("end_date", I),
)

DATE_LIST = T.ArrayType(T.DateType())
BROWSER_DATES = T.MapType(S, DATE_LIST)

# A column's default travels in its metadata under Spark's own names: Parquet files keep it,
# and readers use it for files that were written before the column was added.
EMPTY_INTS = "CAST(array() AS ARRAY<INT>)"
USER_DEVICES_CUMULATED = T.StructType([
    *_schema(("user_id", L), ("device_id", L), ("device_activity_datelist", BROWSER_DATES)).fields,
    T.StructField("datelist_int", T.ArrayType(I), True, {"CURRENT_DEFAULT": EMPTY_INTS, "EXISTS_DEFAULT": EMPTY_INTS}),
])

HOSTS_CUMULATED = _schema(("host", S), ("host_activity_datelist", DATE_LIST))

HOST_ACTIVITY_REDUCED = _schema(
    ("month", T.DateType()), ("host", S), ("hit_array", T.ArrayType(L)),
    ("unique_visitors_array", T.ArrayType(L)),
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def with_defaults(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema`` that it lacks, each with its stored default or NULL."""
    missing = {f.name: F.expr(f.metadata.get("CURRENT_DEFAULT", "NULL")).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing).select(*schema.fieldNames())


# The modelled tables with their partition columns.
MODEL_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "actors": (ACTORS, ["current_year"]),
    "actors_history_scd": (ACTORS_HISTORY_SCD, ["current_year"]),
    "user_devices_cumulated": (USER_DEVICES_CUMULATED, []),
    "hosts_cumulated": (HOSTS_CUMULATED, []),
    "host_activity_reduced": (HOST_ACTIVITY_REDUCED, ["month"]),
}


def create_model_tables(spark: SparkSession, path: str, replace: bool = False) -> list[str]:
    """Register the modelled tables in the session catalog as Parquet tables under ``path``.

    ``replace`` drops the catalog entries first; the tables are external, so dropping
    an entry never deletes data files.
    """
    for name, (schema, parts) in MODEL_TABLES.items():
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {f.metadata['CURRENT_DEFAULT']}" if "CURRENT_DEFAULT" in f.metadata else "")
                         for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} LOCATION '{path}/{name}'")
    return list(MODEL_TABLES)
