"""Declared schemas of the raw inputs, so no reader has to infer types."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORY = _struct(("category_id", _L), ("name", _S), ("last_update", _TS))
FILM = _struct(
    ("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
    ("rental_duration", _I), ("rental_rate", T.DecimalType(4, 2)), ("length", _I),
    ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
    ("special_features", T.ArrayType(_S)), ("last_update", _TS),
)
FILM_CATEGORY = _struct(("film_id", _L), ("category_id", _L), ("last_update", _TS))
ACTOR = _struct(("actor_id", _L), ("first_name", _S), ("last_name", _S), ("last_update", _TS))
FILM_ACTOR = _struct(("actor_id", _L), ("film_id", _L), ("last_update", _TS))
INVENTORY = _struct(("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _TS))
RENTER = _struct(
    ("customer_id", _L), ("store_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("address_id", _L), ("active", _I), ("create_date", _TS),
)
ADDRESS = _struct(
    ("address_id", _L), ("address", _S), ("address2", _S), ("district", _S), ("city_id", _L),
    ("city", _S), ("postal_code", _S), ("phone", _S),
)
RENTAL = _struct(
    ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
    ("return_date", _TS), ("staff_id", _L), ("last_update", _TS),
)
PAYMENT = _struct(
    ("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
    ("amount", T.DecimalType(5, 2)), ("payment_date", _TS),
)

# The ten tables of the rental database, with their primary key column.
RENTAL_TABLES: dict[str, tuple[T.StructType, str]] = {
    "category": (CATEGORY, "category_id"),
    "film": (FILM, "film_id"),
    "film_category": (FILM_CATEGORY, "film_id"),
    "actor": (ACTOR, "actor_id"),
    "film_actor": (FILM_ACTOR, "actor_id"),
    "inventory": (INVENTORY, "inventory_id"),
    "renter": (RENTER, "customer_id"),
    "address": (ADDRESS, "address_id"),
    "rental": (RENTAL, "rental_id"),
    "payment": (PAYMENT, "payment_id"),
}

APP_REVIEWS = _struct(
    ("review_id", _S), ("user_name", _S), ("user_image", _S), ("content", _S), ("score", _I),
    ("thumbs_up_count", _L), ("review_created_version", _S), ("at", _S), ("reply_content", _S),
    ("replied_at", _S), ("app_version", _S),
)

# Cleaned reviews: the same columns with `at` parsed.
CLEAN_REVIEWS = T.StructType(
    [T.StructField(f.name, _TS if f.name == "at" else f.dataType, True) for f in APP_REVIEWS.fields]
)

BIKE_RIDES = _struct(
    ("departure", _S), ("return", _S), ("departure_id", _S), ("departure_name", _S),
    ("return_id", _S), ("return_name", _S), ("distance_m", _D), ("duration_sec", _D),
    ("avg_speed_kmh", _D), ("departure_latitude", _D), ("departure_longitude", _D),
    ("return_latitude", _D), ("return_longitude", _D), ("air_temperature_c", _D),
    ("source_file", _S),
)

# Header names of the monthly ride export files, in file order, and our clean names.
RIDE_EXPORT_HEADER = [
    ("departure", "departure"), ("return", "return"), ("departure_id", "departure_id"),
    ("departure_name", "departure_name"), ("return_id", "return_id"), ("return_name", "return_name"),
    ("distance (m)", "distance_m"), ("duration (sec.)", "duration_sec"),
    ("avg_speed (km/h)", "avg_speed_kmh"), ("departure_latitude", "departure_latitude"),
    ("departure_longitude", "departure_longitude"), ("return_latitude", "return_latitude"),
    ("return_longitude", "return_longitude"), ("Air temperature (degC)", "air_temperature_c"),
]

# Rides after parsing: timestamps typed, departure month added.
RIDES = T.StructType(
    [T.StructField(f.name, _TS if f.name in ("departure", "return") else f.dataType, True)
     for f in BIKE_RIDES.fields]
    + [T.StructField("month", _S, True)]
)

# Rides per route, in files partitioned by month.
ROUTE_COUNTS = _struct(("departure_name", _S), ("return_name", _S), ("count", _L), ("month", _S))

_DEC = T.DecimalType(38, 18)
RIDE_MEASURES = [
    "distance_m", "duration_sec", "avg_speed_kmh", "departure_latitude", "departure_longitude",
    "return_latitude", "return_longitude", "air_temperature_c",
]
RIDE_RECORD = _struct(
    ("ride_id", _S), ("departure", _TS), ("return", _TS), ("departure_id", _S),
    ("departure_name", _S), ("return_id", _S), ("return_name", _S),
    *[(m, _DEC) for m in RIDE_MEASURES], ("month", _S),
)
DAILY_RIDES = _struct(
    ("ride_date", T.DateType()), ("avg_distance", _DEC), ("avg_duration", _DEC),
    ("avg_speed_kmh", _DEC), ("avg_temp", _DEC),
)
MONTHLY_RIDES = _struct(
    ("month", _S), ("avg_distance", _DEC), ("avg_duration", _DEC), ("avg_speed_kmh", _DEC),
    ("avg_temp", _DEC),
)
