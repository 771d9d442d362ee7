"""Declared schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The flat offer table ("rates"): one row per offer line.
RATE_SCHEMA_DDL = (
    "search_code STRING, name STRING, chain_code STRING, lon DOUBLE, lat DOUBLE, "
    "street_num STRING, street STRING, zip_code STRING, city STRING, country STRING, "
    "state STRING, phone_number STRING, check_in_date DATE, rate_type STRING, room STRING, "
    "beds INT, bed_type STRING, currency STRING, base DECIMAL(12,2), total DECIMAL(12,2)"
)
_RATE_TYPES = {
    "lon": T.DoubleType(), "lat": T.DoubleType(), "check_in_date": T.DateType(),
    "beds": T.IntegerType(), "base": T.DecimalType(12, 2), "total": T.DecimalType(12, 2),
}
RATE_SCHEMA = T.StructType(
    [
        T.StructField(part.split()[0], _RATE_TYPES.get(part.split()[0], T.StringType()))
        for part in RATE_SCHEMA_DDL.split(", ")
    ]
)
RATE_COLUMNS = [f.name for f in RATE_SCHEMA.fields]

# Landed search response body, read by name. Every scalar is read as text and
# typed afterwards, so quoted and unquoted numbers both parse and one odd
# field never turns a whole response into a corrupt record.
_S = T.StringType()
_ADDRESS = T.StructType(
    [
        T.StructField("lines", T.ArrayType(_S)),
        T.StructField("zip", _S),
        T.StructField("city", _S),
        T.StructField("country", _S),
        T.StructField("state", _S),
    ]
)
_HOTEL = T.StructType(
    [
        T.StructField("name", _S),
        T.StructField("chainCode", _S),
        T.StructField("hotelId", _S),
        T.StructField("longitude", _S),
        T.StructField("latitude", _S),
        T.StructField("address", _ADDRESS),
        T.StructField("contact", T.StructType([T.StructField("phone", _S)])),
    ]
)
_OFFER = T.StructType(
    [
        T.StructField("checkInDate", _S),
        T.StructField(
            "room",
            T.StructType(
                [
                    T.StructField(
                        "typeEstimated",
                        T.StructType(
                            [
                                T.StructField("category", _S),
                                T.StructField("beds", _S),
                                T.StructField("bedType", _S),
                            ]
                        ),
                    ),
                    T.StructField("description", T.StructType([T.StructField("text", _S)])),
                ]
            ),
        ),
        T.StructField(
            "price",
            T.StructType(
                [T.StructField("currency", _S), T.StructField("base", _S), T.StructField("total", _S)]
            ),
        ),
    ]
)
CORRUPT_FIELD = "_corrupt_body"
RESPONSE_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "errors",
            T.ArrayType(
                T.StructType(
                    [T.StructField("status", _S), T.StructField("code", _S), T.StructField("title", _S)]
                )
            ),
        ),
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType([T.StructField("hotel", _HOTEL), T.StructField("offers", T.ArrayType(_OFFER))])
            ),
        ),
        T.StructField(CORRUPT_FIELD, _S),
    ]
)

# One KML placemark: its name and the ordered Data values of ExtendedData.
PLACEMARK_SCHEMA = T.StructType(
    [
        T.StructField("name", _S),
        T.StructField(
            "ExtendedData",
            T.StructType(
                [
                    T.StructField(
                        "Data",
                        T.ArrayType(T.StructType([T.StructField("_name", _S), T.StructField("value", _S)])),
                    )
                ]
            ),
        ),
    ]
)

# Zero-based placemark value positions and the property column each one fills.
# Positions 5 (marker), 7 (photo), 8 (media) and 19 (layer) are not used.
PLACEMARK_POSITIONS = (
    ("brand", 0),
    ("hotel_id", 1),
    ("lon", 2),
    ("lat", 3),
    ("category", 4),
    ("website_url", 6),
    ("localization", 9),
    ("property_type", 10),
    ("address", 11),
    ("city", 12),
    ("postal_code", 13),
    ("country", 14),
    ("phone_number", 15),
    ("rating", 16),
    ("reviews", 17),
    ("state", 18),
    ("description", 20),
)

PROPERTY_FIELD_COLUMNS = [
    "name", "brand", "hotel_id", "lon", "lat", "category", "website_url", "localization",
    "property_type", "address", "city", "postal_code", "country", "phone_number", "rating",
    "reviews", "state", "description",
]
PROPERTY_COLUMNS = PROPERTY_FIELD_COLUMNS + [
    "off_peak_points", "standard_points", "peak_points", "chain_code", "exported_at",
]

# Grouping keys. K identifies a hotel; G is a hotel as seen from one search
# region and one normalised city.
HOTEL_KEY = ["chain_code", "phone_key"]
REGION_HOTEL_KEY = ["search_city", "city_key", "chain_code", "phone_key"]
NIGHT_KEY = REGION_HOTEL_KEY + ["check_in_date"]


def _struct(ddl: str) -> T.StructType:
    types = {
        "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(), "DATE": T.DateType(),
        "DOUBLE": T.DoubleType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    }
    fields = []
    for part in ddl.split(", "):
        name, kind = part.split(" ", 1)
        if kind.startswith("DECIMAL"):
            p, s = kind[len("DECIMAL("):-1].split(",")
            dtype = T.DecimalType(int(p), int(s))
        else:
            dtype = types[kind]
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


# Declared schemas of the input tables. Reading with a declared schema skips
# schema inference from file footers and fails fast on a type change.
INPUT_SCHEMAS = {
    "rate_quotes": RATE_SCHEMA,
    "offer_responses": _struct(
        "response_id BIGINT, search_code STRING, check_in DATE, fetched_at TIMESTAMP_NTZ, "
        "landed_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "kml_exports": _struct("doc_id BIGINT, file_name STRING, exported_at TIMESTAMP_NTZ, kml STRING"),
    "award_chart": _struct("category INT, off_peak_points INT, standard_points INT, peak_points INT"),
    "brand_chains": _struct("brand STRING, chain_code STRING"),
    "search_regions": _struct("search_code STRING, search_city STRING"),
    "currency_rates": _struct("currency STRING, usd_per_unit DECIMAL(10,6)"),
    "excluded_hotels": _struct("name STRING"),
}
