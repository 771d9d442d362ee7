"""Reading KML property catalogues.

A catalogue document holds many ``Placemark`` elements nested in any number
of ``Folder`` levels. Each document row is split into its placemark elements
(placemarks never nest, so each one is a self-contained XML fragment), and
each fragment is decoded with ``from_xml`` against a declared schema. The
values of ``ExtendedData/Data/value`` keep their document order and an empty
or missing value keeps its slot, so positions never shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemscope.schemas import PLACEMARK_SCHEMA

KML_NAMESPACE = "http://www.opengis.net/kml/2.2"

# Text in which a tag is no element: comments and character data.
_NO_ELEMENTS = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>"
_ATTRIBUTES = r"""(?:\s(?:[^>"']|"[^"]*"|'[^']*')*+)?"""
# Such text outside placemarks, or one placemark element with its namespace
# prefix, self-closing or up to its own end tag. Possessive loops keep the
# matcher's stack flat on long descriptions.
PLACEMARK_PATTERN = (
    rf"(?s){_NO_ELEMENTS}|<(?:[\w.-]+:)?Placemark(?:\s*/>|{_ATTRIBUTES}(?:(?<=/)>|"
    rf">(?:[^<]++|{_NO_ELEMENTS}|<(?!/(?:[\w.-]+:)?Placemark\s*>))*+</(?:[\w.-]+:)?Placemark\s*>))"
)

XML_OPTIONS = {
    "rowTag": "Placemark", "ignoreSurroundingSpaces": "false", "ignoreNamespace": "true", "mode": "PERMISSIVE",
}


def placemark_fragments(kml_exports: DataFrame) -> DataFrame:
    """One row per placemark in the KML namespace, with its XML text in ``fragment``."""
    bound = rf"""xmlns(?::([\w.-]+))?\s*=\s*["']{KML_NAMESPACE}["']"""
    # The one-row generator keeps both searches out of what runs for each placemark.
    found = F.struct(
        F.regexp_extract_all("kml", F.lit(bound), F.lit(1)).alias("prefixes"),
        F.regexp_extract_all("kml", F.lit(PLACEMARK_PATTERN), F.lit(0)).alias("found"),
    )
    elements = kml_exports.select("doc_id", "exported_at", F.inline(F.array(found))).select(
        "doc_id", "exported_at", "prefixes", F.explode("found").alias("fragment")
    )
    prefix = F.regexp_extract("fragment", r"^<(?:([\w.-]+):)?", 1)
    return elements.where(~F.col("fragment").startswith("<!") & F.array_contains("prefixes", prefix)).drop("prefixes")


def scan_placemarks(kml_exports: DataFrame) -> DataFrame:
    """One row per placemark of every document: doc_id, exported_at, name,
    data_values (ordered Data values, null when empty or missing; no values for
    a placemark without data)."""
    # The one-row generator keeps later filters from copying the parse.
    decoded = placemark_fragments(kml_exports).select(
        "doc_id", "exported_at",
        F.inline(F.array(F.struct(F.from_xml("fragment", PLACEMARK_SCHEMA, XML_OPTIONS).alias("pm")))),
    )
    values = F.transform(F.col("pm.ExtendedData.Data"), lambda d: F.nullif(d["value"], F.lit("")))
    return decoded.select(
        "doc_id",
        "exported_at",
        F.col("pm.name").alias("name"),
        F.coalesce(values, F.array().cast("array<string>")).alias("data_values"),
    )
