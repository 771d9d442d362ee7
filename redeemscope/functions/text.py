"""Text normalisation used to build join keys and typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words kept exactly as written when a city name is re-cased.
CASE_PRESERVED_WORDS = ("by", "JW", "at", "US")

# Length of the phone key; shorter digit strings get this country prefix.
PHONE_KEY_DIGITS = 11
PHONE_KEY_PREFIX = "1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_key(phone: Column | str) -> Column:
    """Digits-only phone key used to link rates to catalogue properties.

    Keeps the first 11 ASCII digits; when there are fewer, puts one ``1`` in
    front, so text without digits gives ``'1'``. A null phone stays null.
    """
    digits = F.substring(F.regexp_replace(_col(phone), "[^0-9]", ""), 1, PHONE_KEY_DIGITS)
    return F.when(_col(phone).isNull(), F.lit(None).cast("string")).when(
        F.length(digits) < PHONE_KEY_DIGITS, F.concat(F.lit(PHONE_KEY_PREFIX), digits)
    ).otherwise(digits)


def has_ascii_digit(text: Column | str) -> Column:
    """True when the text holds at least one ASCII digit (null for null)."""
    return _col(text).rlike("[0-9]")


def city_key(city: Column | str, keep_words=CASE_PRESERVED_WORDS) -> Column:
    """Normalised city name used as a grouping key.

    Hyphens become spaces, the text is split on Unicode white space with empty
    pieces dropped, and each word is capitalised (first character upper case,
    the rest lower case) unless it is exactly one of ``keep_words``. Words are
    joined by single spaces. A null city stays null.
    """
    words = F.filter(
        F.split(F.translate(_col(city), "-", " "), r"(?U)\s+"), lambda w: w != F.lit("")
    )
    keep = F.array(*[F.lit(w) for w in keep_words])
    cased = F.transform(
        words,
        lambda w: F.when(F.array_contains(keep, w), w).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
        ),
    )
    return F.when(_col(city).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(cased, " ")
    )


def street_number(first_line: Column | str) -> Column:
    """First white-space separated token of an address line, numeric or not.

    A line with no token gives null.
    """
    token = F.regexp_extract(_col(first_line), r"(?U)^\s*(\S+)", 1)
    return F.nullif(token, F.lit(""))


def rate_label(description: Column | str) -> Column:
    """Text before the first comma or line feed, untrimmed.

    A carriage return before the first line feed stays, so ``'Flexible
    Rate\\r\\nKing'`` gives ``'Flexible Rate\\r'``.
    """
    return F.substring_index(F.substring_index(_col(description), ",", 1), "\n", 1)


def parse_category(text: Column | str) -> Column:
    """Award category: a decimal number, surrounding white space allowed,
    truncated toward zero; null when the text is not a number."""
    whole = F.regexp_extract(_col(text), r"(?U)^\s*([+-]?[0-9]*)(?:(?<=[0-9])\.?|\.(?=[0-9]))[0-9]*\s*$", 1)
    shaped = _col(text).rlike(r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$")
    return F.when(shaped, F.when(whole.rlike("[0-9]"), whole).otherwise("0").try_cast("int"))


def parse_coordinate(text: Column | str) -> Column:
    """A decimal number, surrounding white space allowed; null for other text."""
    number = F.regexp_extract(_col(text), r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$", 1)
    return F.nullif(number, F.lit("")).try_cast("double")


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each as its length in bytes and its text, or ``-``
    if it is null, so that no two different rows read alike."""
    texts = [field.cast("string") for field in fields]
    sized = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*sized), 256)
