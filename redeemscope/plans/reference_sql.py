"""Reference SQL for the jobs, written for DuckDB over the input tables
registered as views under their own names.

The statements restate each job's result independently of the Spark code and
are used by the test suite to check the jobs. They are not used at run time.
Money is kept exact with DuckDB decimals; half-even rounding of a quotient
is done on exact integers (``_half_even_div``) because DuckDB divides
decimals in floating point.
"""

from __future__ import annotations

# Java's Unicode white space class, written for RE2.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _half_even_div(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half to even (both non-negative integers)."""
    q = f"(({num}) // ({den}))"
    r = f"(({num}) - {q} * ({den}))"
    return (
        f"(CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) "
        f"THEN {q} + 1 ELSE {q} END)"
    )


def _cents_per_point(amount: str, points: str) -> str:
    """Half-even cents per point of a money amount (scale <= 4), as a double."""
    units = f"CAST(round(({amount}) * 10000) AS HUGEINT)"
    return (
        f"(CASE WHEN ({amount}) IS NULL OR ({points}) IS NULL OR ({points}) <= 0 THEN NULL "
        f"ELSE CAST({_half_even_div(units, f'CAST({points} AS HUGEINT)')} AS DOUBLE) / 100 END)"
    )


def _mean_cents(total: str, count: str) -> str:
    """Half-even mean to cents of a DECIMAL(.,4) sum over a count, as DECIMAL(18,2)."""
    units = f"CAST(round(({total}) * 10000) AS HUGEINT)"
    return (
        f"(CASE WHEN ({count}) = 0 THEN NULL ELSE CAST("
        f"CAST({_half_even_div(units, f'100 * CAST({count} AS HUGEINT)')} AS DECIMAL(38,0)) / 100"
        f" AS DECIMAL(18,2)) END)"
    )


PHONE_KEY_SQL = (
    "CASE WHEN {p} IS NULL THEN NULL "
    "WHEN length(left(regexp_replace({p}, '[^0-9]', '', 'g'), 11)) < 11 "
    "THEN '1' || left(regexp_replace({p}, '[^0-9]', '', 'g'), 11) "
    "ELSE left(regexp_replace({p}, '[^0-9]', '', 'g'), 11) END"
)

CITY_KEY_SQL = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
    "list_filter(regexp_split_to_array(replace({c}, '-', ' '), '" + _WS + "'), lambda x: x <> ''), "
    "lambda w: CASE WHEN w IN ('by', 'JW', 'at', 'US') THEN w "
    "ELSE upper(substring(w, 1, 1)) || lower(substring(w, 2)) END), ' ') END"
)

_RATE_COLS = (
    "search_code, name, chain_code, lon, lat, street_num, street, zip_code, city, country, state, "
    "phone_number, check_in_date, rate_type, room, beds, bed_type, currency, base, total"
)

# Common table expressions of the rates side, from the flat export to the
# per-region hotel summary.
RATES_CTES = f"""
eligible AS (
  SELECT DISTINCT {_RATE_COLS} FROM rate_quotes
  WHERE rate_type = 'Flexible Rate' AND country IN ('US', 'CA')
),
normalized AS (
  SELECT e.*, r.search_city,
         CAST(e.total * COALESCE(c.usd_per_unit, 1) AS DECIMAL(18,4)) AS adj_total,
         {CITY_KEY_SQL.replace('{c}', 'e.city')} AS city_key,
         {PHONE_KEY_SQL.replace('{p}', 'e.phone_number')} AS phone_key
  FROM eligible e
  LEFT JOIN search_regions r ON e.search_code = r.search_code
  LEFT JOIN currency_rates c ON e.currency = c.currency
),
minima AS (
  SELECT search_city, city_key, chain_code, phone_key, check_in_date, min(adj_total) AS min_total
  FROM normalized
  WHERE search_city IS NOT NULL AND city_key IS NOT NULL AND chain_code IS NOT NULL
    AND phone_key IS NOT NULL AND check_in_date IS NOT NULL
  GROUP BY ALL
),
stats AS (
  SELECT chain_code, phone_key, count(*) AS n,
         CAST(avg(min_total) AS DOUBLE) AS mean,
         CASE WHEN count(*) > 1 THEN stddev_samp(CAST(min_total AS DOUBLE)) END AS std,
         quantile_cont(CAST(min_total AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(min_total AS DOUBLE), 0.75) AS q3
  FROM minima WHERE min_total IS NOT NULL GROUP BY ALL
),
fenced AS (
  SELECT *, mean - 1.5 * (q3 - q1) AS w_min, mean + 1.5 * (q3 - q1) AS w_max FROM stats
),
flagged AS (
  SELECT m.*, f.mean, f.std, f.w_max,
         CASE WHEN CAST(m.min_total AS DOUBLE) > f.w_max THEN 1 ELSE 0 END AS is_outlier_iqr,
         CASE WHEN CAST(m.min_total AS DOUBLE) > f.mean + 3 * f.std THEN 1 ELSE 0 END AS is_outlier_sigma
  FROM minima m LEFT JOIN fenced f ON m.chain_code = f.chain_code AND m.phone_key = f.phone_key
),
kept AS (
  SELECT search_city, city_key, chain_code, phone_key, check_in_date, min_total
  FROM flagged WHERE NOT (is_outlier_iqr = 1 AND is_outlier_sigma = 1)
),
coverage AS (
  SELECT search_city, city_key, chain_code, phone_key, count(DISTINCT check_in_date) AS num_dates
  FROM kept GROUP BY ALL
),
averages AS (
  SELECT chain_code, phone_key, {_mean_cents('sum(min_total)', 'count(min_total)')} AS avg_min_rate
  FROM kept GROUP BY ALL
),
summary AS (
  SELECT c.*, a.avg_min_rate FROM coverage c
  JOIN averages a ON c.chain_code = a.chain_code AND c.phone_key = a.phone_key
)"""

ELIGIBLE_RATES_SQL = f"WITH {RATES_CTES} SELECT * FROM eligible"
NORMALIZED_RATES_SQL = f"WITH {RATES_CTES} SELECT * FROM normalized"
CHEAPEST_NIGHTLY_RATE_SQL = f"WITH {RATES_CTES} SELECT * FROM minima"
RATE_STATISTICS_SQL = f"WITH {RATES_CTES} SELECT chain_code, phone_key, n, mean, std, q1, q3, w_min, w_max FROM fenced"
FLAG_RATE_OUTLIERS_SQL = f"WITH {RATES_CTES} SELECT * FROM flagged"
KEPT_NIGHTLY_RATES_SQL = f"WITH {RATES_CTES} SELECT * FROM kept"
DATE_COVERAGE_SQL = f"WITH {RATES_CTES} SELECT * FROM coverage"
AVERAGE_NIGHTLY_RATE_SQL = f"WITH {RATES_CTES} SELECT * FROM averages"
HOTEL_RATE_SUMMARY_SQL = f"WITH {RATES_CTES} SELECT * FROM summary"


def _xml_text(expr: str) -> str:
    """Text of an XML element body: CDATA unwrapped, or entities decoded."""
    decoded = expr
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        decoded = f"replace({decoded}, '{ent}', '{ch}')"
    return (
        f"(CASE WHEN regexp_matches({expr}, '(?s)^<!\\[CDATA\\[.*\\]\\]>$') "
        f"THEN regexp_extract({expr}, '(?s)^<!\\[CDATA\\[(.*)\\]\\]>$', 1) ELSE {decoded} END)"
    )


_DATA_VALUE = (
    "lambda d: CASE WHEN regexp_matches(d, '(?s)<value>(.*?)</value>') "
    "THEN nullif(" + _xml_text("regexp_extract(d, '(?s)<value>(.*?)</value>', 1)") + ", '') END"
)

_PROPERTY_FIELDS = [
    ("brand", 0), ("hotel_id", 1), ("lon", 2), ("lat", 3), ("category", 4), ("website_url", 6),
    ("localization", 9), ("property_type", 10), ("address", 11), ("city", 12), ("postal_code", 13),
    ("country", 14), ("phone_number", 15), ("rating", 16), ("reviews", 17), ("state", 18),
    ("description", 20),
]


def _field(column: str, pos: int) -> str:
    v = f"list_extract(data_values, {pos + 1})"
    if column in ("lon", "lat"):
        v = f"TRY_CAST({v} AS DOUBLE)"
    elif column == "category":
        n = f"TRY_CAST(trim({v}) AS DECIMAL(38,10))"
        v = f"(CASE WHEN abs({n}) < 2147483648 THEN CAST(trunc({n}) AS INTEGER) END)"
    return f"{v} AS {column}"


_PROPERTY_COLS = (
    "name, brand, hotel_id, lon, lat, category, website_url, localization, property_type, address, "
    "city, postal_code, country, phone_number, rating, reviews, state, description, "
    "off_peak_points, standard_points, peak_points, chain_code, exported_at"
)

# Common table expressions of the catalogue side, from KML text to the
# current properties with their phone key.
PROPERTIES_CTES = f"""
placemark_fragments AS (
  SELECT doc_id, exported_at,
         unnest(regexp_extract_all(kml, '(?s)<Placemark(?:\\s[^>]*)?>.*?</Placemark>')) AS frag
  FROM kml_exports
),
placemarks AS (
  SELECT doc_id, exported_at,
         CASE WHEN regexp_matches(frag, '(?s)<name>.*?</name>')
              THEN {_xml_text("regexp_extract(frag, '(?s)<name>(.*?)</name>', 1)")} END AS name,
         list_transform(regexp_extract_all(frag, '(?s)<Data\\b[^>]*?(?:/>|>.*?</Data>)'), {_DATA_VALUE}) AS data_values
  FROM placemark_fragments
),
fields AS (
  SELECT name, {", ".join(_field(c, p) for c, p in _PROPERTY_FIELDS)}, doc_id, exported_at
  FROM placemarks
),
properties AS (
  SELECT f.name, f.brand, f.hotel_id, f.lon, f.lat, f.category, f.website_url, f.localization,
         f.property_type, f.address, f.city, f.postal_code, f.country, f.phone_number, f.rating,
         f.reviews, f.state, f.description, a.off_peak_points, a.standard_points, a.peak_points,
         b.chain_code, f.exported_at
  FROM fields f
  LEFT JOIN award_chart a ON f.category = a.category
  LEFT JOIN brand_chains b ON f.brand = b.brand
  WHERE f.country IN ('USA', 'Canada')
),
current_properties AS (
  SELECT DISTINCT {_PROPERTY_COLS} FROM properties p
  WHERE p.hotel_id IS NULL
     OR p.exported_at = (SELECT max(q.exported_at) FROM properties q WHERE q.hotel_id = p.hotel_id)
),
nprops AS (
  SELECT *, {PHONE_KEY_SQL.replace('{p}', 'phone_number')} AS phone_key
  FROM current_properties WHERE phone_number IS NOT NULL
)"""

VALUATION_CTES = f"""
linked AS (
  SELECT s.search_city, s.city_key, s.chain_code, s.phone_key, s.num_dates, s.avg_min_rate,
         p.name, p.brand, p.hotel_id, p.category, p.standard_points, p.off_peak_points,
         p.peak_points, p.city AS property_city
  FROM summary s LEFT JOIN nprops p ON s.chain_code = p.chain_code AND s.phone_key = p.phone_key
),
valued AS (
  SELECT * FROM (
    SELECT *, {_cents_per_point('avg_min_rate', 'standard_points')} AS value,
           CASE WHEN num_dates BETWEEN 20 AND 25 THEN 'High'
                WHEN num_dates BETWEEN 8 AND 19 THEN 'Medium' ELSE 'Low' END AS confidence
    FROM linked) WHERE value IS NOT NULL
),
report AS (
  SELECT name AS "Hotel", search_city AS "Region", property_city AS "City/Town", brand AS "Brand",
         category AS "Category", standard_points AS "Standard Points", value AS "Average Value (cpp)",
         confidence AS "Confidence"
  FROM valued WHERE name IS NULL OR name NOT IN (SELECT name FROM excluded_hotels)
),
nightly AS (
  SELECT k.search_city, k.city_key, k.chain_code, k.phone_key, k.check_in_date, p.hotel_id, k.min_total,
         {_cents_per_point('k.min_total', 'p.standard_points')} AS night_value
  FROM kept k JOIN nprops p ON k.chain_code = p.chain_code AND k.phone_key = p.phone_key
  WHERE k.min_total IS NOT NULL AND p.standard_points > 0
)"""

_ALL = f"WITH {RATES_CTES},{PROPERTIES_CTES},{VALUATION_CTES}"

SCAN_PLACEMARKS_SQL = f"WITH {PROPERTIES_CTES} SELECT doc_id, exported_at, name, data_values FROM placemarks"
PROJECT_PROPERTY_FIELDS_SQL = f"WITH {PROPERTIES_CTES} SELECT * EXCLUDE (exported_at) FROM fields"
BUILD_PROPERTIES_SQL = f"WITH {PROPERTIES_CTES} SELECT * FROM properties"
MERGE_PROPERTIES_SQL = f"WITH {PROPERTIES_CTES} SELECT * FROM current_properties"
NORMALIZED_PROPERTIES_SQL = f"WITH {PROPERTIES_CTES} SELECT * FROM nprops"
LINKED_RATES_SQL = f"{_ALL} SELECT * FROM linked"
VALUED_HOTELS_SQL = f"{_ALL} SELECT * FROM valued"
OVERALL_VALUE_SQL = f"{_ALL} SELECT avg(value) AS overall_value, count(*) AS valued_rows FROM valued"
AUDIT_DUPLICATE_LINKS_SQL = f"""{_ALL}
SELECT name, chain_code, phone_key, search_city, city_key, hotel_id FROM (
  SELECT *, count(*) OVER (PARTITION BY chain_code, phone_key) AS n FROM linked) WHERE n > 1"""
REDEMPTION_REPORT_SQL = f"{_ALL} SELECT * FROM report"
NIGHTLY_VALUE_SQL = f"{_ALL} SELECT * FROM nightly"

VALUE_BY_REGION_SQL = f"""{_ALL}
SELECT search_city, count(*) AS hotels, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value, count(*) FILTER (WHERE confidence = 'High') AS high_confidence
FROM valued GROUP BY search_city"""
VALUE_BY_BRAND_SQL = f"""{_ALL}
SELECT brand, count(*) AS hotels, avg(value) AS mean_value, quantile_cont(value, 0.5) AS median_value
FROM valued GROUP BY brand"""
VALUE_BY_CATEGORY_SQL = f"""{_ALL}
SELECT category, standard_points, count(*) AS hotels, avg(value) AS mean_value,
       avg(CAST(avg_min_rate AS DOUBLE)) AS mean_rate
FROM valued GROUP BY category, standard_points"""
VALUE_BY_AWARD_TIER_SQL = f"""{_ALL}
SELECT name, hotel_id, search_city, chain_code, phone_key, avg_min_rate,
       {_cents_per_point('avg_min_rate', 'off_peak_points')} AS value_off_peak,
       {_cents_per_point('avg_min_rate', 'standard_points')} AS value_standard,
       {_cents_per_point('avg_min_rate', 'peak_points')} AS value_peak
FROM valued"""
CONFIDENCE_MIX_BY_REGION_SQL = f"""{_ALL}
SELECT "Region", "Confidence", count(*) AS report_rows FROM report GROUP BY ALL"""
VALUE_PERCENTILE_IN_REGION_SQL = f"""{_ALL}
SELECT "Region", "Hotel", "Average Value (cpp)" AS value,
       CASE WHEN count(*) OVER w = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY "Region" ORDER BY "Average Value (cpp)") - 1)
                 / (count(*) OVER w - 1) END AS pct
FROM report WINDOW w AS (PARTITION BY "Region")"""
BEST_NIGHTS_PER_HOTEL_SQL = f"""{_ALL}
SELECT hotel_id, search_city, city_key, CAST(night_rank AS INTEGER) AS night_rank, check_in_date, night_value FROM (
  SELECT *, row_number() OVER (PARTITION BY hotel_id, search_city, city_key
        ORDER BY night_value DESC, check_in_date, chain_code, phone_key) AS night_rank
  FROM (SELECT DISTINCT hotel_id, search_city, city_key, check_in_date, chain_code, phone_key, night_value
        FROM nightly WHERE hotel_id IS NOT NULL))
WHERE night_rank <= 3"""
BEST_HOTEL_PER_REGION_NIGHT_SQL = f"""{_ALL}
SELECT DISTINCT search_city, check_in_date, hotel_id, chain_code, phone_key, night_value FROM (
  SELECT *, max(night_value) OVER (PARTITION BY search_city, check_in_date) AS best FROM nightly)
WHERE night_value = best"""
MONTHLY_RATE_TREND_SQL = f"""WITH {RATES_CTES}
SELECT chain_code, phone_key, CAST(date_trunc('month', check_in_date) AS DATE) AS check_in_month,
       count(*) AS nights, {_mean_cents('sum(min_total)', 'count(min_total)')} AS avg_rate,
       min(min_total) AS min_rate, max(min_total) AS max_rate
FROM kept WHERE min_total IS NOT NULL GROUP BY ALL"""
COVERAGE_BY_MONTH_SQL = f"""WITH {RATES_CTES}
SELECT search_city, CAST(date_trunc('month', check_in_date) AS DATE) AS check_in_month,
       count(DISTINCT (chain_code, phone_key)) AS hotels,
       count(DISTINCT (chain_code, phone_key, check_in_date)) AS hotel_nights,
       count(DISTINCT check_in_date) AS dates
FROM minima GROUP BY ALL"""
FLEXIBLE_RATE_PREMIUM_SQL = f"""WITH
anytype AS (
  SELECT DISTINCT {_RATE_COLS} FROM rate_quotes WHERE country IN ('US', 'CA')
),
norm AS (
  SELECT e.*, r.search_city,
         CAST(e.total * COALESCE(c.usd_per_unit, 1) AS DECIMAL(18,4)) AS adj_total,
         {CITY_KEY_SQL.replace('{c}', 'e.city')} AS city_key,
         {PHONE_KEY_SQL.replace('{p}', 'e.phone_number')} AS phone_key
  FROM anytype e
  LEFT JOIN search_regions r ON e.search_code = r.search_code
  LEFT JOIN currency_rates c ON e.currency = c.currency
),
agg AS (
  SELECT search_city, city_key, chain_code, phone_key, check_in_date,
         min(adj_total) FILTER (WHERE rate_type = 'Flexible Rate') AS flex_min,
         min(adj_total) FILTER (WHERE rate_type IS NOT NULL AND rate_type <> 'Flexible Rate') AS other_min
  FROM norm
  WHERE search_city IS NOT NULL AND city_key IS NOT NULL AND chain_code IS NOT NULL
    AND phone_key IS NOT NULL AND check_in_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, CAST(flex_min AS DOUBLE) / CAST(other_min AS DOUBLE) - 1 AS premium
FROM agg WHERE flex_min IS NOT NULL AND other_min IS NOT NULL AND other_min > 0"""
RATE_TYPE_MIX_SQL = f"""WITH d AS (SELECT DISTINCT {_RATE_COLS} FROM rate_quotes),
c AS (SELECT search_code, rate_type, count(*) AS offers FROM d GROUP BY ALL)
SELECT *, offers / sum(offers) OVER (PARTITION BY search_code) AS share FROM c"""
CURRENCY_MIX_SQL = f"""WITH {RATES_CTES}
SELECT n.country, n.currency, count(*) AS offers,
       bool_or(c.currency IS NOT NULL) AS converted,
       CAST(sum(n.adj_total) AS DECIMAL(38,4)) AS total_usd
FROM normalized n LEFT JOIN currency_rates c ON n.currency = c.currency GROUP BY ALL"""
MULTI_REGION_HOTELS_SQL = f"""WITH {RATES_CTES}
SELECT chain_code, phone_key, count(DISTINCT search_city) AS regions,
       list_sort(list_distinct(list(search_city))) AS region_list
FROM kept GROUP BY ALL HAVING count(DISTINCT search_city) > 1"""
UNMATCHED_RATE_HOTELS_SQL = f"""{_ALL},
unmatched AS (
  SELECT * FROM summary s WHERE NOT EXISTS (
    SELECT 1 FROM nprops p WHERE p.chain_code = s.chain_code AND p.phone_key = s.phone_key)
),
nm AS (
  SELECT chain_code, phone_key, min(name) AS name FROM normalized WHERE name IS NOT NULL GROUP BY ALL
)
SELECT u.chain_code, u.phone_key, count(DISTINCT u.search_city) AS regions, sum(u.num_dates) AS nights,
       any_value(nm.name) AS name
FROM unmatched u LEFT JOIN nm ON u.chain_code = nm.chain_code AND u.phone_key = nm.phone_key
GROUP BY u.chain_code, u.phone_key"""
PROPERTIES_WITHOUT_RATES_SQL = f"""{_ALL}
SELECT hotel_id, name, brand, chain_code, city, country, category, phone_key FROM nprops p
WHERE NOT EXISTS (SELECT 1 FROM minima m WHERE m.chain_code = p.chain_code AND m.phone_key = p.phone_key)"""
CATALOGUE_KEY_COLLISIONS_SQL = f"""WITH {PROPERTIES_CTES},
ph AS (
  SELECT chain_code, phone_key, hotel_id, min(name) AS name FROM nprops
  WHERE chain_code IS NOT NULL AND hotel_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY chain_code, phone_key) AS properties FROM ph)
WHERE properties > 1"""
TABLE_PROFILE_SQL = """
SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type, non_null, row_count FROM (
  SELECT unnest([
    {'column_name': 'search_code', 'ordinal': 1, 'data_type': 'string', 'non_null': count(search_code)},
    {'column_name': 'name', 'ordinal': 2, 'data_type': 'string', 'non_null': count(name)},
    {'column_name': 'chain_code', 'ordinal': 3, 'data_type': 'string', 'non_null': count(chain_code)},
    {'column_name': 'lon', 'ordinal': 4, 'data_type': 'double', 'non_null': count(lon)},
    {'column_name': 'lat', 'ordinal': 5, 'data_type': 'double', 'non_null': count(lat)},
    {'column_name': 'street_num', 'ordinal': 6, 'data_type': 'string', 'non_null': count(street_num)},
    {'column_name': 'street', 'ordinal': 7, 'data_type': 'string', 'non_null': count(street)},
    {'column_name': 'zip_code', 'ordinal': 8, 'data_type': 'string', 'non_null': count(zip_code)},
    {'column_name': 'city', 'ordinal': 9, 'data_type': 'string', 'non_null': count(city)},
    {'column_name': 'country', 'ordinal': 10, 'data_type': 'string', 'non_null': count(country)},
    {'column_name': 'state', 'ordinal': 11, 'data_type': 'string', 'non_null': count(state)},
    {'column_name': 'phone_number', 'ordinal': 12, 'data_type': 'string', 'non_null': count(phone_number)},
    {'column_name': 'check_in_date', 'ordinal': 13, 'data_type': 'date', 'non_null': count(check_in_date)},
    {'column_name': 'rate_type', 'ordinal': 14, 'data_type': 'string', 'non_null': count(rate_type)},
    {'column_name': 'room', 'ordinal': 15, 'data_type': 'string', 'non_null': count(room)},
    {'column_name': 'beds', 'ordinal': 16, 'data_type': 'int', 'non_null': count(beds)},
    {'column_name': 'bed_type', 'ordinal': 17, 'data_type': 'string', 'non_null': count(bed_type)},
    {'column_name': 'currency', 'ordinal': 18, 'data_type': 'string', 'non_null': count(currency)},
    {'column_name': 'base', 'ordinal': 19, 'data_type': 'decimal(12,2)', 'non_null': count(base)},
    {'column_name': 'total', 'ordinal': 20, 'data_type': 'decimal(12,2)', 'non_null': count(total)}
  ], recursive := true), count(*) AS row_count
  FROM rate_quotes
)"""
VALIDATE_RATE_QUOTES_SQL = f"""
SELECT * FROM (
  SELECT q.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM search_regions r WHERE r.search_code = q.search_code) THEN 'unknown_search_code'
    WHEN q.city IS NULL OR regexp_matches(q.city, '^{_WS[:-1]}*$') THEN 'missing_city'
    WHEN q.chain_code IS NULL THEN 'missing_chain'
    WHEN q.phone_number IS NULL OR NOT regexp_matches(q.phone_number, '[0-9]') THEN 'missing_phone'
    WHEN q.check_in_date IS NULL THEN 'missing_date'
    WHEN q.total IS NULL THEN 'missing_total'
    WHEN q.currency IS NULL OR NOT EXISTS (SELECT 1 FROM currency_rates c WHERE c.currency = q.currency)
      THEN 'unknown_currency'
  END AS reason FROM rate_quotes q
) WHERE reason IS NOT NULL"""
VALIDATE_PLACEMARKS_SQL = f"""WITH {PROPERTIES_CTES}
SELECT doc_id, hotel_id, name, reason FROM (
  SELECT f.*, CASE
    WHEN hotel_id IS NULL THEN 'missing_hotel_id'
    WHEN category IS NULL THEN 'bad_category'
    WHEN NOT EXISTS (SELECT 1 FROM award_chart a WHERE a.category = f.category) THEN 'no_award_points'
    WHEN brand IS NULL OR NOT EXISTS (SELECT 1 FROM brand_chains b WHERE b.brand = f.brand) THEN 'unknown_brand'
    WHEN phone_number IS NULL OR NOT regexp_matches(phone_number, '[0-9]') THEN 'missing_phone'
    WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) OR lon < -180 OR lon > 180
      OR lat < -90 OR lat > 90 THEN 'bad_coordinates'
  END AS reason FROM fields f
) WHERE reason IS NOT NULL"""

# Common table expressions of the response side.
RESPONSES_CTES = """
scanned_all AS (
  SELECT *, CASE
      WHEN body IS NULL THEN 'null'
      WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'corrupt'
      WHEN json_exists(body, '$.errors') THEN 'errors'
      WHEN json_type(body::JSON, '$.data') = 'ARRAY' THEN 'data'
      ELSE 'corrupt' END AS status
  FROM offer_responses
),
scanned AS (
  SELECT DISTINCT ON (response_id) * FROM scanned_all
),
hotels AS (
  SELECT response_id, search_code, unnest(from_json(json_extract(body, '$.data'), '["JSON"]')) AS h
  FROM scanned_all WHERE status = 'data'
),
offers AS (
  SELECT response_id, search_code, h, unnest(from_json(json_extract(h, '$.offers'), '["JSON"]')) AS o
  FROM hotels
),
flat AS (
  SELECT search_code,
         json_extract_string(h, '$.hotel.name') AS name,
         json_extract_string(h, '$.hotel.chainCode') AS chain_code,
         TRY_CAST(json_extract_string(h, '$.hotel.longitude') AS DOUBLE) AS lon,
         TRY_CAST(json_extract_string(h, '$.hotel.latitude') AS DOUBLE) AS lat,
         nullif(regexp_extract(json_extract_string(h, '$.hotel.address.lines[0]'), '^\\s*(\\S+)', 1), '') AS street_num,
         json_extract_string(h, '$.hotel.address.lines[0]') AS street,
         json_extract_string(h, '$.hotel.address.zip') AS zip_code,
         json_extract_string(h, '$.hotel.address.city') AS city,
         json_extract_string(h, '$.hotel.address.country') AS country,
         json_extract_string(h, '$.hotel.address.state') AS state,
         json_extract_string(h, '$.hotel.contact.phone') AS phone_number,
         TRY_CAST(json_extract_string(o, '$.checkInDate') AS DATE) AS check_in_date,
         split_part(split_part(json_extract_string(o, '$.room.description.text'), ',', 1), chr(10), 1) AS rate_type,
         json_extract_string(o, '$.room.typeEstimated.category') AS room,
         TRY_CAST(json_extract_string(o, '$.room.typeEstimated.beds') AS INTEGER) AS beds,
         json_extract_string(o, '$.room.typeEstimated.bedType') AS bed_type,
         json_extract_string(o, '$.price.currency') AS currency,
         TRY_CAST(json_extract_string(o, '$.price.base') AS DECIMAL(12,2)) AS base,
         TRY_CAST(json_extract_string(o, '$.price.total') AS DECIMAL(12,2)) AS total,
         response_id
  FROM offers
),
built_rates AS (
  SELECT DISTINCT * EXCLUDE (response_id) FROM flat
  WHERE rate_type = 'Flexible Rate' AND country IN ('US', 'CA')
),
rejected AS (
  SELECT response_id, search_code, check_in, http_status, status AS reason,
         CASE WHEN status = 'errors' THEN json_extract_string(body, '$.errors[0].status') END AS error_status,
         CASE WHEN status = 'errors' THEN json_extract_string(body, '$.errors[0].title') END AS error_title
  FROM scanned WHERE status <> 'data'
)"""

SCAN_OFFER_RESPONSES_SQL = f"""WITH {RESPONSES_CTES}
SELECT response_id, search_code, check_in, fetched_at, landed_at, status,
       CASE WHEN status = 'data' THEN CAST(json_array_length(body, '$.data') AS INTEGER) END AS hotel_count,
       CASE WHEN status = 'data' THEN CAST(coalesce(list_sum(list_transform(
            from_json(json_extract(body, '$.data'), '["JSON"]'),
            lambda h: coalesce(json_array_length(h, '$.offers'), 0))), 0) AS INTEGER) END AS offer_count
FROM scanned"""
FLATTEN_OFFERS_SQL = f"WITH {RESPONSES_CTES} SELECT * FROM flat"
BUILD_RATES_SQL = f"WITH {RESPONSES_CTES} SELECT * FROM built_rates"
REJECTED_RESPONSES_SQL = f"WITH {RESPONSES_CTES} SELECT * FROM rejected"
RESPONSE_ERROR_SUMMARY_SQL = f"""WITH {RESPONSES_CTES}
SELECT search_code, reason, error_status, count(*) AS responses,
       min(check_in) AS first_check_in, max(check_in) AS last_check_in
FROM rejected GROUP BY ALL"""
REDELIVERED_RESPONSES_SQL = """
SELECT response_id, any_value(search_code) AS search_code, any_value(check_in) AS check_in, count(*) AS copies
FROM offer_responses GROUP BY response_id HAVING count(*) > 1"""
LATE_RESPONSES_SQL = """
SELECT DISTINCT response_id, search_code, check_in, fetched_at, landed_at,
       CAST(floor(epoch_us(landed_at - fetched_at) / 1000000) AS BIGINT) AS lag_seconds
FROM offer_responses WHERE landed_at - fetched_at > INTERVAL 1 DAY"""
OFFERS_PER_SEARCH_SQL = f"""WITH {RESPONSES_CTES},
elig AS (
  SELECT response_id, count(*) AS eligible FROM (
    SELECT f.* FROM flat f) WHERE rate_type = 'Flexible Rate' AND country IN ('US', 'CA')
  GROUP BY response_id
),
copies AS (SELECT response_id, count(*) AS n FROM offer_responses GROUP BY response_id)
SELECT s.response_id, s.search_code, s.check_in, s.fetched_at,
       CAST(json_array_length(s.body, '$.data') AS INTEGER) AS hotels,
       CAST(coalesce(list_sum(list_transform(from_json(json_extract(s.body, '$.data'), '["JSON"]'),
            lambda h: coalesce(json_array_length(h, '$.offers'), 0))), 0) AS INTEGER) AS offers,
       CAST(coalesce(e.eligible, 0) / c.n AS BIGINT) AS eligible
FROM scanned s JOIN copies c ON s.response_id = c.response_id
LEFT JOIN elig e ON s.response_id = e.response_id
WHERE s.status = 'data'"""
MISSING_SEARCH_RESULTS_SQL = f"""WITH {RESPONSES_CTES},
grid AS (
  SELECT r.search_code, d.check_in FROM search_regions r,
       (SELECT DISTINCT check_in FROM offer_responses) d
),
att AS (
  SELECT search_code, check_in, count(DISTINCT response_id) AS attempts,
         bool_or(status = 'data') AS has_data,
         arg_max(status, (fetched_at, response_id)) AS last_status
  FROM scanned GROUP BY ALL
)
SELECT g.search_code, g.check_in, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM grid g LEFT JOIN att a ON g.search_code = a.search_code AND g.check_in = a.check_in
WHERE NOT coalesce(a.has_data, false)"""

_ATTEMPT = "(fetched_at, response_id)"

REFETCH_PRICE_CHANGES_SQL = f"""WITH {RESPONSES_CTES},
pairs AS (
  SELECT search_code, check_in, arg_min(response_id, {_ATTEMPT}) AS first_response_id,
         arg_max(response_id, {_ATTEMPT}) AS last_response_id
  FROM scanned WHERE status = 'data' GROUP BY ALL HAVING count(DISTINCT response_id) >= 2
),
mins AS (
  SELECT response_id, chain_code, phone_key, min(adj_total) AS m FROM (
    SELECT f.response_id, f.chain_code, {PHONE_KEY_SQL.replace('{p}', 'f.phone_number')} AS phone_key,
           CAST(f.total * COALESCE(c.usd_per_unit, 1) AS DECIMAL(18,4)) AS adj_total
    FROM flat f LEFT JOIN currency_rates c ON f.currency = c.currency
    WHERE f.rate_type = 'Flexible Rate' AND f.country IN ('US', 'CA'))
  WHERE chain_code IS NOT NULL AND phone_key IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT p.*, m.chain_code, m.phone_key, m.m FROM pairs p JOIN mins m ON m.response_id = p.first_response_id),
lasts AS (SELECT p.*, m.chain_code, m.phone_key, m.m FROM pairs p JOIN mins m ON m.response_id = p.last_response_id)
SELECT coalesce(a.search_code, b.search_code) AS search_code, coalesce(a.check_in, b.check_in) AS check_in,
       coalesce(a.chain_code, b.chain_code) AS chain_code, coalesce(a.phone_key, b.phone_key) AS phone_key,
       coalesce(a.first_response_id, b.first_response_id) AS first_response_id,
       coalesce(a.last_response_id, b.last_response_id) AS last_response_id,
       a.m AS first_min, b.m AS last_min, CAST(b.m - a.m AS DECIMAL(18,4)) AS change
FROM firsts a FULL OUTER JOIN lasts b
  ON a.search_code = b.search_code AND a.check_in = b.check_in
 AND a.chain_code = b.chain_code AND a.phone_key = b.phone_key"""

UPSERT_LATEST_SEARCHES_SQL = f"""WITH {RESPONSES_CTES},
latest AS (
  SELECT search_code, check_in, arg_max(response_id, {_ATTEMPT}) AS response_id,
         arg_max(fetched_at, {_ATTEMPT}) AS fetched_at
  FROM scanned WHERE status = 'data' GROUP BY ALL
)
SELECT DISTINCT f.* EXCLUDE (response_id), l.response_id, l.fetched_at
FROM flat f JOIN latest l ON f.response_id = l.response_id
WHERE f.rate_type = 'Flexible Rate' AND f.country IN ('US', 'CA')"""

PLAN_RATE_SEARCHES_SQL = """
SELECT CAST(d.draw AS INTEGER) AS draw,
       CAST(DATE '2021-05-01' + CAST(CAST('0x' || left(md5('0:' || d.draw), 8) AS BIGINT) % 245 AS INTEGER) AS DATE) AS check_in,
       c.search_code, 50 AS radius,
       (SELECT list_sort(list_distinct(list(chain_code))) FROM brand_chains) AS chains,
       false AS best_rate_only, 'LIGHT' AS search_view
FROM (SELECT DISTINCT search_code FROM search_regions) c, range(25) d(draw)"""

RATES_CSV_ROUND_TRIP_SQL = f"SELECT {_RATE_COLS} FROM rate_quotes"

_CHANGE_COLS = [c.strip() for c in _PROPERTY_COLS.split(",") if c.strip() not in ("exported_at", "hotel_id")]

PROPERTY_CHANGES_SQL = f"""WITH {PROPERTIES_CTES},
listings AS (
  SELECT hotel_id, exported_at,
         {", ".join(f"list_sort(list_distinct(list({{'v': {c}}}))) AS {c}" for c in _CHANGE_COLS)}
  FROM properties WHERE hotel_id IS NOT NULL GROUP BY hotel_id, exported_at
),
prev AS (
  SELECT *, lag(exported_at) OVER w AS previous_exported_at,
         {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _CHANGE_COLS)}
  FROM listings WINDOW w AS (PARTITION BY hotel_id ORDER BY exported_at)
),
out AS (
  SELECT hotel_id, exported_at, previous_exported_at,
         CASE WHEN previous_exported_at IS NULL THEN 'added' ELSE 'changed' END AS change,
         CASE WHEN previous_exported_at IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
           {", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in sorted(_CHANGE_COLS))}
         ], lambda x: x IS NOT NULL) END AS changed_columns
  FROM prev
)
SELECT * FROM out WHERE change = 'added' OR len(changed_columns) > 0"""

GEO_LINK_CANDIDATES_SQL = f"""{_ALL},
rate_h AS (
  SELECT DISTINCT chain_code, phone_key, name, lon, lat FROM normalized n
  WHERE chain_code IS NOT NULL AND phone_key IS NOT NULL AND name IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM nprops p WHERE p.chain_code = n.chain_code AND p.phone_key = n.phone_key)
),
props AS (
  SELECT DISTINCT hotel_id, name, chain_code, lon, lat FROM current_properties
  WHERE hotel_id IS NOT NULL AND chain_code IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
),
pairs AS (
  SELECT r.chain_code, r.phone_key AS rate_phone_key, r.name AS rate_name, r.lon AS rate_lon, r.lat AS rate_lat,
         p.hotel_id, p.name AS property_name,
         2 * 6371008.8 * asin(least(1, sqrt(
           pow(sin(radians(p.lat - r.lat) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - r.lon) / 2), 2)))) AS distance_m
  FROM rate_h r JOIN props p ON r.chain_code = p.chain_code
)
SELECT * FROM pairs WHERE distance_m <= 500"""

HOTEL_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {RATES_CTES},{PROPERTIES_CTES},
rate_nodes AS (
  SELECT DISTINCT 'R|' || chain_code || '|' || phone_key AS node_id, 'rate' AS kind
  FROM normalized WHERE chain_code IS NOT NULL AND phone_key IS NOT NULL
),
prop_nodes AS (
  SELECT DISTINCT 'P|' || hotel_id AS node_id, 'property' AS kind FROM nprops WHERE hotel_id IS NOT NULL
),
real_nodes AS (SELECT * FROM rate_nodes UNION ALL SELECT * FROM prop_nodes),
half_edges AS (
  SELECT 'P|' || hotel_id AS src, 'R|' || chain_code || '|' || phone_key AS dst FROM nprops
  WHERE hotel_id IS NOT NULL AND chain_code IS NOT NULL
    AND ('R|' || chain_code || '|' || phone_key) IN (SELECT node_id FROM rate_nodes)
  UNION
  SELECT 'P|' || hotel_id, 'N|' || chain_code || '|' || lower(trim(name)) FROM nprops
  WHERE hotel_id IS NOT NULL AND chain_code IS NOT NULL AND name IS NOT NULL
),
edges AS (SELECT src, dst FROM half_edges UNION SELECT dst, src FROM half_edges),
reach(node_id, label) AS (
  SELECT node_id, node_id FROM real_nodes
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node_id
),
labels AS (
  SELECT r.node_id, min(r.label) AS cluster_id FROM reach r JOIN real_nodes n ON r.node_id = n.node_id
  GROUP BY r.node_id
)
SELECT n.node_id, n.kind, l.cluster_id, count(*) OVER (PARTITION BY l.cluster_id) AS cluster_size
FROM real_nodes n JOIN labels l ON n.node_id = l.node_id"""

STREAM_CHEAPEST_NIGHTLY_RATE_SQL = f"""WITH {RESPONSES_CTES},
nb AS (
  SELECT r.search_city, {CITY_KEY_SQL.replace('{c}', 'b.city')} AS city_key, b.chain_code,
         {PHONE_KEY_SQL.replace('{p}', 'b.phone_number')} AS phone_key, b.check_in_date,
         CAST(b.total * COALESCE(c.usd_per_unit, 1) AS DECIMAL(18,4)) AS adj_total
  FROM built_rates b
  LEFT JOIN search_regions r ON b.search_code = r.search_code
  LEFT JOIN currency_rates c ON b.currency = c.currency
)
SELECT search_city, city_key, chain_code, phone_key, check_in_date, min(adj_total) AS min_total
FROM nb
WHERE search_city IS NOT NULL AND city_key IS NOT NULL AND chain_code IS NOT NULL
  AND phone_key IS NOT NULL AND check_in_date IS NOT NULL
GROUP BY ALL"""

STREAM_ERROR_COUNTS_HOURLY_SQL = f"""WITH {RESPONSES_CTES}
SELECT date_trunc('hour', fetched_at) AS window_start, status, count(DISTINCT response_id) AS responses
FROM scanned_all GROUP BY ALL"""

STREAM_REJECTS_BY_REASON_SQL = f"""WITH {RESPONSES_CTES}
SELECT search_code, reason, count(DISTINCT response_id) AS responses FROM rejected GROUP BY ALL"""

_PRICED_PROPERTIES = """priced AS (
  SELECT DISTINCT hotel_id, chain_code, phone_key, standard_points FROM nprops WHERE standard_points > 0
)"""
MONTHLY_VALUE_BY_PROPERTY_SQL = f"""{_ALL}, {_PRICED_PROPERTIES},
trend AS ({MONTHLY_RATE_TREND_SQL}),
valued_months AS (
  SELECT p.*, t.check_in_month, t.nights, t.avg_rate, {_cents_per_point('t.avg_rate', 'p.standard_points')} AS value
  FROM priced p JOIN trend t USING (chain_code, phone_key)
)
SELECT *, 1 + (SELECT count(*) FROM valued_months o WHERE o.hotel_id IS NOT DISTINCT FROM m.hotel_id
  AND o.chain_code = m.chain_code AND o.phone_key = m.phone_key AND o.standard_points = m.standard_points
  AND o.value > m.value) AS month_rank
FROM valued_months m"""

AWARD_REPRICING_IMPACT_SQL = f"""{_ALL},
listed AS (
  SELECT DISTINCT hotel_id, exported_at, chain_code, {PHONE_KEY_SQL.replace('{p}', 'phone_number')} AS phone_key, standard_points
  FROM properties WHERE hotel_id IS NOT NULL AND chain_code IS NOT NULL AND phone_number IS NOT NULL AND standard_points > 0
),
single AS (SELECT * FROM listed QUALIFY count(*) OVER (PARTITION BY hotel_id, exported_at) = 1),
changed AS (
  SELECT n.*, o.standard_points AS old_points FROM single n JOIN single o ON o.hotel_id = n.hotel_id AND o.exported_at =
    (SELECT max(exported_at) FROM single b WHERE b.hotel_id = n.hotel_id AND b.exported_at < n.exported_at)
  WHERE o.standard_points <> n.standard_points
),
priced AS (
  SELECT c.*, a.avg_min_rate, {_cents_per_point('a.avg_min_rate', 'c.old_points')} AS value_before,
         {_cents_per_point('a.avg_min_rate', 'c.standard_points')} AS value_after
  FROM changed c LEFT JOIN averages a USING (chain_code, phone_key)
)
SELECT hotel_id, exported_at, chain_code, phone_key, old_points, standard_points AS new_points, avg_min_rate,
       value_before, value_after, round(value_after - value_before, 2) AS value_change
FROM priced"""

_LANDED_RATES = RATES_CTES.replace("FROM rate_quotes", "FROM built_rates")
VALUE_CHANGES_BETWEEN_RUNS_SQL = f"""WITH earlier AS (
  SELECT DISTINCT search_city, hotel_id, chain_code, phone_key, standard_points, value FROM ({VALUED_HOTELS_SQL})
),
later AS (
  SELECT DISTINCT search_city, hotel_id, chain_code, phone_key, standard_points, value FROM (
    WITH {RESPONSES_CTES}, {_LANDED_RATES},{PROPERTIES_CTES},{VALUATION_CTES} SELECT * FROM valued)
)
SELECT coalesce(e.search_city, l.search_city) AS search_city, coalesce(e.hotel_id, l.hotel_id) AS hotel_id,
       coalesce(e.chain_code, l.chain_code) AS chain_code, coalesce(e.phone_key, l.phone_key) AS phone_key,
       coalesce(e.standard_points, l.standard_points) AS standard_points,
       e.value AS earlier_value, l.value AS later_value, round(l.value - e.value, 2) AS value_change
FROM earlier e FULL JOIN later l ON e.search_city = l.search_city AND e.hotel_id IS NOT DISTINCT FROM l.hotel_id
  AND e.chain_code = l.chain_code AND e.phone_key = l.phone_key AND e.standard_points = l.standard_points"""

BEST_STAY_PER_PROPERTY_SQL = f"""{_ALL}, {_PRICED_PROPERTIES},
night AS (
  SELECT chain_code, phone_key, check_in_date, min(min_total) AS price FROM kept WHERE min_total IS NOT NULL GROUP BY ALL
),
stays AS (
  SELECT f.chain_code, f.phone_key, f.check_in_date AS first_night, k.nights, sum(n.price) AS total
  FROM night f, (SELECT unnest([2, 3, 4, 5, 6, 7]) AS nights) k, night n
  WHERE n.chain_code = f.chain_code AND n.phone_key = f.phone_key
    AND n.check_in_date BETWEEN f.check_in_date AND f.check_in_date + CAST(k.nights - 1 AS INTEGER)
  GROUP BY ALL HAVING count(*) = k.nights
),
best AS (
  SELECT * FROM stays QUALIFY row_number() OVER (PARTITION BY chain_code, phone_key, nights ORDER BY total DESC, first_night) = 1
)
SELECT p.*, b.nights, b.first_night, CAST(b.total AS DECIMAL(18,4)) AS stay_total,
       {_cents_per_point('b.total', '(b.nights * p.standard_points)')} AS stay_value
FROM priced p JOIN best b USING (chain_code, phone_key)"""

_LINKED_PLACES = """JOIN nprops p ON v.chain_code = p.chain_code AND v.phone_key = p.phone_key
    AND v.hotel_id IS NOT DISTINCT FROM p.hotel_id AND v.name IS NOT DISTINCT FROM p.name
    AND v.standard_points = p.standard_points AND v.brand IS NOT DISTINCT FROM p.brand
    AND v.property_city IS NOT DISTINCT FROM p.city
  WHERE v.name IS NULL OR v.name NOT IN (SELECT name FROM excluded_hotels)"""
BEST_CHOICE_HOTELS_SQL = f"""{_ALL},
choices AS (
  SELECT DISTINCT * FROM (
    SELECT v.search_city, v.hotel_id, v.value, v.standard_points, TRY_CAST(trim(p.rating) AS DOUBLE) AS rating
    FROM valued v {_LINKED_PLACES}) WHERE rating IS NOT NULL
)
SELECT * FROM choices c WHERE NOT EXISTS (
  SELECT 1 FROM choices o WHERE o.search_city = c.search_city AND o.value >= c.value
    AND o.standard_points <= c.standard_points AND o.rating >= c.rating
    AND (o.value > c.value OR o.standard_points < c.standard_points OR o.rating > c.rating))"""

BETTER_VALUE_NEARBY_SQL = f"""{_ALL},
places AS (
  SELECT DISTINCT * FROM (SELECT v.search_city, v.hotel_id, p.lon, p.lat, v.value FROM valued v {_LINKED_PLACES})
  WHERE hotel_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
),
pairs AS (
  SELECT a.*, b.hotel_id AS better_hotel_id, b.value AS better_value,
         CASE WHEN b.value IS NOT NULL THEN 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) END AS distance_m
  FROM places a LEFT JOIN places b ON a.search_city = b.search_city AND b.value > a.value AND a.hotel_id <> b.hotel_id
)
SELECT * FROM pairs QUALIFY row_number() OVER (
  PARTITION BY search_city, hotel_id, lon, lat, value ORDER BY distance_m, better_value DESC, better_hotel_id) = 1"""

VALUE_WHEN_FETCHED_SQL = f"""WITH {RESPONSES_CTES},{PROPERTIES_CTES},
prices AS (
  SELECT f.response_id, s.fetched_at, f.chain_code, {PHONE_KEY_SQL.replace('{p}', 'f.phone_number')} AS phone_key,
         f.check_in_date, min(CAST(f.total * COALESCE(c.usd_per_unit, 1) AS DECIMAL(18,4))) AS min_total
  FROM flat f JOIN (SELECT DISTINCT response_id, fetched_at FROM offer_responses) s USING (response_id)
  LEFT JOIN currency_rates c ON f.currency = c.currency
  WHERE f.rate_type = 'Flexible Rate' AND f.country IN ('US', 'CA') AND f.total IS NOT NULL AND f.chain_code IS NOT NULL
    AND f.phone_number IS NOT NULL AND f.check_in_date IS NOT NULL
  GROUP BY ALL
),
catalogue AS (
  SELECT DISTINCT t.fetched_at, p.hotel_id, p.exported_at, p.chain_code, p.standard_points,
         {PHONE_KEY_SQL.replace('{p}', 'p.phone_number')} AS phone_key
  FROM (SELECT DISTINCT fetched_at FROM prices) t JOIN properties p ON p.exported_at <= t.fetched_at
  WHERE p.phone_number IS NOT NULL AND p.standard_points > 0 AND (p.hotel_id IS NULL OR p.exported_at =
    (SELECT max(q.exported_at) FROM properties q WHERE q.hotel_id = p.hotel_id AND q.exported_at <= t.fetched_at))
)
SELECT r.response_id, r.fetched_at, r.chain_code, r.phone_key, r.check_in_date, r.min_total, k.hotel_id, k.exported_at,
       k.standard_points, {_cents_per_point('r.min_total', 'k.standard_points')} AS fetch_value
FROM prices r JOIN catalogue k USING (fetched_at, chain_code, phone_key)"""

STREAM_LATE_DROP_NIGHTLY_MINIMUM_SQL = STREAM_CHEAPEST_NIGHTLY_RATE_SQL.replace("WITH ", """WITH
newest AS (SELECT CAST(landed_at AS DATE) AS landed_on, max(fetched_at) AS newest FROM main.offer_responses GROUP BY ALL),
offer_responses AS (
  SELECT r.* FROM main.offer_responses r WHERE r.fetched_at >= coalesce(
    (SELECT max(n.newest) FROM newest n WHERE n.landed_on < CAST(r.landed_at AS DATE)) - INTERVAL 24 HOUR, r.fetched_at)
),
""", 1)

STREAM_PRICE_DROP_ALERTS_SQL = f"""WITH {RESPONSES_CTES},
prices AS (
  SELECT f.response_id, s.landed_at, s.fetched_at, f.chain_code, {PHONE_KEY_SQL.replace('{p}', 'f.phone_number')} AS phone_key,
         f.check_in_date, min(CAST(f.total * COALESCE(c.usd_per_unit, 1) AS DECIMAL(18,4))) AS price
  FROM flat f JOIN (SELECT DISTINCT response_id, landed_at, fetched_at FROM offer_responses) s USING (response_id)
  LEFT JOIN currency_rates c ON f.currency = c.currency
  WHERE f.rate_type = 'Flexible Rate' AND f.country IN ('US', 'CA') AND f.total > 0 AND f.chain_code IS NOT NULL
    AND f.phone_number IS NOT NULL AND CAST(s.landed_at AS DATE) < f.check_in_date
  GROUP BY ALL
),
counted AS (
  SELECT * FROM prices p WHERE NOT EXISTS (
    SELECT 1 FROM prices o WHERE o.chain_code = p.chain_code AND o.phone_key = p.phone_key AND o.check_in_date = p.check_in_date
      AND (o.landed_at, o.response_id) < (p.landed_at, p.response_id) AND o.fetched_at > p.fetched_at)
)
SELECT response_id, landed_at, chain_code, phone_key, check_in_date, previous AS previous_total, price AS new_total FROM (
  SELECT *, lag(price) OVER (PARTITION BY chain_code, phone_key, check_in_date ORDER BY landed_at, response_id) AS previous
  FROM counted) WHERE 10 * price <= 9 * previous"""
