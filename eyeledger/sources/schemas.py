"""Declared schemas of the landed tables.

Tables are always read with these schemas, never inferred, so a changed
export fails at plan time instead of silently changing types. Money is
``decimal(18,2)``; timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
DT, TS = DateType(), TimestampNTZType()

EXAM_BOOKINGS = _schema(
    ("event_id", L),
    ("registration_date", S),
    ("registration_datetime", S),
    ("exam_datetime", S),
    ("source", S),
    ("status_post", S),
    ("source_cancellation", S),
    ("cancellation_datetime", S),
    ("pos", S),
    ("client_id", S),
    ("client_name", S),
    ("prescription_id", S),
    ("remote_examination", B),
    ("slot_type", S),
    ("exported_at", TS),
)

ORDER_LINES = _schema(
    ("order_date", DT),
    ("order_datetime", TS),
    ("order_number", S),
    ("client_unique_id", S),
    ("product_name", S),
    ("order_is_hto", B),
    ("product_price_gross_in_pln", MONEY),
    ("product_qty", D),
    ("is_glasses", I),
    ("sku", S),
    ("product_category", S),
    ("product_offer", S),
    ("product_conv", S),
    ("product_package", S),
    ("product_coat", S),
    ("product_coat_polarize", S),
    ("product_construction", S),
    ("product_power", S),
    ("product_near_point", S),
    ("product_standard", S),
    ("product_index", S),
    ("order_voucher", S),
    ("sale_team", S),
    ("employee_id", L),
    ("sale_person", S),
    ("coupon_code", S),
    ("prescription_id", S),
)

CUSTOMER_PROFILES = _schema(
    ("unique_id", S),
    ("age", D),
    ("sex", S),
    ("zip", S),
    ("city", S),
    ("customer_type", S),
    ("consent_general", B),
    ("consent_medical", B),
    ("consent_marketing_email", B),
    ("consent_marketing_sms", B),
    ("consent_marketing_personal", B),
    ("orders", S),
    ("orders_amount", MONEY),
    ("orders_frequency", D),
    ("orders_cv", D),
    ("newsletter_subscription_date", TS),
)

FOOTFALL = _schema(("team_name", S), ("visit_date", DT), ("entries", L), ("passing", L))

PHONE_ORDERS = _schema(
    ("phone", S),
    ("order_number", S),
    ("sale_team", S),
    ("revenue", MONEY),
    ("zip", S),
    ("is_returning", B),
    ("city", S),
    ("year", I),
    ("month_name", S),
    ("day", I),
    ("sex", S),
)

AD_CAMPAIGN_DAYS = _schema(
    ("platform", S),
    ("campaign_id", L),
    ("campaign", S),
    ("day", DT),
    ("cost_micros", L),
    ("impressions", L),
    ("clicks", L),
    ("conversions", D),
)

AD_REGION_SPEND = _schema(
    ("platform", S),
    ("campaign_id", L),
    ("region", S),
    ("month", DT),
    ("spend", MONEY),
    ("impressions", L),
    ("clicks", L),
    ("conversions", D),
)

REGION_CITIES = _schema(("platform", S), ("region", S), ("parent_region", S), ("city", S))

SEARCH_TERMS = _schema(("query", S), ("month", DT), ("clicks", L), ("impressions", L), ("position", D))

STORE_REVIEWS = _schema(
    ("store", S),
    ("author", S),
    ("stars", I),
    ("relative_date", S),
    ("text", S),
    ("scraped_at", DT),
)

STORE_DIRECTORY = _schema(
    ("pos_code", S),
    ("city", S),
    ("salon_name", S),
    ("location_type", S),
    ("opened_date", DT),
    ("closed_date", DT),
    ("area", S),
    ("m2", D),
    ("m2_sala", D),
    ("lat", D),
    ("lng", D),
)

ZIP_CENTROIDS = _schema(("zip_prefix", S), ("lat", D), ("lng", D))

SHEET_CELLS = _schema(("workbook_id", L), ("kind", S), ("exported_on", DT), ("row_no", L), ("col_no", L), ("cell", S))

LANDED = {
    "exam_bookings": EXAM_BOOKINGS,
    "order_lines": ORDER_LINES,
    "customer_profiles": CUSTOMER_PROFILES,
    "footfall": FOOTFALL,
    "phone_orders": PHONE_ORDERS,
    "ad_campaign_days": AD_CAMPAIGN_DAYS,
    "ad_region_spend": AD_REGION_SPEND,
    "region_cities": REGION_CITIES,
    "search_terms": SEARCH_TERMS,
    "store_reviews": STORE_REVIEWS,
    "store_directory": STORE_DIRECTORY,
    "zip_centroids": ZIP_CENTROIDS,
    "sheet_cells": SHEET_CELLS,
}

# Typed raw copy of current booking visits (date text parsed once).
EVENTS_RAW = _schema(
    ("event_id", L),
    ("registration_date", DT),
    ("registration_datetime", TS),
    ("exam_datetime", TS),
    ("source", S),
    ("status_post", S),
    ("source_cancellation", S),
    ("cancellation_datetime", TS),
    ("pos", S),
    ("client_id", S),
    ("client_name", S),
    ("prescription_id", S),
    ("remote_examination", B),
)

CITY_MAPPING = _schema(
    ("pos_code", S),
    ("city", S),
    ("salon_name", S),
    ("location_type", S),
    ("opened_date", DT),
    ("closed_date", DT),
)

LOAD_AUDIT = StructType(
    [
        StructField("run_at", TS, True),
        StructField("table_name", S, True),
        StructField("row_count", L, True),
        StructField("min_date", S, True),
        StructField("max_date", S, True),
    ]
)
