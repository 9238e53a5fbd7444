"""Scheduled reports: one function per report, ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the landed tables (``<name>.parquet``).
Each function reads what it needs with declared schemas and calls the
analysis with the default business parameters of :mod:`eyeledger.params`.
The result is lazy; the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eyeledger.params import DEFAULTS, md5_hex
from eyeledger.plans import (
    bookings,
    clusters,
    customers,
    geo,
    graph,
    landing,
    marketing,
    marts,
    persons,
    products,
    exports,
    refresh,
    reviews,
    scopes,
    statistics,
    strategy,
    trends,
    workbooks,
)
from eyeledger.session import run_folder, shared_folder
from eyeledger.sources.schemas import EXAM_BOOKINGS
from eyeledger.sources.tables import Landed, fingerprint, stream_table
from eyeledger.streaming.bookings import KeyedTable, daily_counts_stream, read_counts, upsert_stream


def _landed(spark: SparkSession, data_dir: str) -> Landed:
    return Landed(spark, data_dir)


# ------------------------------------------------------------------ marts


def events_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marts.events_monthly(t.bookings, t.stores)


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marts.sales_monthly(t.lines, t.stores)


def traffic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marts.traffic_monthly(t.footfall, t.stores)


def customers_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customers_city(_landed(spark, data_dir).customers)


def demographics_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marts.demographics_temporal(t.bookings, t.customers, t.stores)


def sales_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marts.sales_demographics(t.lines, t.customers, t.stores)


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marts.product_trends(t.lines, t.stores)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.geo_coverage(_landed(spark, data_dir).customers)


def bookings_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land current typed visits as events_raw (partitioned by exam year) and return the landed rows."""
    return refresh.load_raw_events(_landed(spark, data_dir).bookings, run_folder(spark, "warehouse"))


def sales_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land domestic order lines as sales_raw (partitioned by order year) and return the landed rows."""
    return refresh.load_raw_sales(_landed(spark, data_dir).lines, run_folder(spark, "warehouse"))


def customers_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new and returning customer rows as customers_raw and return the landed rows."""
    return refresh.load_raw_customers(_landed(spark, data_dir).customers, run_folder(spark, "warehouse"))


def store_mapping_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the store key, publish city_mapping with an audit row, return the published rows."""
    return refresh.store_mapping_load(_landed(spark, data_dir).stores, run_folder(spark, "warehouse"))


def full_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every mart and raw copy into a fresh warehouse folder; return the audit rows."""
    t = _landed(spark, data_dir)
    return refresh.full_mart_refresh(
        t.bookings, t.lines, t.customers, t.footfall, t.stores, run_folder(spark, "warehouse")
    )


# ------------------------------------------------------------------ bookings and capacity


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.kpi_summary(t.bookings, t.lines, t.customers)


def kpi_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.kpi_by_city(t.bookings, t.lines, t.customers, t.stores)


def scoped_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return scopes.scoped_kpi_summary(t.bookings, t.lines, t.customers, t.stores)


def booking_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.booking_trends(t.bookings, t.stores)


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.store_summary(t.bookings, t.lines, t.stores)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.source_mix(_landed(spark, data_dir).bookings)


def lead_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.lead_time_distribution(_landed(spark, data_dir).bookings)


def cancellation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.cancellation_chains(_landed(spark, data_dir).bookings)


def returning_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.returning_clients(_landed(spark, data_dir).bookings)


def store_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.store_movement(_landed(spark, data_dir).bookings)


def new_store_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.new_store_impact(t.bookings, t.stores)


def store_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.store_ramp(t.bookings, t.stores)


def format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.format_comparison(t.bookings, t.lines, t.stores)


def time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.time_profile(_landed(spark, data_dir).bookings)


def capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.capacity_utilization(t.bookings, t.stores)


def fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.fill_rate(t.bookings, t.stores)


def booking_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.booking_velocity(t.bookings, t.stores)


def slot_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.slot_outlook(t.bookings, t.stores)


def capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.capacity_alerts(t.bookings, t.stores)


def city_vs_network(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.city_vs_network(t.bookings, t.lines, t.stores)


# ------------------------------------------------------------------ customers


def phone_booking_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.phone_booking_links(t.phone_orders, t.bookings)


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.match_rate(t.phone_orders, t.bookings)


def exam_aov_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.exam_aov_uplift(t.phone_orders, t.bookings)


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.customer_ltv(t.phone_orders, t.bookings)


def booking_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.booking_conversion(t.phone_orders, t.bookings)


def winback_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.winback_audiences(t.phone_orders, t.bookings)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.new_vs_returning(t.bookings, t.lines, t.customers)


def demographic_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.demographic_shift(t.lines, t.customers)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention(_landed(spark, data_dir).lines)


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.order_frequency(_landed(spark, data_dir).customers)


def daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.daily_events(t.bookings, t.customers, t.stores)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.daily_sales(t.lines, t.stores)


# ------------------------------------------------------------------ products


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_ranking(_landed(spark, data_dir).lines)


def product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_velocity(_landed(spark, data_dir).lines)


def premium_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return products.premium_share(t.lines, t.stores)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return products.product_mix(t.lines, t.customers)


def ticket_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.ticket_waterfall(_landed(spark, data_dir).lines)


def space_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return products.space_productivity(t.lines, t.bookings, t.stores)


# ------------------------------------------------------------------ geography


def zip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return geo.zip_points(t.customers, t.zip_centroids)


def top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return geo.top_zips(t.customers, t.zip_centroids)


def new_zip_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return geo.new_zip_areas(t.bookings, t.customers)


def cross_city_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return geo.cross_city_flow(t.bookings, t.customers, t.stores)


def whitespace_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return geo.whitespace_zips(t.customers, t.ad_regions, t.region_cities)


def store_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return geo.store_catchment(t.customers, t.zip_centroids, t.stores)


# ------------------------------------------------------------------ marketing


def nested_region_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.nested_region_filter(t.ad_regions, t.region_cities)


def spread_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.spread_spend(_landed(spark, data_dir).ad_regions)


def ad_spend_monthly_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.ad_spend_monthly_city(t.ad_regions, t.region_cities)


def ad_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.ad_efficiency(_landed(spark, data_dir).ad_days)


def normalize_regional_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.normalize_regional_spend(t.ad_regions, t.ad_days, t.region_cities)


def spend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.spend_coverage(t.ad_regions, t.ad_days, t.region_cities)


def cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.cpa(t.ad_regions, t.region_cities, t.bookings, t.stores)


def cpa_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.cpa_new_customers(t.ad_regions, t.region_cities, t.bookings, t.lines, t.customers, t.stores)


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.funnel(t.ad_regions, t.region_cities, t.bookings, t.lines, t.stores)


def brand_barometer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.brand_barometer(t.search_terms, t.bookings, t.stores)


def brand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.brand_gap(t.search_terms, t.bookings, t.stores)


def targeting_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return marketing.targeting_accuracy(t.ad_regions, t.region_cities, t.bookings, t.stores)


def organic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.organic_health(_landed(spark, data_dir).search_terms)


def top_nonbrand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.top_nonbrand_queries(_landed(spark, data_dir).search_terms)


# ------------------------------------------------------------------ statistics


def pearson_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return statistics.pearson_by_city(t.footfall, t.bookings, t.stores)


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return statistics.lagged_correlation(t.ad_regions, t.region_cities, t.footfall, t.stores)


def differenced_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return statistics.differenced_correlation(t.ad_regions, t.region_cities, t.bookings, t.stores)


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return statistics.durbin_watson(t.ad_regions, t.region_cities, t.bookings, t.stores)


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return statistics.zscore_anomalies(t.bookings, t.stores)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return statistics.seasonal_forecast(t.bookings, t.stores)


def client_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return statistics.client_reach_approx(t.bookings, t.lines)


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.order_value_quantiles_approx(_landed(spark, data_dir).lines)


# ------------------------------------------------------------------ strategy


def scaling_lever(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return strategy.scaling_lever(t.phone_orders, t.bookings, t.ad_days)


def cpa_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return strategy.cpa_headroom(t.phone_orders, t.bookings, t.ad_days)


def growth_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return strategy.growth_potential(t.bookings, t.lines, t.stores)


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return strategy.city_scorecard(t.bookings, t.lines, t.stores, t.ad_regions, t.region_cities, t.search_terms)


def city_retention_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return strategy.city_retention_organic(t.lines, t.search_terms, t.stores)


# The two cities compared by default: the largest network city and the second one.
COMPARED_CITIES = ("Brzozowiec", "Czarnolesie")


def compare_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy.compare_cities(city_scorecard(spark, data_dir), *COMPARED_CITIES)


def dip_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy.dip_diagnosis(_landed(spark, data_dir).bookings)


def action_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return strategy.action_items(city_scorecard(spark, data_dir), strategy.city_sales(t.lines, t.stores))


# ------------------------------------------------------------------ graph


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return graph.interaction_edges(t.bookings, t.lines, t.customers)


def _graph_vectors(spark: SparkSession, data_dir: str) -> graph.GraphVectors:
    t = _landed(spark, data_dir)
    edges = graph.interaction_edges(t.bookings, t.lines, t.customers)
    # Keyed by input files and parameters: a rerun over the same ones resumes from (or reuses) the stored iterations.
    key = fingerprint(spark, data_dir, ["exam_bookings", "order_lines", "customer_profiles"]) + "-" + md5_hex(repr(DEFAULTS))
    return graph.graph_vectors(edges, shared_folder(spark, f"graph_embeddings/{key}"))


def graph_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_vectors(spark, data_dir).table()


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = _graph_vectors(spark, data_dir)
    return graph.customer_segments(vectors.table(), vectors.edges(), distinct=vectors.distinct())


def vip_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = _graph_vectors(spark, data_dir)
    return graph.vip_lookalikes(vectors.clients, _landed(spark, data_dir).lines, add_vectors=vectors.add_to)


def store_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.store_similarity(_landed(spark, data_dir).bookings)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.product_affinity(_landed(spark, data_dir).lines)


# ------------------------------------------------------------------ reviews


def store_label_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return reviews.store_label_resolution(t.phone_orders, t.reviews, t.stores)


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return reviews.review_summary(t.reviews, t.stores)


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return reviews.complaint_topics(t.reviews, t.stores)


# ------------------------------------------------------------------ exports


def city_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per store city and return the documents."""
    t = _landed(spark, data_dir)
    docs = exports.city_documents(t.bookings, t.lines, t.customers, t.footfall, t.stores, t.ad_regions, t.region_cities)
    out = run_folder(spark, "city_documents")
    exports.write_city_documents(docs, out)
    return spark.read.text(out).select("city", "value").withColumnRenamed("value", "document")


def delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly visit report as CSV files per city with display headers; return the exported view."""
    t = _landed(spark, data_dir)
    view = exports.labelled(marts.events_monthly(t.bookings, t.stores).filter("city IS NOT NULL"), exports.EVENTS_HEADERS)
    out = run_folder(spark, "delimited_export")
    exports.export_delimited(view, out, sep=",")
    return spark.read.option("header", True).option("inferSchema", False).csv(out)


# ------------------------------------------------------------------ landed data


def landing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landed tables, keep failing rows in a new quarantine folder, return the counts."""
    t = _landed(spark, data_dir)
    return landing.landing_quality(t.bookings, t.lines, t.customers, t.footfall, t.stores, run_folder(spark, "quarantine"))


def enrich_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all real bookings as the table that later reports read, and return it."""
    t = _landed(spark, data_dir)
    enriched = landing.enrich_bookings(t.bookings, t.customers, t.stores)
    return landing.store_enriched_bookings(enriched, run_folder(spark, "enriched-bookings"))


def matrix_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return workbooks.matrix_history(t.sheet_cells, t.stores)


def basket_lens_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.basket_lens_trends(matrix_history(spark, data_dir))


def lens_mix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly lens mix as CSV files per city under Polish headers, and return it."""
    t = _landed(spark, data_dir)
    mix = products.lens_mix(t.lines, t.stores)
    exports.export_delimited(exports.labelled(mix, exports.LENS_MIX_HEADERS), run_folder(spark, "lens-mix"))
    return mix


# ------------------------------------------------------------------ persons


def client_360(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return persons.client_360(t.bookings, t.lines, t.customers, t.phone_orders)


def winback_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return persons.winback_contacts(t.bookings, t.lines, t.customers, t.phone_orders)


def exam_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return persons.exam_to_order(t.bookings, t.lines, t.phone_orders)


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return persons.key_overlap(t.bookings, t.lines, t.phone_orders)


# ------------------------------------------------------------------ streams


# Booking ids per state bucket of the streams: ids grow over time, so a batch of recent exports
# rewrites only the few most recent buckets.
BOOKING_ID_RANGE = 10_000


def bookings_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking export into a current-state table keyed by event_id; return the final table."""
    root = run_folder(spark, "bookings_stream_upsert")
    table = KeyedTable(
        spark, f"{root}/table", EXAM_BOOKINGS, ["event_id"], "exported_at", range_width=BOOKING_ID_RANGE
    )
    query = upsert_stream(stream_table(spark, data_dir, "exam_bookings"), table, f"{root}/checkpoint")
    query.awaitTermination()
    return table.read()


def daily_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking export into corrected daily visit counts per store; return the final counts."""
    root = run_folder(spark, "daily_events_stream")
    state = KeyedTable(
        spark, f"{root}/state", EXAM_BOOKINGS, ["event_id"], "exported_at", range_width=BOOKING_ID_RANGE
    )
    query = daily_counts_stream(
        stream_table(spark, data_dir, "exam_bookings"),
        state,
        _landed(spark, data_dir).stores,
        f"{root}/counts",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return read_counts(spark, f"{root}/counts")


# ------------------------------------------------------------------ levels, grains and matrices


def booking_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.booking_rollup(t.bookings, t.stores)


def time_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.time_drilldown(_landed(spark, data_dir).bookings)


def trailing_booking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return bookings.trailing_booking_totals(t.bookings, t.stores)


def weekly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.weekly_drilldown(t.bookings, t.lines, t.customers, t.stores)


def age_city_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return customers.age_city_matrix(t.lines, t.customers, t.stores)


# ------------------------------------------------------------------ developments over time


def age_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return trends.age_city_trend(t.lines, t.customers, t.stores)


def spend_fill_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return trends.spend_fill_correlation(t.ad_regions, t.region_cities, t.bookings, t.stores)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.repurchase_curve(_landed(spark, data_dir).lines)


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.booking_history(_landed(spark, data_dir).bookings)


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.product_clusters(_landed(spark, data_dir).lines, run_folder(spark, "product_clusters"))
