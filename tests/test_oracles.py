"""Every report with a reference statement equals it, on the scale-0.01 tables and on the odd rows."""

import pytest

from eyeledger import jobs
from eyeledger.plans import (
    bookings_sql,
    customers_sql,
    geo_sql,
    graph_sql,
    landing_sql,
    marketing_sql,
    marts_sql,
    persons_sql,
    products_sql,
    reviews_sql,
    statistics_sql,
    strategy_sql,
    trends_sql,
)
from tests.oracle import assert_same, duck

CASES = {
    "events_monthly": (jobs.events_monthly, marts_sql.EVENTS_MONTHLY),
    "sales_monthly": (jobs.sales_monthly, marts_sql.SALES_MONTHLY),
    "traffic_monthly": (jobs.traffic_monthly, marts_sql.TRAFFIC_MONTHLY),
    "customers_city": (jobs.customers_city, marts_sql.CUSTOMERS_CITY),
    "demographics_temporal": (jobs.demographics_temporal, marts_sql.DEMOGRAPHICS_TEMPORAL),
    "sales_demographics": (jobs.sales_demographics, marts_sql.SALES_DEMOGRAPHICS),
    "product_trends": (jobs.product_trends, marts_sql.PRODUCT_TRENDS),
    "geo_coverage": (jobs.geo_coverage, marts_sql.GEO_COVERAGE),
    "bookings_raw_load": (jobs.bookings_raw_load, marts_sql.BOOKINGS_RAW_LOAD),
    "sales_raw_load": (jobs.sales_raw_load, marts_sql.SALES_RAW_LOAD),
    "customers_raw_load": (jobs.customers_raw_load, marts_sql.CUSTOMERS_RAW_LOAD),
    "store_mapping_load": (jobs.store_mapping_load, marts_sql.STORE_MAPPING_LOAD),
    "kpi_summary": (jobs.kpi_summary, bookings_sql.KPI_SUMMARY),
    "kpi_by_city": (jobs.kpi_by_city, bookings_sql.KPI_BY_CITY),
    "booking_trends": (jobs.booking_trends, bookings_sql.BOOKING_TRENDS),
    "store_summary": (jobs.store_summary, bookings_sql.STORE_SUMMARY),
    "source_mix": (jobs.source_mix, bookings_sql.SOURCE_MIX),
    "lead_time_distribution": (jobs.lead_time_distribution, bookings_sql.LEAD_TIME_DISTRIBUTION),
    "cancellation_chains": (jobs.cancellation_chains, bookings_sql.CANCELLATION_CHAINS),
    "returning_clients": (jobs.returning_clients, bookings_sql.RETURNING_CLIENTS),
    "store_movement": (jobs.store_movement, bookings_sql.STORE_MOVEMENT),
    "new_store_impact": (jobs.new_store_impact, bookings_sql.NEW_STORE_IMPACT),
    "store_ramp": (jobs.store_ramp, bookings_sql.STORE_RAMP),
    "format_comparison": (jobs.format_comparison, bookings_sql.FORMAT_COMPARISON),
    "time_profile": (jobs.time_profile, bookings_sql.TIME_PROFILE),
    "capacity_utilization": (jobs.capacity_utilization, bookings_sql.CAPACITY_UTILIZATION),
    "fill_rate": (jobs.fill_rate, bookings_sql.FILL_RATE),
    "booking_velocity": (jobs.booking_velocity, bookings_sql.BOOKING_VELOCITY),
    "slot_outlook": (jobs.slot_outlook, bookings_sql.SLOT_OUTLOOK),
    "capacity_alerts": (jobs.capacity_alerts, bookings_sql.CAPACITY_ALERTS),
    "city_vs_network": (jobs.city_vs_network, bookings_sql.CITY_VS_NETWORK),
    "booking_rollup": (jobs.booking_rollup, bookings_sql.BOOKING_ROLLUP),
    "time_drilldown": (jobs.time_drilldown, bookings_sql.TIME_DRILLDOWN),
    "trailing_booking_totals": (jobs.trailing_booking_totals, bookings_sql.TRAILING_BOOKING_TOTALS),
    "phone_booking_links": (jobs.phone_booking_links, customers_sql.PHONE_BOOKING_LINKS),
    "match_rate": (jobs.match_rate, customers_sql.MATCH_RATE),
    "exam_aov_uplift": (jobs.exam_aov_uplift, customers_sql.EXAM_AOV_UPLIFT),
    "customer_ltv": (jobs.customer_ltv, customers_sql.CUSTOMER_LTV),
    "booking_conversion": (jobs.booking_conversion, customers_sql.BOOKING_CONVERSION),
    "winback_audiences": (jobs.winback_audiences, customers_sql.WINBACK_AUDIENCES),
    "new_vs_returning": (jobs.new_vs_returning, customers_sql.NEW_VS_RETURNING),
    "demographic_shift": (jobs.demographic_shift, customers_sql.DEMOGRAPHIC_SHIFT),
    "customer_retention": (jobs.customer_retention, customers_sql.CUSTOMER_RETENTION),
    "order_frequency": (jobs.order_frequency, customers_sql.ORDER_FREQUENCY),
    "daily_events": (jobs.daily_events, customers_sql.DAILY_EVENTS),
    "daily_sales": (jobs.daily_sales, customers_sql.DAILY_SALES),
    "age_city_matrix": (jobs.age_city_matrix, customers_sql.AGE_CITY_MATRIX),
    "landing_quality": (jobs.landing_quality, landing_sql.LANDING_QUALITY),
    "enrich_bookings": (jobs.enrich_bookings, landing_sql.ENRICH_BOOKINGS),
    "matrix_history": (jobs.matrix_history, landing_sql.MATRIX_HISTORY),
    "lens_mix_export": (jobs.lens_mix_export, landing_sql.LENS_MIX),
    "age_city_trend": (jobs.age_city_trend, trends_sql.AGE_CITY_TREND),
    "spend_fill_correlation": (jobs.spend_fill_correlation, trends_sql.SPEND_FILL_CORRELATION),
    "repurchase_curve": (jobs.repurchase_curve, trends_sql.REPURCHASE_CURVE),
    "booking_history": (jobs.booking_history, trends_sql.BOOKING_HISTORY),
    "client_360": (jobs.client_360, persons_sql.CLIENT_360),
    "winback_contacts": (jobs.winback_contacts, persons_sql.WINBACK_CONTACTS),
    "exam_to_order": (jobs.exam_to_order, persons_sql.EXAM_TO_ORDER),
    "product_ranking": (jobs.product_ranking, products_sql.PRODUCT_RANKING),
    "product_velocity": (jobs.product_velocity, products_sql.PRODUCT_VELOCITY),
    "premium_share": (jobs.premium_share, products_sql.PREMIUM_SHARE),
    "product_mix": (jobs.product_mix, products_sql.PRODUCT_MIX),
    "ticket_waterfall": (jobs.ticket_waterfall, products_sql.TICKET_WATERFALL),
    "space_productivity": (jobs.space_productivity, products_sql.SPACE_PRODUCTIVITY),
    "zip_points": (jobs.zip_points, geo_sql.ZIP_POINTS),
    "top_zips": (jobs.top_zips, geo_sql.TOP_ZIPS),
    "new_zip_areas": (jobs.new_zip_areas, geo_sql.NEW_ZIP_AREAS),
    "cross_city_flow": (jobs.cross_city_flow, geo_sql.CROSS_CITY_FLOW),
    "whitespace_zips": (jobs.whitespace_zips, geo_sql.WHITESPACE_ZIPS),
    "store_catchment": (jobs.store_catchment, geo_sql.STORE_CATCHMENT),
    "nested_region_filter": (jobs.nested_region_filter, marketing_sql.NESTED_REGION_FILTER),
    "spread_spend": (jobs.spread_spend, marketing_sql.SPREAD_SPEND),
    "ad_spend_monthly_city": (jobs.ad_spend_monthly_city, marketing_sql.AD_SPEND_MONTHLY_CITY),
    "ad_efficiency": (jobs.ad_efficiency, marketing_sql.AD_EFFICIENCY),
    "normalize_regional_spend": (jobs.normalize_regional_spend, marketing_sql.NORMALIZE_REGIONAL_SPEND),
    "spend_coverage": (jobs.spend_coverage, marketing_sql.SPEND_COVERAGE),
    "cpa": (jobs.cpa, marketing_sql.CPA),
    "cpa_new_customers": (jobs.cpa_new_customers, marketing_sql.CPA_NEW_CUSTOMERS),
    "funnel": (jobs.funnel, marketing_sql.FUNNEL),
    "brand_barometer": (jobs.brand_barometer, marketing_sql.BRAND_BAROMETER),
    "brand_gap": (jobs.brand_gap, marketing_sql.BRAND_GAP),
    "targeting_accuracy": (jobs.targeting_accuracy, marketing_sql.TARGETING_ACCURACY),
    "organic_health": (jobs.organic_health, marketing_sql.ORGANIC_HEALTH),
    "top_nonbrand_queries": (jobs.top_nonbrand_queries, marketing_sql.TOP_NONBRAND_QUERIES),
    "pearson_by_city": (jobs.pearson_by_city, statistics_sql.PEARSON_BY_CITY),
    "lagged_correlation": (jobs.lagged_correlation, statistics_sql.LAGGED_CORRELATION),
    "durbin_watson": (jobs.durbin_watson, statistics_sql.DURBIN_WATSON),
    "zscore_anomalies": (jobs.zscore_anomalies, statistics_sql.ZSCORE_ANOMALIES),
    "seasonal_forecast": (jobs.seasonal_forecast, statistics_sql.SEASONAL_FORECAST),
    "scaling_lever": (jobs.scaling_lever, strategy_sql.SCALING_LEVER),
    "cpa_headroom": (jobs.cpa_headroom, strategy_sql.CPA_HEADROOM),
    "growth_potential": (jobs.growth_potential, strategy_sql.GROWTH_POTENTIAL),
    "city_scorecard": (jobs.city_scorecard, strategy_sql.CITY_SCORECARD),
    "compare_cities": (jobs.compare_cities, strategy_sql.COMPARE_CITIES),
    "dip_diagnosis": (jobs.dip_diagnosis, strategy_sql.DIP_DIAGNOSIS),
    "interaction_edges": (jobs.interaction_edges, graph_sql.INTERACTION_EDGES),
    "store_similarity": (jobs.store_similarity, graph_sql.STORE_SIMILARITY),
    "product_affinity": (jobs.product_affinity, graph_sql.PRODUCT_AFFINITY),
    "store_label_resolution": (jobs.store_label_resolution, reviews_sql.STORE_LABEL_RESOLUTION),
    "review_summary": (jobs.review_summary, reviews_sql.REVIEW_SUMMARY),
    "complaint_topics": (jobs.complaint_topics, reviews_sql.COMPLAINT_TOPICS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck(odd), sql)
