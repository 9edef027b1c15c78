"""Each query against the DuckDB SQL that states what it returns, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from comptoir.operators import governance, quality
from comptoir.sources import files, generate
from comptoir.plans import (
    analyses, curation, customers, logs, marts, measures, productivity, rankings, recommendations, refresh, report_model, reports,
    scenarios, views,
)
from sql_comparison import assert_same_rows, duck

CASES = [
    ("calendar_table", reports.calendar_sales, reports.CALENDAR_SALES_SQL),
    ("category_stock_turnover", productivity.category_stock_turnover, productivity.CATEGORY_STOCK_TURNOVER_SQL),
    ("store_floor_productivity", productivity.store_floor_productivity, productivity.STORE_FLOOR_PRODUCTIVITY_SQL),
    ("report_measures", report_model.report_measures, report_model.REPORT_MEASURES_SQL),
    ("unify_customers", customers.unify_customers, customers.UNIFY_CUSTOMERS_SQL),
    ("curate_sales_facts", curation.curate_sales_facts, curation.CURATE_SALES_FACTS_SQL),
    ("product_recommendations", recommendations.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    ("stockout_risk_per_day", scenarios.stockout_risk_per_day, scenarios.STOCKOUT_RISK_PER_DAY_SQL),
    ("churn_alert_previous_window", analyses.churn_alert_previous_window, analyses.CHURN_ALERT_PREVIOUS_WINDOW_SQL),
    ("order_line_totals", views.order_line_totals, views.ORDER_LINE_TOTALS_SQL),
    ("product_sales", views.product_sales, views.PRODUCT_SALES_SQL),
    ("store_performance", views.store_performance, views.STORE_PERFORMANCE_SQL),
    ("customer_analysis", views.customer_analysis, views.CUSTOMER_ANALYSIS_SQL),
    ("sales_trends", views.sales_trends, views.SALES_TRENDS_SQL),
    ("top_performers", views.top_performers, views.TOP_PERFORMERS_SQL),
    ("product_sales_basic", views.product_sales_basic, views.PRODUCT_SALES_BASIC_SQL),
    ("store_performance_basic", views.store_performance_basic, views.STORE_PERFORMANCE_BASIC_SQL),
    ("customer_analysis_basic", views.customer_analysis_basic, views.CUSTOMER_ANALYSIS_BASIC_SQL),
    ("sales_detail_wide", views.sales_detail_wide, views.SALES_DETAIL_WIDE_SQL),
    ("category_hierarchy", views.category_hierarchy, views.CATEGORY_HIERARCHY_SQL),
    ("monthly_sales_summary", marts.monthly_sales_summary, marts.MONTHLY_SALES_SUMMARY_SQL),
    ("customer_segment_analysis", marts.customer_segment_analysis, marts.CUSTOMER_SEGMENT_ANALYSIS_SQL),
    ("product_category_performance", marts.product_category_performance, marts.PRODUCT_CATEGORY_PERFORMANCE_SQL),
    ("regional_store_performance", marts.regional_store_performance, marts.REGIONAL_STORE_PERFORMANCE_SQL),
    ("seasonal_analysis", marts.seasonal_analysis, marts.SEASONAL_ANALYSIS_SQL),
    ("top_customers", rankings.top_customers, rankings.TOP_CUSTOMERS_SQL),
    ("top_products", rankings.top_products, rankings.TOP_PRODUCTS_SQL),
    ("store_ranking", rankings.store_ranking, rankings.STORE_RANKING_SQL),
    ("executive_kpis", rankings.executive_kpis, rankings.EXECUTIVE_KPIS_SQL),
    ("order_measures", measures.order_measures, measures.ORDER_MEASURES_SQL),
    ("line_measures", measures.line_measures, measures.LINE_MEASURES_SQL),
    ("mixed_grain_measures", measures.mixed_grain_measures, measures.MIXED_GRAIN_MEASURES_SQL),
    ("customer_value_tier", measures.customer_value_tier, measures.CUSTOMER_VALUE_TIER_SQL),
    ("product_class", measures.product_class, measures.PRODUCT_CLASS_SQL),
    ("store_class", measures.store_class, measures.STORE_CLASS_SQL),
    ("tier_summary", measures.tier_summary, measures.TIER_SUMMARY_SQL),
    ("best_sellers_by_category", measures.best_sellers_by_category, measures.BEST_SELLERS_BY_CATEGORY_SQL),
    ("top_stores_by_region", measures.top_stores_by_region, measures.TOP_STORES_BY_REGION_SQL),
    ("basket_by_segment", measures.basket_by_segment, measures.BASKET_BY_SEGMENT_SQL),
    ("tier_sales_trend", measures.tier_sales_trend, measures.TIER_SALES_TREND_SQL),
    ("price_realization", measures.price_realization, measures.PRICE_REALIZATION_SQL),
    ("measures_by", measures.measures_by, measures.MEASURES_BY_SQL),
    ("bi_headline_measures", reports.bi_headline_measures, reports.BI_HEADLINE_MEASURES_SQL),
    ("revenue_growth_mom", reports.revenue_growth_mom, reports.REVENUE_GROWTH_MOM_SQL),
    ("customer_retention_monthly", reports.customer_retention_monthly, reports.CUSTOMER_RETENTION_MONTHLY_SQL),
    ("report_revenue_trend", reports.report_revenue_trend, reports.REPORT_REVENUE_TREND_SQL),
    ("report_top_products", reports.report_top_products, reports.REPORT_TOP_PRODUCTS_SQL),
    ("report_city_revenue", reports.report_city_revenue, reports.REPORT_CITY_REVENUE_SQL),
    ("report_segment_customers", reports.report_segment_customers, reports.REPORT_SEGMENT_CUSTOMERS_SQL),
    ("report_aov_frequency", reports.report_aov_frequency, reports.REPORT_AOV_FREQUENCY_SQL),
    ("report_store_matrix", reports.report_store_matrix, reports.REPORT_STORE_MATRIX_SQL),
    ("report_category_month", reports.report_category_month, reports.REPORT_CATEGORY_MONTH_SQL),
    ("month_top_products", scenarios.month_top_products, scenarios.MONTH_TOP_PRODUCTS_SQL),
    ("lapsed_premium_customers", scenarios.lapsed_premium_customers, scenarios.LAPSED_PREMIUM_CUSTOMERS_SQL),
    ("store_snapshot", scenarios.store_snapshot, scenarios.STORE_SNAPSHOT_SQL),
    ("store_peak_hours", scenarios.store_peak_hours, scenarios.STORE_PEAK_HOURS_SQL),
    ("stockout_risk", scenarios.stockout_risk, scenarios.STOCKOUT_RISK_SQL),
    ("brand_profitability", scenarios.brand_profitability, scenarios.BRAND_PROFITABILITY_SQL),
    ("stores_of_type", scenarios.stores_of_type, scenarios.STORES_OF_TYPE_SQL),
    ("top_regions", scenarios.top_regions, scenarios.TOP_REGIONS_SQL),
    ("top_customer_profile", scenarios.top_customer_profile, scenarios.TOP_CUSTOMER_PROFILE_SQL),
    ("city_best_vs_national", scenarios.city_best_vs_national, scenarios.CITY_BEST_VS_NATIONAL_SQL),
    ("cancelled_orders", scenarios.cancelled_orders, scenarios.CANCELLED_ORDERS_SQL),
    ("basket_affinity", scenarios.basket_affinity, scenarios.BASKET_AFFINITY_SQL),
    ("follow_on_purchase", scenarios.follow_on_purchase, scenarios.FOLLOW_ON_PURCHASE_SQL),
    ("dormant_stock", scenarios.dormant_stock, scenarios.DORMANT_STOCK_SQL),
    ("sales_analysis", scenarios.sales_analysis, scenarios.SALES_ANALYSIS_SQL),
    ("store_comparison", scenarios.store_comparison, scenarios.STORE_COMPARISON_SQL),
    ("kpi_dashboard", analyses.kpi_dashboard, analyses.KPI_DASHBOARD_SQL),
    ("trend_analysis", analyses.trend_analysis, analyses.TREND_ANALYSIS_SQL),
    ("comparative_analysis", analyses.comparative_analysis, analyses.COMPARATIVE_ANALYSIS_SQL),
    ("cohort_analysis", analyses.cohort_analysis, analyses.COHORT_ANALYSIS_SQL),
    ("revenue_growth", analyses.revenue_growth, analyses.REVENUE_GROWTH_SQL),
    ("regional_revenue_growth", analyses.regional_revenue_growth, analyses.REGIONAL_REVENUE_GROWTH_SQL),
    ("customer_acquisition_cost", analyses.customer_acquisition_cost, analyses.CUSTOMER_ACQUISITION_COST_SQL),
    ("inventory_turnover", analyses.inventory_turnover, analyses.INVENTORY_TURNOVER_SQL),
    ("segment_contribution", analyses.segment_contribution, analyses.SEGMENT_CONTRIBUTION_SQL),
    ("alert_revenue_drop", analyses.alert_revenue_drop, analyses.ALERT_REVENUE_DROP_SQL),
    ("alert_customer_churn", analyses.alert_customer_churn, analyses.ALERT_CUSTOMER_CHURN_SQL),
    ("check_unique", quality.check_unique, quality.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    ("check_not_null", quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_lengths", quality.check_lengths, quality.CHECK_LENGTHS_SQL),
    ("check_domains", quality.check_domains, quality.CHECK_DOMAINS_SQL),
    ("dataset_profile", quality.dataset_profile, quality.DATASET_PROFILE_SQL),
    ("rows_for_store_manager", governance.rows_for_store_manager, governance.ROWS_FOR_STORE_MANAGER_SQL),
    ("rows_for_regional_manager", governance.rows_for_regional_manager, governance.ROWS_FOR_REGIONAL_MANAGER_SQL),
    ("aggregate_only_export", governance.aggregate_only_export, governance.AGGREGATE_ONLY_EXPORT_SQL),
    ("conversation_history", logs.conversation_history, logs.CONVERSATION_HISTORY_SQL),
    ("usage_metrics", logs.usage_metrics, logs.USAGE_METRICS_SQL),
    ("current_best_sellers", scenarios.current_best_sellers, scenarios.CURRENT_BEST_SELLERS_SQL),
    ("product_performance", scenarios.product_performance, scenarios.PRODUCT_PERFORMANCE_SQL),
    ("vip_customers", scenarios.vip_customers, scenarios.VIP_CUSTOMERS_SQL),
    ("customer_lookup", scenarios.customer_lookup, scenarios.CUSTOMER_LOOKUP_SQL),
    ("forecast_model", analyses.forecast_model, analyses.FORECAST_MODEL_SQL),
    ("seasonal_profile", analyses.seasonal_profile, analyses.SEASONAL_PROFILE_SQL),
    ("kpi_scorecard", analyses.kpi_scorecard, analyses.KPI_SCORECARD_SQL),
    ("customer_brief", rankings.customer_brief, rankings.CUSTOMER_BRIEF_SQL),
    ("price_orders", generate.price_orders, generate.PRICE_ORDERS_SQL),
    ("mask_pii", governance.mask_pii, governance.MASK_PII_SQL),
    ("refresh_recent_months", refresh.refresh_recent_months, refresh.REFRESH_RECENT_MONTHS_SQL),
    ("refresh_segment_revenue", refresh.refresh_segment_revenue, refresh.REFRESH_SEGMENT_REVENUE_SQL),
    ("rolling_two_year_window", refresh.rolling_two_year_window, refresh.ROLLING_TWO_YEAR_WINDOW_SQL),
    ("merge_order_loads", refresh.merge_order_loads, refresh.MERGE_ORDER_LOADS_SQL),
    ("append_audit_log", logs.append_audit_log, logs.APPEND_AUDIT_LOG_SQL),
    ("export_tables_csv", files.export_tables_csv, files.EXPORT_TABLES_SQL),
    ("export_tables_json", files.export_tables_json, files.EXPORT_TABLES_SQL),
    ("refresh_marts", marts.refresh_marts, marts.REFRESH_MARTS_SQL),
    ("sql_query", analyses.sql_query, analyses.SQL_QUERY_SQL),
    ("sql_table_functions", rankings.sql_table_functions, rankings.SQL_TABLE_FUNCTIONS_SQL),
    ("best_margin_by_category", measures.best_margin_by_category, measures.BEST_MARGIN_BY_CATEGORY_SQL),
    ("attribute_answers", logs.attribute_answers, logs.ATTRIBUTE_ANSWERS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf001, con, name, fn, sql):
    assert_same_rows(fn(spark, sf001), con, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name, fn, sql):
    """The small tables with nulls, repeated rows and repeated keys."""
    assert_same_rows(fn(spark, odd), odd_con, sql)
