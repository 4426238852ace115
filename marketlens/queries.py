"""Ready-to-run jobs over a folder of raw Parquet extracts.

Each function takes ``(spark, root)``, where ``root`` holds one
``{table}.parquet`` per raw extract, and returns the job's result DataFrame.
The star schema is derived lazily from the raw tables inside each plan, so a
job reads only the columns and tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import jobs
from marketlens.plans import (
    clickstream,
    exploration,
    insights,
    quality,
    recommend,
    reports,
    segmentation,
)
from marketlens.session import materialize, new_work_path
from marketlens.sources.topic import TopicSource, read_topic, write_messages
from marketlens.streaming import click_windows, late_events
from marketlens.plans.warehouse import (
    Warehouse,
    build_all,
    star_output,
    warehouse_from_path,
    warehouse_from_raw,
)
from marketlens.sources.raw import RawTables, read_raw


def _wh(spark: SparkSession, root: str) -> Warehouse:
    """Star tables without surrogate keys, which reports do not use."""
    return warehouse_from_path(spark, root, with_keys=False)


def _keyed(spark: SparkSession, root: str) -> Warehouse:
    """Star tables with surrogate keys, as a load writes them."""
    return warehouse_from_path(spark, root, with_keys=True)


def _materialized(spark: SparkSession, root: str) -> Warehouse:
    """Keyed star tables written once to the work folder, parents before children."""
    return build_all(warehouse_from_raw(read_raw(spark, root), materialize_new=True))


# Reports over the star schema.

def revenue_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_overview(_wh(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_revenue(_wh(spark, root))


def delivered_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivered_category_revenue(_wh(spark, root))


def state_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_revenue(_wh(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(_wh(spark, root))


def delivered_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivered_monthly_trend(_wh(spark, root))


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_growth(_wh(spark, root))


def peak_revenue_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_revenue_month(_wh(spark, root))


def payment_preferences(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_preferences(_wh(spark, root))


def review_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_distribution(_wh(spark, root))


def satisfaction_score(spark: SparkSession, root: str) -> DataFrame:
    return reports.satisfaction_score(_wh(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_distribution(_wh(spark, root))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_performance(_wh(spark, root))


def seller_locations(spark: SparkSession, root: str) -> DataFrame:
    return reports.seller_locations(_wh(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(_wh(spark, root))


def warehouse_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.warehouse_metrics(_wh(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.headline_kpis(_wh(spark, root))


# Profiles of the raw extracts.

def _raw(spark: SparkSession, root: str) -> RawTables:
    return read_raw(spark, root)


def categories_by_products(spark: SparkSession, root: str) -> DataFrame:
    return exploration.categories_by_products(_raw(spark, root))


def untranslated_products(spark: SparkSession, root: str) -> DataFrame:
    return exploration.untranslated_products(_raw(spark, root))


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return exploration.sales_totals(_raw(spark, root))


def order_value_stats(spark: SparkSession, root: str) -> DataFrame:
    return exploration.order_value_stats(_raw(spark, root))


def items_per_order(spark: SparkSession, root: str) -> DataFrame:
    return exploration.items_per_order(_raw(spark, root))


def raw_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return exploration.raw_payment_mix(_raw(spark, root))


def installment_mix(spark: SparkSession, root: str) -> DataFrame:
    return exploration.installment_mix(_raw(spark, root))


def top_customer_cities(spark: SparkSession, root: str) -> DataFrame:
    return exploration.top_customer_cities(_raw(spark, root))


def top_customer_states(spark: SparkSession, root: str) -> DataFrame:
    return exploration.top_customer_states(_raw(spark, root))


def top_seller_states(spark: SparkSession, root: str) -> DataFrame:
    return exploration.top_seller_states(_raw(spark, root))


def raw_review_mix(spark: SparkSession, root: str) -> DataFrame:
    return exploration.raw_review_mix(_raw(spark, root))


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    return exploration.review_summary(_raw(spark, root))


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    return exploration.repeat_customers(_raw(spark, root))


def raw_inventory(spark: SparkSession, root: str) -> DataFrame:
    return exploration.raw_inventory(_raw(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return exploration.null_profile(_raw(spark, root))


def describe_columns(spark: SparkSession, root: str, table: str = "mkt_order_items",
                     ) -> DataFrame:
    return exploration.describe_columns(_raw(spark, root), table)


def key_cardinalities(spark: SparkSession, root: str) -> DataFrame:
    return exploration.key_cardinalities(_raw(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return exploration.quality_summary(_raw(spark, root))


def order_date_range(spark: SparkSession, root: str) -> DataFrame:
    return exploration.order_date_range(_raw(spark, root))


def orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return exploration.orders_by_month(_raw(spark, root))


def peak_order_month(spark: SparkSession, root: str) -> DataFrame:
    return exploration.peak_order_month(_raw(spark, root))


def raw_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return exploration.raw_status_mix(_raw(spark, root))


def delivery_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return exploration.delivery_time_stats(_raw(spark, root))


# Warehouse health and data quality.

def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(_materialized(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_counts(_wh(spark, root))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return quality.orphan_counts(warehouse_from_raw(raw), raw)


def daily_warehouse_monitor(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_warehouse_monitor(_materialized(spark, root))


def order_load_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_load_stats(_wh(spark, root))


def item_load_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.item_load_stats(_wh(spark, root))


# Clickstream.

def _topic(root: str) -> TopicSource:
    return TopicSource(path=f"{root}/click_messages.parquet")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.parse_click_messages(read_topic(spark, _topic(root)))


def parse_click_messages(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root)


def event_windows(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.event_windows(_events(spark, root))


def clickstream_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.batch_metrics(_events(spark, root))


def event_total(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.event_total(read_topic(spark, _topic(root)))


def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.events_by_type(_events(spark, root))


def events_by_device(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.events_by_device(_events(spark, root))


def events_by_referrer(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.events_by_referrer(_events(spark, root))


def sample_events(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.sample_events(_events(spark, root))


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish the parsed events to a fresh folder and read the messages back."""
    out = new_work_path(spark, "published-events")
    write_messages(clickstream.publish_messages(read_topic(spark, _topic(root))), path=out)
    return spark.read.parquet(out)


def clickstream_window_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming window job over the whole topic and return its final state."""
    base = new_work_path(spark, "click-windows")
    return click_windows.run_window_stream(spark, _topic(root), f"{base}/sink",
                                           f"{base}/checkpoint")


def late_click_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the late-event job over the whole topic and return its counts."""
    base = new_work_path(spark, "late-events")
    return late_events.run_late_events(spark, _topic(root), f"{base}/sink", f"{base}/checkpoint")


# Recommendations.

def _purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases materialised once: every recommendation plan reads them repeatedly."""
    return materialize(recommend.purchases(_wh(spark, root)))


def _model(spark: SparkSession, root: str, **kwargs) -> recommend.RecommenderModel:
    return recommend.fit_recommender(_purchases(spark, root), **kwargs)


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return recommend.purchases(_wh(spark, root))


def purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    return recommend.purchase_summary(purchases(spark, root))


def basket_stats(spark: SparkSession, root: str) -> DataFrame:
    return recommend.basket_stats(purchases(spark, root))


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return recommend.basket_size_histogram(purchases(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return recommend.top_products(purchases(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return recommend.top_categories(purchases(spark, root))


def _active(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    p = _purchases(spark, root)
    return p, materialize(recommend.active_purchases(p))


def active_purchases(spark: SparkSession, root: str) -> DataFrame:
    return recommend.active_purchases(_purchases(spark, root))


def interaction_stats(spark: SparkSession, root: str) -> DataFrame:
    _, active = _active(spark, root)
    return recommend.interaction_stats(recommend.interactions(active))


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    _, active = _active(spark, root)
    return recommend.item_similarity(recommend.interactions(active))


def mean_similarity(spark: SparkSession, root: str) -> DataFrame:
    _, active = _active(spark, root)
    sim = materialize(recommend.item_similarity(recommend.interactions(active)))
    return recommend.mean_similarity(sim, active)


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every modelled product."""
    p, active = _active(spark, root)
    sim = materialize(recommend.item_similarity(recommend.interactions(active)))
    return recommend.similar_products(sim, active, p, active.select("product_id"))


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return recommend.pair_counts(recommend.baskets(_purchases(spark, root)))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    pairs = recommend.pair_counts(recommend.baskets(_purchases(spark, root)))
    return recommend.association_rules(pairs)


def top_rules(spark: SparkSession, root: str) -> DataFrame:
    p = _purchases(spark, root)
    rules = recommend.association_rules(recommend.pair_counts(recommend.baskets(p)))
    return recommend.top_rules(rules, p)


def rule_summary(spark: SparkSession, root: str) -> DataFrame:
    pairs = materialize(recommend.pair_counts(recommend.baskets(_purchases(spark, root))))
    return recommend.rule_summary(pairs, recommend.association_rules(pairs))


def popularity_scores(spark: SparkSession, root: str) -> DataFrame:
    return recommend.popularity_scores(purchases(spark, root))


def popular_products(spark: SparkSession, root: str) -> DataFrame:
    return recommend.popular_products(purchases(spark, root))


def recommendation_table(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommendation_table(_model(spark, root))


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    model = _model(spark, root)
    return recommend.recommendation_coverage(recommend.recommendation_table(model),
                                             model.rules)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return recommend.temporal_split(_purchases(spark, root))


def recommendation_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommendation_evaluation(_purchases(spark, root))


# Customer segmentation.

CUSTOMER_ORDER_COLUMNS = ("customer_id", "customer_state", "customer_city", "order_id",
                          "order_purchase_timestamp", "order_value")


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.customer_orders(_wh(spark, root)).select(*CUSTOMER_ORDER_COLUMNS)


def rfm_table(spark: SparkSession, root: str) -> DataFrame:
    """RFM rows per delivered buyer, materialised: fences and fits read them often."""
    return materialize(segmentation.rfm(segmentation.customer_orders(_wh(spark, root))))


def clean_rfm(spark: SparkSession, root: str) -> DataFrame:
    return materialize(segmentation.rfm_outlier_filter(rfm_table(spark, root)))


def scaled_rfm(spark: SparkSession, root: str) -> DataFrame:
    return materialize(segmentation.standardize_features(clean_rfm(spark, root))[0])


def rfm(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.rfm(segmentation.customer_orders(_wh(spark, root)))


def rfm_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.rfm_outlier_filter(rfm_table(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.standardize_features(clean_rfm(spark, root))[0]


def fit_segments(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.fit_segments(scaled_rfm(spark, root))[0]


def sweep_k(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.sweep_k(scaled_rfm(spark, root))


def rfm_histograms(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.rfm_histograms(rfm_table(spark, root))


def rfm_correlation(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.rfm_correlation(rfm_table(spark, root))


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.pca_projection(scaled_rfm(spark, root))


def segment_map(spark: SparkSession, root: str) -> DataFrame:
    """Customers and the centres of a fresh fit on two principal components."""
    z = scaled_rfm(spark, root)
    return segmentation.segment_map(z, segmentation.fit_segments(z)[1])


def customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """The segmentation job: segments, profiles and model written to a fresh
    folder; returns the segments as written."""
    out = new_work_path(spark, "segmentation")
    return jobs.run_customer_segmentation(spark, root, out)


# Star tables, staging and loads.

def _star(spark: SparkSession, root: str, table: str) -> DataFrame:
    return star_output(_keyed(spark, root), table)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "dim_products")


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "dim_sellers")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "dim_date")


def dim_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "dim_geolocation")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "fact_orders")


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "fact_order_items")


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "fact_payments")


def fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root, "fact_reviews")


def stage_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw extracts into a fresh folder and report the counts."""
    return jobs.stage_raw_files(spark, root, new_work_path(spark, "staging"))


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the star schema into a fresh folder and report row counts."""
    return jobs.load_warehouse(spark, root, new_work_path(spark, "warehouse"))


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create an empty warehouse in a fresh folder; the raw tables are not read."""
    del root
    return jobs.init_warehouse(spark, new_work_path(spark, "warehouse"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The recommendation job, exporting into a fresh folder."""
    return jobs.run_product_recommendations(spark, root, new_work_path(spark, "recommend"))


# Questions across tables.

def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return insights.retention_cohorts(_wh(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return insights.seller_scorecard(_wh(spark, root))


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    return insights.reconcile_payments(_raw(spark, root))


def product_conversion(spark: SparkSession, root: str) -> DataFrame:
    return insights.product_conversion(read_topic(spark, _topic(root)), _wh(spark, root))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    return insights.abandoned_carts(read_topic(spark, _topic(root)), _wh(spark, root))


# Person-level views (customer_unique_id): one buyer record exists per order,
# so repeat buying only shows when records are grouped by person.

def repeat_customers_by_person(spark: SparkSession, root: str) -> DataFrame:
    return exploration.repeat_customers(_raw(spark, root), "customer_unique_id")


def rfm_by_person(spark: SparkSession, root: str) -> DataFrame:
    orders = segmentation.customer_orders(_wh(spark, root))
    return segmentation.rfm(orders, identity="customer_unique_id")


def segment_customers_by_person(spark: SparkSession, root: str) -> DataFrame:
    """The segmentation job with persons as customers."""
    return jobs.run_customer_segmentation(spark, root, new_work_path(spark, "segmentation"), identity="customer_unique_id")


def recommendation_evaluation_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Both recommenders measured on everyone who bought before and after the cut,
    fitted to all buyers and all pairs of products."""
    wh = _wh(spark, root)
    p = recommend.by_person(recommend.purchases(wh), wh)
    return recommend.recommendation_evaluation(p, n=None, max_customers=None, top_pairs=None)
