"""Jobs over a folder of marketplace tables.

Each function takes a SparkSession and the folder holding the nine tables as
``<name>.parquet`` and returns a lazy DataFrame; jobs whose purpose is to
write a table write it and return what was written. These are the entry
points a scheduler or notebook calls; the operators they wrap take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import baskets, customers, delivery, geo, links, matching, metrics, orders, products, profiling
from emporium.operators import payments, references, reviews, sellers, stats
from emporium.models import features as model_features
from emporium.models import promise, search, wait
from emporium.plans import feature_tables, storage
from emporium.sources.catalog import Catalog


def _cat(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog.from_parquet(spark, tables_dir)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = storage.tables_root(spark)
    path = storage.write_snapshot(df, root, name)
    return spark.read.parquet(path)


def _with_error(spark: SparkSession, scored: DataFrame, name: str) -> DataFrame:
    """Write a model's test predictions and, as ``<name>_error``, their mean squared error; return the predictions."""
    scored = _write_and_read(spark, scored, f"{name}_predictions")
    storage.write_snapshot(wait.mse_of(scored, "wait_time", "prediction", name), storage.tables_root(spark), f"{name}_error")
    return scored


# Bridge tables and geography


def matching_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.matching_table(_cat(spark, tables_dir))


def matching_table_all_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.matching_table_all_sellers(_cat(spark, tables_dir))


def geo_first_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_first_point(_cat(spark, tables_dir)["geo_points"])


def geo_locate_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_locate_parties(_cat(spark, tables_dir))


def geo_item_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_item_distance(_cat(spark, tables_dir))


# Order features


def order_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_wait_time(_cat(spark, tables_dir))


def order_review_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_review_score(_cat(spark, tables_dir))


def order_number_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_number_products(_cat(spark, tables_dir))


def order_number_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_number_sellers(_cat(spark, tables_dir))


def order_price_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_price_freight(_cat(spark, tables_dir))


def order_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_distance(_cat(spark, tables_dir))


def order_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the order feature table; returns the written rows."""
    return _write_and_read(spark, orders.order_training_data(_cat(spark, tables_dir)), "order_features")


def order_parcel_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_parcel_dims(_cat(spark, tables_dir))


def order_training_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_training_parcel(_cat(spark, tables_dir))


def order_training_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_training_estimate(_cat(spark, tables_dir))


# Seller features


def seller_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_features(_cat(spark, tables_dir))


def seller_delay_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_delay_wait_time(_cat(spark, tables_dir))


def seller_review_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_review_score(_cat(spark, tables_dir))


def seller_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_quantity(_cat(spark, tables_dir))


def seller_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the seller feature table; returns the written rows."""
    return _write_and_read(spark, sellers.seller_training_data(_cat(spark, tables_dir)), "seller_features")


def seller_removal_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_removal_curve(_cat(spark, tables_dir))


def seller_features_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_features_complete(_cat(spark, tables_dir))


def seller_delay_signed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_delay_signed(_cat(spark, tables_dir))


def seller_order_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_order_delay(_cat(spark, tables_dir))


def seller_training_signed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_training_signed(_cat(spark, tables_dir))


# Product features


def product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_features(_cat(spark, tables_dir))


def product_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_wait_time(_cat(spark, tables_dir))


def product_review_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_review_score(_cat(spark, tables_dir))


def product_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_quantity(_cat(spark, tables_dir))


def product_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the product feature table; returns the written rows."""
    return _write_and_read(spark, products.product_training_data(_cat(spark, tables_dir)), "product_features")


def product_sql_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_sql_summary(_cat(spark, tables_dir))


# Review features


def review_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_length(_cat(spark, tables_dir))


def review_main_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_main_category(_cat(spark, tables_dir))


def review_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the review feature table; returns the written rows."""
    return _write_and_read(spark, reviews.review_training_data(_cat(spark, tables_dir)), "review_features")


# Distributions and monthly metrics


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.value_frequencies(_cat(spark, tables_dir))


def numeric_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.numeric_histogram(_cat(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_revenue(_cat(spark, tables_dir))


def revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.revenue_pivot(_cat(spark, tables_dir))


def monthly_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_order_rows(_cat(spark, tables_dir))


def monthly_revenue_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_revenue_filled(_cat(spark, tables_dir))


def monthly_review_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_review_score(_cat(spark, tables_dir))


def wait_days_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.wait_days_distribution(_cat(spark, tables_dir))


def monthly_orders_purchased(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_orders_purchased(_cat(spark, tables_dir))


def delay_days_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.delay_days_distribution(_cat(spark, tables_dir))


def monthly_shipping_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_shipping_delay(_cat(spark, tables_dir))


def monthly_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the monthly report table; returns the written rows."""
    return _write_and_read(spark, metrics.monthly_metrics_report(_cat(spark, tables_dir)), "monthly_report")


def seller_monthly_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.seller_monthly_lateness(_cat(spark, tables_dir))


def state_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.state_delivery_delay(_cat(spark, tables_dir))


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.category_monthly_revenue(_cat(spark, tables_dir))


def repeat_buyer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.repeat_buyer_share(_cat(spark, tables_dir))


# Profiles and data quality


def _profiled(cat: Catalog) -> dict[str, DataFrame]:
    return {name: cat[name] for name in profiling.PROFILED_TABLES}


def _save_profile(spark: SparkSession, profile: DataFrame, name: str) -> DataFrame:
    root = storage.tables_root(spark)
    path = storage.write_snapshot(profile, root, name, partition_by=["table_name"])
    saved = spark.read.parquet(path)
    return saved.select(*profile.columns)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the five main tables and save the profile partitioned by table."""
    return _save_profile(spark, profiling.table_profile(_profiled(_cat(spark, tables_dir))), "table_profile")


def table_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile with approximate distinct counts and quartiles, saved partitioned by table."""
    profile = profiling.table_profile(_profiled(_cat(spark, tables_dir)), approximate=True)
    return _save_profile(spark, profile, "table_profile_approx")


def profile_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_correlations(_profiled(_cat(spark, tables_dir)))


def column_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of number columns and association of text columns in the profiled tables."""
    cat = _cat(spark, tables_dir)
    return links.column_links({name: cat[name] for name in profiling.PROFILED_TABLES})


def reference_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the nine tables refer to which others."""
    return links.reference_discovery(_cat(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_values(dict(_cat(spark, tables_dir)))


def missing_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_by_status(_cat(spark, tables_dir)["shop_orders"])


def describe_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    bridge = matching.matching_table_all_sellers(_cat(spark, tables_dir))
    return profiling.describe_columns(bridge, matching.BRIDGE_COLUMNS)


def join_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return profiling.join_cardinality(
        [
            ("shop_orders", "order_id", cat["shop_orders"]),
            ("shoppers", "customer_id", cat["shoppers"]),
            ("order_items", "order_id", cat["order_items"]),
            ("products", "product_id", cat["products"]),
            ("sellers", "seller_id", cat["sellers"]),
            ("matching_table", "order_id", matching.matching_table(cat)),
        ]
    )


# Statistics


def significant_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.significant_coefficients(orders.order_training_data(_cat(spark, tables_dir)))


def grouped_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.grouped_density(orders.order_training_data(_cat(spark, tables_dir)), "wait_time", "review_score")


# Wait-time models


def _order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_training_data(_cat(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_features.feature_matrix(_order_features(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = model_features.feature_matrix(_order_features(spark, tables_dir))
    return model_features.train_test_split(rows, wait.TREE_TEST_SHARE)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = model_features.feature_matrix(_order_features(spark, tables_dir))
    split = model_features.train_test_split(rows, wait.TREE_TEST_SHARE).persist()
    scaled = model_features.minmax_scale(split, len(model_features.ORDER_FEATURES))
    return scaled.select("order_id", "is_test", "scaled")


def wait_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_error(spark, wait.wait_decision_tree(_order_features(spark, tables_dir)), "wait_decision_tree")


def wait_huber_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    storage.checkpoint_root(spark)
    return _with_error(spark, wait.wait_huber_boosting(_order_features(spark, tables_dir)), "wait_huber_boosting")


def wait_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = wait.wait_random_forest(orders.order_training_parcel(_cat(spark, tables_dir)))
    return _with_error(spark, scored, "wait_random_forest")


def delivery_promise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promise held-out orders a number of days; writes the promises and, as ``delivery_promise_shares``, how many hold."""
    promised = _write_and_read(spark, promise.delivery_promise(_cat(spark, tables_dir)), "delivery_promises")
    storage.write_snapshot(promise.in_time_shares(promised), storage.tables_root(spark), "delivery_promise_shares")
    return promised


def regression_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wait.regression_mse(_order_features(spark, tables_dir))


def model_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search wait-time pipelines on the order features plus both promised-wait columns."""
    return search.model_search(orders.order_training_estimate(_cat(spark, tables_dir)))


def model_export_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the wait-time tree, save it, load it back and score every feature row with both."""
    training = _order_features(spark, tables_dir)
    model = wait.fit_tree_model(training)
    path = "/".join([storage.tables_root(spark), "models", "wait_decision_tree", storage.new_version()])
    return wait.export_and_score(model, path, wait.complete_feature_rows(training))


def wait_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three wait-time models on one split and write the leaderboard table."""
    storage.checkpoint_root(spark)
    cat = _cat(spark, tables_dir)
    training = orders.order_training_data(cat).persist()
    board = wait.wait_model_comparison(training, orders.order_training_parcel(cat, training))
    return _write_and_read(spark, board, "wait_model_leaderboard")


def five_star_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changes an order's odds of five stars, significant terms only."""
    return stats.significant_odds(orders.order_training_data(_cat(spark, tables_dir)))


# Persons, baskets and review words


def customer_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the feature table of persons; returns the written rows."""
    return _write_and_read(spark, customers.customer_training_data(_cat(spark, tables_dir)), "customer_features")


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.customer_lifetime_value(_cat(spark, tables_dir))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost against payments of every order; orders that don't balance are written as ``unbalanced_orders``."""
    found = _write_and_read(spark, payments.payment_reconciliation(_cat(spark, tables_dir)), "payment_reconciliation")
    storage.write_snapshot(found.where("difference != 0"), storage.tables_root(spark), "unbalanced_orders")
    return found


def repeat_buyer_review_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_buyer_review_gap(_cat(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(_cat(spark, tables_dir))


def review_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_word_scores(_cat(spark, tables_dir))


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count broken references, and write each child table's broken rows as ``broken_<table>``."""
    cat = _cat(spark, tables_dir)
    for child in dict.fromkeys(reference[0] for reference in references.REFERENCES):
        storage.write_snapshot(references.broken_rows(cat, child), storage.tables_root(spark), f"broken_{child}")
    return references.broken_references(cat)


# Written tables and exports


def feature_tables_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order, seller, product and review feature tables; one row per table."""
    return feature_tables.build_feature_tables(spark, _cat(spark, tables_dir), storage.tables_root(spark))


def matching_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the bridge table as headed CSV and return the rows read back."""
    path = "/".join([storage.tables_root(spark), "exports", "matching_table", storage.new_version()])
    return feature_tables.export_matching_csv(spark, _cat(spark, tables_dir), path)
