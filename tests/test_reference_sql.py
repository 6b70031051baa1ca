"""Every job with reference SQL returns the same rows as DuckDB running it,
on the regular tables and on a copy with nulls, repeated rows and keys."""

import os

import pytest

from meridian.plans import point_jobs as P
from meridian.plans import retail_jobs as R
from meridian.plans import sales_tables as S
from meridian.plans.sql import load_all
from meridian.streaming import points as SP
from meridian.streaming import popularity as SR

from .helpers import assert_same_rows, duck, rows_of, spark_rows

JOBS = {
    "filter_sales": R.filter_sales_job,
    "project_purchases": R.project_purchases_job,
    "row_count": R.row_count_job,
    "distinct_purchases": R.distinct_purchases_job,
    "product_popularity": R.product_popularity_job,
    "popularity_from_pairs": R.popularity_from_pairs_job,
    "bucketed_popularity": R.bucketed_popularity_job,
    "purchase_counts": R.purchase_counts_job,
    "top_products": R.top_products_job,
    "list_products": R.list_products_job,
    "popularity_by_country": R.popularity_by_country_job,
    "popularity_by_region": R.popularity_by_region_job,
    "top_products_per_country": R.top_products_per_country_job,
    "country_summary": R.country_summary_job,
    "bought_together": R.bought_together_job,
    "product_returns": R.product_returns_job,
    "customer_retention": R.customer_retention_job,
    "product_recommendations": R.product_recommendations_job,
    "clean_purchases": S.clean_purchases_job,
    "customer_breadth": R.customer_breadth_job,
    "popularity_consistency_check": R.popularity_consistency_check_job,
    "popularity_by_month": R.popularity_by_month_job,
    "popularity_change": R.popularity_change_job,
    "popularity_report": R.popularity_report_job,
    "popularity_report_from_files": R.popularity_report_from_files_job,
    "scan_transactions": R.scan_transactions_job,
    "purchase_line_quarantine": R.purchase_line_quarantine_job,
    "sales_quality_report": S.sales_quality_report_job,
    "dedup_purchases": S.dedup_purchases_job,
    "ingest_purchase_files": S.ingest_purchase_files_job,
    "popularity_table_merge": S.popularity_table_merge_job,
    "streaming_popularity": SR.streaming_popularity_job,
    "streaming_distinct_purchases": SR.streaming_distinct_purchases_job,
    "streaming_windowed_popularity": SR.streaming_windowed_popularity_job,
    "distance_to": P.distance_to_job,
    "assign_nearest": P.assign_nearest_job,
    "streaming_label_points": SP.streaming_label_points_job,
    "center_weights": P.center_weights_job,
    "uncovered_points": P.uncovered_points_job,
    "farthest_points": P.farthest_points_job,
    "kcenter_objective": P.kcenter_objective_job,
    "assign_parts": P.assign_parts_job,
    "duplicate_points": P.duplicate_points_job,
    "pairwise_distances": P.pairwise_distances_job,
    "radius_join": P.radius_join_job,
    "ball_weights": P.ball_weights_job,
    "densest_ball": P.densest_ball_job,
    "initial_radius": P.initial_radius_job,
    "nearest_neighbor_distance": P.nearest_neighbor_distance_job,
    "validate_points": P.validate_points_job,
    "farthest_first": P.farthest_first_job,
    "plain_kcenter": P.plain_kcenter_job,
    "greedy_cover": P.greedy_cover_job,
    "weighted_kcenter_outliers": P.weighted_kcenter_outliers_job,
    "clustering_report": P.clustering_report_job,
    "point_set_summary": P.point_set_summary_job,
    "ingest_point_files": P.ingest_point_files_job,
    "two_round_clustering_job": P.two_round_clustering_job,
    "scan_points": P.scan_points_job,
}

ORDERED = {"top_products", "list_products", "farthest_points", "popularity_report", "popularity_report_from_files"}
SQL = load_all()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    got_df = JOBS[name](spark, base)
    want_df = duck(SQL[name], base)
    cols = list(got_df.columns)
    assert sorted(cols) == sorted(want_df.columns)
    assert_same_rows(spark_rows(got_df, cols), rows_of(want_df, cols), ordered=name in ORDERED)
