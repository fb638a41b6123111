"""Each table query against its reference SQL, on the smallest input tables."""

import pytest

from tests.helpers import duck_rows, same_rows, spark_rows
from tickerforge.plans import analytics, analytics_sql, dashboard, panel, training, training_sql, valuation

CASES = [
    (panel.curated_prices, panel.CURATED_PRICES_SQL),
    (panel.fundamentals_first_row, panel.FUNDAMENTALS_FIRST_ROW_SQL),
    (panel.securities_lookup, panel.SECURITIES_LOOKUP_SQL),
    (panel.trailing_returns_table, panel.TRAILING_RETURNS_SQL),
    (panel.labelled_panel, panel.LABELLED_PANEL_SQL),
    (dashboard.request_ranges, dashboard.REQUEST_RANGES_SQL),
    (dashboard.request_cache_hits, dashboard.REQUEST_CACHE_HITS_SQL),
    (dashboard.request_members, dashboard.REQUEST_MEMBERS_SQL),
    (dashboard.index_close_series, dashboard.INDEX_CLOSE_SERIES_SQL),
    (dashboard.basket_movement, dashboard.BASKET_MOVEMENT_SQL),
    (dashboard.request_price_history, dashboard.REQUEST_PRICE_HISTORY_SQL),
    (dashboard.ticker_signal_features, dashboard.TICKER_SIGNAL_FEATURES_SQL),
    (dashboard.signal_features, dashboard.SIGNAL_FEATURES_SQL),
    (analytics.label_classes, analytics_sql.LABEL_CLASSES_SQL),
    (analytics.feature_scaling_fit, analytics_sql.FEATURE_SCALING_FIT_SQL),
    (analytics.panel_stage_sizes, analytics_sql.PANEL_STAGE_SIZES_SQL),
    (analytics.return_box_stats, analytics_sql.RETURN_BOX_STATS_SQL),
    (analytics.return_box_outliers, analytics_sql.RETURN_BOX_OUTLIERS_SQL),
    (analytics.return_histogram, analytics_sql.RETURN_HISTOGRAM_SQL),
    (analytics.return_density, analytics_sql.RETURN_DENSITY_SQL),
    (analytics.return_scatter_points, analytics_sql.RETURN_SCATTER_POINTS_SQL),
    (analytics.return_scatter_grid, analytics_sql.RETURN_SCATTER_GRID_SQL),
    (analytics.sector_label_counts, analytics_sql.SECTOR_LABEL_COUNTS_SQL),
    (analytics.latest_ticker_labels, analytics_sql.LATEST_TICKER_LABELS_SQL),
    (analytics.sector_mean_returns, analytics_sql.SECTOR_MEAN_RETURNS_SQL),
    (analytics.top_3m_returns, analytics_sql.TOP_3M_RETURNS_SQL),
    (analytics.ticker_panel_coverage, analytics_sql.TICKER_PANEL_COVERAGE_SQL),
    (analytics.apply_saved_scaling, analytics_sql.APPLY_SAVED_SCALING_SQL),
    (analytics.input_quality_counts, analytics_sql.INPUT_QUALITY_COUNTS_SQL),
    (training.same_class_neighbours, training_sql.SAME_CLASS_NEIGHBOURS_SQL),
    (valuation.daily_valuation, valuation.DAILY_VALUATION_SQL),
    (analytics.ticker_drawdowns, analytics_sql.TICKER_DRAWDOWNS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    df = query(spark, small_dir)
    assert same_rows(spark_rows(df), duck_rows(small_dir, sql, df.columns))
