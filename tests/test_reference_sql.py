"""Each job with reference SQL returns the same rows as DuckDB."""

import pytest

from barlake.plans import exports, extract, forecast, market, quality, studies
from conftest import assert_same_rows, duckdb_rows

TABLES = ("daily_bars", "symbols", "countries", "landed_lines", "predictions", "web_pages")

CASES = [
    (market.investment_growth, market.INVESTMENT_GROWTH_SQL),
    (market.log2_returns, market.LOG2_RETURNS_SQL),
    (market.return_since_start, market.RETURN_SINCE_START_SQL),
    (market.min_max_with_dates, market.MIN_MAX_WITH_DATES_SQL),
    (market.monthly_extremes, market.MONTHLY_EXTREMES_SQL),
    (market.ticker_performance, market.TICKER_PERFORMANCE_SQL),
    (market.row_counts_per_ticker, market.ROW_COUNTS_PER_TICKER_SQL),
    (market.sector_distribution, market.SECTOR_DISTRIBUTION_SQL),
    (market.date_bounds, market.DATE_BOUNDS_SQL),
    (market.sector_coverage, market.SECTOR_COVERAGE_SQL),
    (market.country_coordinates, market.COUNTRY_COORDINATES_SQL),
    (market.symbols_by_country, market.SYMBOLS_BY_COUNTRY_SQL),
    (market.latest_prices, market.LATEST_PRICES_SQL),
    (market.top_gainers, market.TOP_GAINERS_SQL),
    (market.peak_by_period, market.PEAK_BY_PERIOD_SQL),
    (market.dedup_keep_first, market.DEDUP_KEEP_FIRST_SQL),
    (market.normalize_by_mean, market.NORMALIZE_BY_MEAN_SQL),
    (market.large_moves, market.LARGE_MOVES_SQL),
    (forecast.regression_losses, forecast.REGRESSION_LOSSES_SQL),
    (forecast.cross_entropy_loss, forecast.CROSS_ENTROPY_LOSS_SQL),
    (quality.detect_flat_bars, quality.DETECT_FLAT_BARS_SQL),
    (quality.partition_profile, quality.PARTITION_PROFILE_SQL),
    (exports.format_dates, exports.FORMAT_DATES_SQL),
    (market.cumulative_return, market.CUMULATIVE_RETURN_SQL),
    (market.investment_value_series, market.INVESTMENT_VALUE_SERIES_SQL),
    (market.price_statistics, market.PRICE_STATISTICS_SQL),
    (market.unusual_volume, market.UNUSUAL_VOLUME_SQL),
    (market.most_volatile, market.MOST_VOLATILE_SQL),
    (market.above_moving_average, market.ABOVE_MOVING_AVERAGE_SQL),
    (market.compare_averages, market.COMPARE_AVERAGES_SQL),
    (market.bars_in_month, market.BARS_IN_MONTH_SQL),
    (market.bars_for_sector, market.BARS_FOR_SECTOR_SQL),
    (market.top_days, market.TOP_DAYS_SQL),
    (extract.encode_pages_base64, extract.ENCODE_PAGES_BASE64_SQL),
    (market.candles, market.CANDLES_SQL),
    (market.pair_correlation, market.PAIR_CORRELATION_SQL),
    (market.consistent_growth, market.CONSISTENT_GROWTH_SQL),
    (market.slice_bars, market.SLICE_BARS_SQL),
    (market.ticker_history, market.TICKER_HISTORY_SQL),
    (market.bars_year_range, market.BARS_YEAR_RANGE_SQL),
    (market.distinct_values, market.DISTINCT_VALUES_SQL),
    (forecast.lag_features, forecast.LAG_FEATURES_SQL),
    (forecast.chronological_split, forecast.CHRONOLOGICAL_SPLIT_SQL),
    (forecast.minmax_scale, forecast.MINMAX_SCALE_SQL),
    (quality.schema_census, quality.SCHEMA_CENSUS_SQL),
    (studies.closest_peers, studies.CLOSEST_PEERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    import os

    from conftest import DATA_ROOT

    base = os.path.join(DATA_ROOT, folder)
    if job is market.investment_growth:
        got = job(spark, base, table=None).collect()
    else:
        got = job(spark, base).collect()
    want = duckdb_rows(base, sql, TABLES)
    assert_same_rows(got, want)
