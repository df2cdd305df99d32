"""Profiling and feature jobs over the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.operators import features as feat
from stockplan.operators import profile
from stockplan.operators import promotions as promo
from stockplan.operators.panel import holdout_cutoff as cutoff_summary
from stockplan.operators.panel import series_cohort as cohort_of
from stockplan.plans.loading import CUTOFF_CTE, PANEL_CTE
from stockplan.plans.run import Run


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).panel


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct stores, items and series, date range of the clean panel."""
    return profile.panel_profile(_panel(spark, root))


def panel_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """The panel profile with HyperLogLog++ distinct counts (2% relative standard error)."""
    return profile.panel_profile(_panel(spark, root), approximate=True)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units per day over all series."""
    return profile.daily_totals(_panel(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals with the centred 30-day moving average."""
    return profile.centered_mean(profile.daily_totals(_panel(spark, root)), 30)


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units per calendar year."""
    return profile.yearly_totals(_panel(spark, root))


def annual_growth(spark: SparkSession, root: str) -> DataFrame:
    """Compound annual growth from the first to the last year, and the last year's units."""
    return profile.annual_growth(profile.yearly_totals(_panel(spark, root)))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per series-day by weekday."""
    return profile.weekday_profile(_panel(spark, root))


def month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per series-day by calendar month."""
    return profile.month_profile(_panel(spark, root))


def weekend_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Weekend mean over weekday mean, as a percentage uplift."""
    return profile.weekend_uplift(profile.weekday_profile(_panel(spark, root)))


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    """The month with the highest mean units per series-day."""
    return profile.peak_month(profile.month_profile(_panel(spark, root)))


def store_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units per store."""
    return profile.store_totals(_panel(spark, root))


def store_spread_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Busiest store's units over the quietest store's."""
    return profile.store_spread(profile.store_totals(_panel(spark, root)))


def store_item_mean_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily units of every store-item pair, in long form."""
    return profile.store_item_means(_panel(spark, root))


def store_item_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """The demand matrix with a row for each store and a column for each item of the product table.

    The items' ids become column names, so there can be as many as Spark pivots (10,000 unless set otherwise).
    """
    run = Run(spark, root)
    items = [r[0] for r in run.table("products").select(F.col("item").cast("bigint")).distinct().orderBy("item").collect()]
    return profile.demand_matrix(profile.store_item_means(run.panel), items)


def sales_by_region_category(spark: SparkSession, root: str) -> DataFrame:
    """Yearly units by store region and product category."""
    run = Run(spark, root)
    return profile.region_category_year(run.panel, run.table("stores"), run.table("products"))


def category_month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per series-day by category and month, marking each category's peak month."""
    run = Run(spark, root)
    return profile.category_month_profile(run.panel, run.table("products"))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how much more promoted days sell than comparable days, and what the lower price does to revenue."""
    run = Run(spark, root)
    return promo.promotion_uplift(run.daily, run.table("promotions"), run.table("products"))


def holdout_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Last date, cutoff of the standard horizon and the rows on each side."""
    run = Run(spark, root)
    return cutoff_summary(run.panel, run.horizon)


def series_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation cohort: in every store, items one more than a multiple of four."""
    return cohort_of(_panel(spark, root))


def regularize_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every series on a complete daily calendar from its first to its last date."""
    return Run(spark, root).daily


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every day of the daily panel."""
    return feat.calendar_features(Run(spark, root).daily)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Sales of the same series 90, 180, 364 and 728 days earlier."""
    run = Run(spark, root)
    return feat.lag_features(run.daily, horizon=run.horizon)


def lagged_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """28-day means of the same series ending 90 and 364 days back."""
    run = Run(spark, root)
    return feat.lagged_rolling_means(run.daily, horizon=run.horizon)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The leak-free model input for every series-day."""
    run = Run(spark, root)
    return feat.feature_table(run.daily, horizon=run.horizon)


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows a model may learn from: history days with target and all features present."""
    run = Run(spark, root)
    return feat.training_rows(feat.feature_table(run.daily, horizon=run.horizon), run.cutoff)


PANEL_PROFILE_SQL = f"""WITH {PANEL_CTE}
SELECT count(*) AS rows, count(DISTINCT store) AS stores, count(DISTINCT item) AS items,
       min(date) AS date_min, max(date) AS date_max,
       count(DISTINCT store) * count(DISTINCT item) AS series,
       (SELECT count(*) FROM (SELECT DISTINCT store, item FROM panel)) AS observed_series
FROM panel"""

DAILY_TOTALS_SQL = f"WITH {PANEL_CTE} SELECT date, CAST(sum(sales) AS BIGINT) AS sales FROM panel GROUP BY date"

DAILY_TREND_SQL = f"""WITH {PANEL_CTE}, d AS (SELECT date, CAST(sum(sales) AS BIGINT) AS sales FROM panel GROUP BY date)
SELECT date, sales,
       CASE WHEN count(sales) OVER w = 30 THEN avg(sales) OVER w END AS trend
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)"""

YEARLY_TOTALS_SQL = f"WITH {PANEL_CTE} SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(sales) AS BIGINT) AS sales FROM panel GROUP BY 1"

ANNUAL_GROWTH_SQL = f"""WITH {PANEL_CTE}, y AS (SELECT year(date) AS year, sum(sales) AS sales FROM panel GROUP BY 1),
a AS (SELECT count(*) AS n, arg_min(sales, year) AS first_sales, arg_max(sales, year) AS last_sales, max(year) AS last_year FROM y)
SELECT CASE WHEN n > 1 AND first_sales > 0 THEN 100 * (pow(last_sales / first_sales, 1.0 / (n - 1)) - 1) END AS growth_pct,
       CAST(last_year AS INTEGER) AS last_year, CAST(last_sales AS BIGINT) AS last_year_units
FROM a"""

WEEKDAY_PROFILE_SQL = f"""WITH {PANEL_CTE}
SELECT CAST(isodow(date) - 1 AS INTEGER) AS dow, dayname(min(date)) AS dow_name, avg(sales) AS avg_sales
FROM panel GROUP BY 1"""

MONTH_PROFILE_SQL = f"WITH {PANEL_CTE} SELECT CAST(month(date) AS INTEGER) AS month, avg(sales) AS avg_sales FROM panel GROUP BY 1"

WEEKEND_UPLIFT_SQL = f"""WITH {PANEL_CTE}, w AS (SELECT isodow(date) - 1 AS dow, avg(sales) AS m FROM panel GROUP BY 1)
SELECT 100 * (avg(m) FILTER (WHERE dow >= 5) / NULLIF(avg(m) FILTER (WHERE dow < 5), 0) - 1) AS uplift_pct FROM w"""

PEAK_MONTH_SQL = f"""WITH {PANEL_CTE}, m AS (SELECT CAST(month(date) AS INTEGER) AS month, avg(sales) AS avg_sales FROM panel GROUP BY 1)
SELECT month, avg_sales FROM m WHERE avg_sales IS NOT NULL ORDER BY avg_sales DESC, month LIMIT 1"""

STORE_TOTALS_SQL = f"WITH {PANEL_CTE} SELECT store, CAST(sum(sales) AS BIGINT) AS sales FROM panel GROUP BY store"

STORE_SPREAD_RATIO_SQL = f"""WITH {PANEL_CTE}, t AS (SELECT store, sum(sales) AS sales FROM panel GROUP BY store HAVING sum(sales) IS NOT NULL)
SELECT CASE WHEN min(sales) > 0 THEN max(sales) / min(sales) END AS max_min_ratio,
       (SELECT store FROM t ORDER BY sales DESC, store LIMIT 1) AS busiest_store,
       (SELECT store FROM t ORDER BY sales, store LIMIT 1) AS quietest_store
FROM t"""

STORE_ITEM_MEAN_MATRIX_SQL = f"WITH {PANEL_CTE} SELECT store, item, avg(sales) AS avg_sales, count(sales) AS days FROM panel GROUP BY store, item"

SALES_BY_REGION_CATEGORY_SQL = f"""WITH {PANEL_CTE}
SELECT CAST(year(p.date) AS INTEGER) AS year, s.region, c.category, CAST(sum(p.sales) AS BIGINT) AS units,
       count(DISTINCT (p.store, p.item)) AS series, count(DISTINCT p.store) AS stores
FROM panel p JOIN stores s USING (store) JOIN products c USING (item) GROUP BY 1, 2, 3"""

CATEGORY_MONTH_PROFILE_SQL = f"""WITH {PANEL_CTE}, m AS (
    SELECT c.category, CAST(month(p.date) AS INTEGER) AS month, avg(p.sales) AS avg_sales
    FROM panel p JOIN products c USING (item) GROUP BY 1, 2)
SELECT category, month, avg_sales,
       row_number() OVER (PARTITION BY category ORDER BY avg_sales DESC NULLS LAST, month) = 1 AS peak
FROM m"""

HOLDOUT_CUTOFF_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE}
SELECT last_date, cutoff,
       (SELECT count(*) FROM panel WHERE date < cutoff) AS history_rows,
       (SELECT count(*) FROM panel WHERE date >= cutoff) AS holdout_rows
FROM cut"""

SERIES_COHORT_SQL = f"WITH {PANEL_CTE} SELECT DISTINCT store, item FROM panel WHERE (item - 1) % 4 = 0"

DAILY_CTE = """
bounds AS (SELECT store, item, min(date) AS d0, max(date) AS d1 FROM panel GROUP BY store, item),
cal AS (SELECT store, item, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
daily AS (
    SELECT c.date, c.store, c.item, p.sales, p.store IS NULL AS inserted
    FROM cal c LEFT JOIN panel p ON p.store = c.store AND p.item = c.item AND p.date = c.date
)
"""
"""SQL common table expression ``daily``: the panel on a complete daily calendar per series."""

REGULARIZE_DAILY_PANEL_SQL = f"WITH {PANEL_CTE}, {DAILY_CTE} SELECT * FROM daily"

CALENDAR_FEATURES_SQL = f"""WITH {PANEL_CTE}, {DAILY_CTE}
SELECT store, item, date, sales, CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofyear(date) AS INTEGER) AS doy, CAST(year(date) AS INTEGER) AS year,
       CAST(isodow(date) >= 6 AS INTEGER) AS weekend
FROM daily"""

_LAGS_SQL = """
       lag(sales, 90) OVER w AS lag_90, lag(sales, 180) OVER w AS lag_180,
       lag(sales, 364) OVER w AS lag_364, lag(sales, 728) OVER w AS lag_728"""
_ROLLS_SQL = """
       CASE WHEN count(sales) OVER r90 = 28 THEN avg(sales) OVER r90 END AS roll_90,
       CASE WHEN count(sales) OVER r364 = 28 THEN avg(sales) OVER r364 END AS roll_364"""
_WINDOWS_SQL = """
WINDOW w AS (PARTITION BY store, item ORDER BY date),
       r90 AS (PARTITION BY store, item ORDER BY date ROWS BETWEEN 117 PRECEDING AND 90 PRECEDING),
       r364 AS (PARTITION BY store, item ORDER BY date ROWS BETWEEN 391 PRECEDING AND 364 PRECEDING)"""
_CALENDAR_SQL = """
       CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofyear(date) AS INTEGER) AS doy, CAST(year(date) AS INTEGER) AS year,
       CAST(isodow(date) >= 6 AS INTEGER) AS weekend"""

LAG_FEATURES_SQL = f"WITH {PANEL_CTE}, {DAILY_CTE} SELECT store, item, date, sales, {_LAGS_SQL} FROM daily {_WINDOWS_SQL}"

LAGGED_ROLLING_MEANS_SQL = f"WITH {PANEL_CTE}, {DAILY_CTE} SELECT store, item, date, {_ROLLS_SQL} FROM daily {_WINDOWS_SQL}"

FEATURES_CTE = f"""
features AS (SELECT store, item, date, sales, {_LAGS_SQL}, {_ROLLS_SQL}, {_CALENDAR_SQL} FROM daily {_WINDOWS_SQL})
"""
"""SQL common table expression ``features``: the model input table."""

FEATURE_TABLE_SQL = f"WITH {PANEL_CTE}, {DAILY_CTE}, {FEATURES_CTE} SELECT * FROM features"

TRAINING_ROWS_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE}, {DAILY_CTE}, {FEATURES_CTE}
SELECT f.* FROM features f, cut
WHERE f.date < cut.cutoff AND f.sales IS NOT NULL
  AND lag_90 IS NOT NULL AND lag_180 IS NOT NULL AND lag_364 IS NOT NULL AND lag_728 IS NOT NULL
  AND roll_90 IS NOT NULL AND roll_364 IS NOT NULL"""

PROMOTION_UPLIFT_SQL = f"""WITH {PANEL_CTE},
usable AS (
    SELECT promo_id, store, item, promo_date AS date,
           CASE WHEN regular_price > 0 AND isfinite(regular_price) THEN regular_price END AS regular_price,
           CASE WHEN promo_price > 0 AND isfinite(promo_price) THEN promo_price END AS promo_price
    FROM promotions
),
offers AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY store, item, date ORDER BY promo_price NULLS LAST, promo_id) = 1
),
plain AS (SELECT * FROM panel ANTI JOIN offers USING (store, item, date)),
compared AS (
    SELECT p.store, p.item, p.date, p.sales, o.regular_price, o.promo_price, avg(n.sales) AS expected
    FROM panel p JOIN offers o USING (store, item, date)
    JOIN plain n ON n.store = p.store AND n.item = p.item AND abs(n.date - p.date) IN (7, 14, 21, 28)
    WHERE p.sales IS NOT NULL GROUP BY ALL HAVING avg(n.sales) IS NOT NULL
)
SELECT category, count(*) AS n_days, CAST(sum(sales) AS BIGINT) AS units, sum(expected) AS expected_units,
       CASE WHEN sum(expected) > 0 THEN 100 * (sum(sales) / sum(expected) - 1) END AS uplift_pct,
       sum(promo_price * sales - regular_price * expected) AS revenue_change
FROM compared JOIN products USING (item) GROUP BY category"""
