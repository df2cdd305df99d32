"""Stock policy jobs: sizing, replay of the holdout demand, service, cost and concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.operators import ledger as led
from stockplan.operators import policy as pol
from stockplan.functions import round_even
from stockplan.operators.boosting import BoostingParams
from stockplan.operators.forecast import baseline_forecasts
from stockplan.operators.panel import regularize_daily
from stockplan.plans.forecasting import (
    DEFAULT_BOOSTING, fit_all, future, holdout_errors, residual_sigma_of, rolling_runs, smoother_of_all,
)
from stockplan.plans.loading import CUTOFF_CTE, PANEL_CTE
from stockplan.plans.run import Run
from stockplan.sources.sales import spread


def _history_stats(run: Run) -> DataFrame:
    return pol.demand_stats(run.panel.filter(F.col("date") < run.cutoff))


def _policies(run: Run, residuals: DataFrame | None = None) -> DataFrame:
    residuals = residual_sigma_of(run) if residuals is None else residuals
    return pol.policy_table(_history_stats(run), residuals, run.config)


def _arrays(run: Run) -> DataFrame:
    return led.demand_arrays(run.panel, run.cutoff, run.last_day)


def _ledger(run: Run, policies: DataFrame) -> DataFrame:
    cfg = run.config
    return led.stock_ledger(_arrays(run), policies, run.cutoff, cfg.review_days, cfg.lead_time_days)


def demand_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per series: history days, mean and sample standard deviation of daily sales."""
    return _history_stats(Run(spark, root))


def policy_table(spark: SparkSession, root: str) -> DataFrame:
    """Order-up-to policy per series, sized with forecast-error sigma and with demand sigma."""
    return _policies(Run(spark, root))


def policy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean safety stock and EOQ per policy, and the safety stock reduction against history."""
    return pol.policy_summary(_policies(Run(spark, root)))


def holdout_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand of every series over the holdout, one value per day."""
    run = Run(spark, root)
    return led.explode_demand(_arrays(run), run.cutoff)


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock ledger of both policies replaying the holdout demand."""
    run = Run(spark, root)
    return _ledger(run, _policies(run))


def service_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate and mean stock each policy achieved in the replay."""
    run = Run(spark, root)
    return led.service_summary(_ledger(run, _policies(run)))


def policy_cost_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Annual holding cost per policy and savings against the historical policy."""
    run = Run(spark, root)
    cfg = run.config
    return led.cost_comparison(_ledger(run, _policies(run)), cfg.unit_cost, cfg.holding_rate)


def _seasonal_naive_errors(run: Run) -> DataFrame:
    """Holdout sales and seasonal naive forecasts from a stored panel, read in tasks that hold a bounded number of rows."""
    daily = regularize_daily(spread(run.panel, run.sales_rows, *KEYS))
    rows = baseline_forecasts(daily, run.cutoff, horizon=run.horizon)
    return rows.select(*KEYS, "date", "sales", F.col("seasonal_naive").alias("forecast"))


def policy_comparison_seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    """The whole policy comparison with the forecast policy's sigma taken from seasonal naive errors.

    Writes the panel, the per-series policy table and the daily ledger to the run folder, then summarises them.
    """
    run = Run(spark, root)
    cfg = run.config
    panel_path = run.folder("snaive_panel")
    run.panel.write.mode("overwrite").parquet(panel_path)
    run.panel = spark.read.parquet(panel_path)  # history, errors and demand all read the stored rows
    errors = _seasonal_naive_errors(run)
    policies_path, ledger_path = run.folder("snaive_policy_table"), run.folder("snaive_stock_ledger")
    _policies(run, pol.residual_sigma(errors)).write.mode("overwrite").parquet(policies_path)
    policies = spark.read.parquet(policies_path)
    _ledger(run, policies).write.mode("overwrite").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    sizing = pol.policy_summary(policies)
    service = led.service_summary(ledger).drop("n_series")
    cost = led.cost_comparison(ledger, cfg.unit_cost, cfg.holding_rate)
    return sizing.join(service, "policy", "left").join(cost, "policy", "left").select(
        "policy", "n_series", "avg_safety_stock", "reduction_pct", "avg_eoq", "fill_rate_pct",
        "avg_on_hand", "annual_holding_cost", "savings", "savings_pct",
    )


def pareto_curve(spark: SparkSession, root: str) -> DataFrame:
    """Series ranked by annual sales value with the cumulative share of the total."""
    run = Run(spark, root)
    return pol.pareto_curve(_history_stats(run), run.config.unit_cost)


def top_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of annual sales value held by the top fifth of series."""
    run = Run(spark, root)
    return pol.top_share(pol.pareto_curve(_history_stats(run), run.config.unit_cost, with_total=True), 0.2)


SERVICE_PLANS = {"uniform": (0.95, 0.95), "differentiated": (0.99, 0.90)}
"""Service levels of the vital few and of the rest."""

SERVICE_LEVELS = (0.8, 0.85, 0.9, 0.95, 0.975, 0.99, 0.995)


def service_cost_curve(spark: SparkSession, root: str, levels: Sequence[float] = SERVICE_LEVELS) -> DataFrame:
    """What each service target costs in stock and money, and the fill rate it brings, for both policies."""
    run = Run(spark, root)
    sized = pol.policies_by_level(_policies(run), levels, run.config)
    z = F.round(pol.service_z(F.col("tier")), 4).alias("z")
    return led.service_by_tier(_arrays(run), sized, run.config).select(
        F.col("plan").alias("policy"), F.col("tier").alias("service_level"), z, "n_series",
        "avg_safety_stock", "fill_rate_pct", "avg_on_hand", "annual_holding_cost",
    )


def differentiated_service(spark: SparkSession, root: str, plans: dict[str, tuple[float, float]] = SERVICE_PLANS) -> DataFrame:
    """Stock, fill rate and holding cost by tier when the series with most sales value get a higher service target."""
    run = Run(spark, root)
    curve = pol.pareto_curve(_history_stats(run), run.config.unit_cost, with_total=True)
    sized = _policies(run).filter(F.col("policy") == "forecast")
    z_of = {name: tuple(F.round(pol.service_z(F.lit(level)), 4) for level in levels) for name, levels in plans.items()}
    return led.service_by_tier(_arrays(run), pol.tiered_policies(sized, curve, z_of, run.config), run.config)


def holt_winters_all_series(spark: SparkSession, root: str) -> DataFrame:
    """Holt-Winters fit status of every series, and the stock its holdout errors call for.

    The daily forecasts are stored in the run folder.
    """
    run = Run(spark, root)
    forecasts = smoother_of_all(run)
    status = forecasts.groupBy(*KEYS).agg(F.max("status").alias("status"))
    errors = status.join(holdout_errors(run, forecasts), list(KEYS), "left").na.fill(0, ["n_rows"])
    return pol.sized_by_errors(_history_stats(run), errors, run.config).select(
        *KEYS, "status", "n_rows", "mu", "sigma_fcast", "safety_stock", "order_up_to"
    )


def replenishment_plan(spark: SparkSession, root: str, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Weekly order-up-to levels for the coming days, written to the run folder.

    Demand comes from a model of all known sales, the buffer from the errors of one that did not see the holdout.
    """
    run = Run(spark, root)
    path = run.folder("replenishment_plan")
    plan = pol.replenishment_plan(future(run, params), residual_sigma_of(run, params), run.last_day, run.config)
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_order_list(spark: SparkSession, root: str, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Today's orders in whole cases for every series still on sale, written to the run folder.

    Stock at hand and on order is what the replay of the forecast policy leaves after the last day of sales.
    """
    plan = replenishment_plan(spark, root, params)
    run = Run(spark, root)
    ledger = _ledger(run, _policies(run, residual_sigma_of(run, params)).filter(F.col("policy") == "forecast"))
    path = run.folder("store_order_list")
    today = plan.filter(F.col("review_date") == run.last_day)
    orders = pol.order_cases(today, led.stock_position(ledger, run.config.lead_time_days), run.table("products"))
    orders.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def equal_service_comparison(spark: SparkSession, root: str, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Stock and money the forecast policy saves at the fill rate of the historical policy.

    The policies and the demand, which each step of the search reads, are written to the run folder first.
    """
    run = Run(spark, root)

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(run.folder(name))
        return spark.read.parquet(run.folder(name))

    policies = stored("equal_service_policies", _policies(run, residual_sigma_of(run, params)))
    return led.equal_service(stored("equal_service_demand", _arrays(run)), policies, run.config)


def rolling_policy_pilot(spark: SparkSession, root: str, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Both stock policies replayed on each of the last holdouts, sized on the forecast errors of the one before."""
    runs = rolling_runs(spark, root)
    fit_all(runs, params)
    out = spark.createDataFrame(
        [], "fold int, fold_start date, policy string, n_series bigint, avg_safety_stock double, fill_rate_pct double, avg_on_hand double"
    )
    for fold, run in runs.items():
        if fold - 1 not in runs:
            continue
        policies = _policies(run, residual_sigma_of(runs[fold - 1], params))
        replayed = policies.join(_arrays(run), list(KEYS), "left_semi")
        stock = replayed.groupBy("policy").agg(round_even(F.avg("safety_stock"), 1).alias("avg_safety_stock"))
        service = led.service_summary(_ledger(run, policies)).join(stock, "policy")
        out = out.unionByName(service.withColumn("fold", F.lit(fold)).withColumn("fold_start", run.cutoff))
    return out


def multi_year_replay(spark: SparkSession, root: str) -> DataFrame:
    """Service and stock of every series in each past year under the historical policy, resized each January."""
    run = Run(spark, root)
    return led.replay_by_year(run.daily, run.config)


def policy_grid_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Historical-sigma policy of every series under every parameter set."""
    run = Run(spark, root)
    return pol.policy_grid(run.panel, run.configs, run.first_day, run.last_day)


def service_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate, mean stock and holding cost of each parameter set's historical-sigma policy."""
    run = Run(spark, root)
    grid = pol.policy_grid(run.panel, run.configs, run.first_day, run.last_day)
    return led.service_by_config(run.panel, grid, run.configs, run.last_day)


DEMAND_STATS_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE}
SELECT store, item, count(sales) AS n_days, avg(sales) AS mu, stddev_samp(sales) AS sigma_hist
FROM panel, cut WHERE date < cut.cutoff GROUP BY store, item"""

HOLDOUT_DEMAND_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE},
series AS (SELECT DISTINCT store, item FROM panel, cut WHERE date >= cut.cutoff),
days AS (SELECT CAST(unnest(generate_series(cutoff, last_date, INTERVAL 1 DAY)) AS DATE) AS date FROM cut)
SELECT s.store, s.item, d.date, CAST(d.date - (SELECT cutoff FROM cut) AS INTEGER) AS t,
       CAST(greatest(coalesce(p.sales, 0), 0) AS DOUBLE) AS demand
FROM series s CROSS JOIN days d LEFT JOIN panel p ON p.store = s.store AND p.item = s.item AND p.date = d.date"""

PARETO_CURVE_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE},
v AS (
    SELECT store, item, avg(sales) * 365 * (SELECT unit_cost FROM plan_configs WHERE config_id = 1) AS annual_value
    FROM panel, cut WHERE date < cut.cutoff GROUP BY store, item HAVING avg(sales) IS NOT NULL
)
SELECT store, item, annual_value,
       row_number() OVER (ORDER BY annual_value DESC, store, item) AS rank,
       100 * sum(annual_value) OVER (ORDER BY annual_value DESC, store, item ROWS UNBOUNDED PRECEDING)
           / NULLIF(sum(annual_value) OVER (), 0) AS cum_pct
FROM v"""

TOP_SHARE_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE},
v AS (
    SELECT store, item, avg(sales) AS mu FROM panel, cut WHERE date < cut.cutoff GROUP BY store, item HAVING avg(sales) IS NOT NULL
),
c AS (
    SELECT row_number() OVER (ORDER BY mu DESC, store, item) AS rank,
           100 * sum(mu) OVER (ORDER BY mu DESC, store, item ROWS UNBOUNDED PRECEDING) / NULLIF(sum(mu) OVER (), 0) AS cum_pct,
           count(*) OVER () AS n
    FROM v
)
SELECT n AS n_series, CAST(least(floor(n * 0.2) + 1, n) AS BIGINT) AS top_rank, round_even(cum_pct, 1) AS share_pct
FROM c WHERE rank = least(floor(n * 0.2) + 1, n)"""

POLICY_GRID_BY_CONFIG_SQL = f"""WITH {PANEL_CTE},
last AS (SELECT max(date) AS d FROM panel),
cfg AS (SELECT *, (SELECT d FROM last) - CAST(horizon_days - 1 AS INTEGER) AS cutoff FROM plan_configs),
s AS (
    SELECT c.config_id, p.store, p.item, avg(p.sales) AS mu, stddev_samp(p.sales) AS sigma_hist
    FROM cfg c JOIN panel p ON p.date < c.cutoff GROUP BY c.config_id, p.store, p.item HAVING count(p.sales) >= 2
)
SELECT s.config_id, s.store, s.item, s.mu, s.sigma_hist,
       c.z * s.sigma_hist * sqrt(c.review_days + c.lead_time_days) AS safety_stock,
       s.mu * (c.review_days + c.lead_time_days) + c.z * s.sigma_hist * sqrt(c.review_days + c.lead_time_days) AS order_up_to,
       CASE WHEN s.mu >= 0 THEN sqrt(2 * 365 * s.mu * c.order_cost / (c.unit_cost * c.holding_rate)) END AS eoq
FROM s JOIN cfg c USING (config_id)"""


STOCK_LEDGER_CTE = """
hd AS (
    SELECT s.store, s.item, d.date, CAST(d.date - (SELECT cutoff FROM cut) AS INTEGER) AS t,
           CAST(greatest(coalesce(p.sales, 0), 0) AS DOUBLE) AS demand
    FROM (SELECT DISTINCT store, item FROM panel, cut WHERE date >= cut.cutoff) s
    CROSS JOIN (SELECT CAST(unnest(generate_series(cutoff, last_date, INTERVAL 1 DAY)) AS DATE) AS date FROM cut) d
    LEFT JOIN panel p ON p.store = s.store AND p.item = s.item AND p.date = d.date
),
cfg AS (SELECT * FROM plan_configs WHERE config_id = 1),
led AS (
    SELECT store, item, policy, order_up_to, -1 AS t, order_up_to AS on_hand,
           list_transform(range((SELECT lead_time_days FROM cfg)), lambda x: 0.0::DOUBLE) AS pipe,
           NULL::DOUBLE AS demand, NULL::DOUBLE AS received, NULL::DOUBLE AS shipped, NULL::DOUBLE AS lost, NULL::DOUBLE AS ordered
    FROM policies
    UNION ALL
    SELECT l.store, l.item, l.policy, l.order_up_to, d.t,
           l.on_hand + l.pipe[1] - least(l.on_hand + l.pipe[1], d.demand),
           list_concat(l.pipe[2:], [CASE WHEN d.t % (SELECT review_days FROM cfg) = 0 THEN greatest(
               l.order_up_to - (l.on_hand + l.pipe[1] - least(l.on_hand + l.pipe[1], d.demand))
               - coalesce(list_sum(l.pipe[2:]), 0), 0) ELSE 0 END]),
           d.demand, l.pipe[1], least(l.on_hand + l.pipe[1], d.demand), d.demand - least(l.on_hand + l.pipe[1], d.demand),
           CASE WHEN d.t % (SELECT review_days FROM cfg) = 0 THEN greatest(
               l.order_up_to - (l.on_hand + l.pipe[1] - least(l.on_hand + l.pipe[1], d.demand))
               - coalesce(list_sum(l.pipe[2:]), 0), 0) ELSE 0 END
    FROM led l JOIN hd d ON d.store = l.store AND d.item = l.item AND d.t = l.t + 1
),
ledger AS (SELECT * FROM led WHERE t >= 0)
"""
"""SQL of the daily stock replay as a recursive common table expression over ``policies``."""

POLICY_COMPARISON_SEASONAL_NAIVE_SQL = f"""WITH RECURSIVE {PANEL_CTE}, {CUTOFF_CTE},
stats AS (
    SELECT store, item, avg(sales) AS mu, stddev_samp(sales) AS sigma_hist
    FROM panel, cut WHERE date < cut.cutoff GROUP BY store, item
),
resid AS (
    SELECT p.store, p.item, stddev_samp(p.sales - o.sales) AS sigma_fcast
    FROM panel p CROSS JOIN cut
    LEFT JOIN panel o ON o.store = p.store AND o.item = p.item AND o.date = p.date - 364
    WHERE p.date >= cut.cutoff GROUP BY p.store, p.item
),
sized AS (
    SELECT s.store, s.item, s.mu, pol.policy, CASE pol.policy WHEN 'forecast' THEN r.sigma_fcast ELSE s.sigma_hist END AS sigma
    FROM stats s JOIN resid r USING (store, item)
    CROSS JOIN (VALUES ('forecast'), ('historical')) pol(policy)
    WHERE s.mu IS NOT NULL AND s.sigma_hist IS NOT NULL AND r.sigma_fcast IS NOT NULL
),
policies AS (
    SELECT z.store, z.item, z.policy, z.mu,
           c.z * z.sigma * sqrt(c.review_days + c.lead_time_days) AS safety_stock,
           z.mu * (c.review_days + c.lead_time_days) + c.z * z.sigma * sqrt(c.review_days + c.lead_time_days) AS order_up_to,
           CASE WHEN z.mu >= 0 THEN sqrt(2 * 365 * z.mu * c.order_cost / (c.unit_cost * c.holding_rate)) END AS eoq
    FROM sized z, (SELECT * FROM plan_configs WHERE config_id = 1) c
),
{STOCK_LEDGER_CTE},
sizing AS (
    SELECT policy, count(*) AS n_series, avg(safety_stock) AS ss, avg(eoq) AS eoq FROM policies GROUP BY policy
),
service AS (
    SELECT policy, sum(lost) AS lost, sum(demand) AS demand, avg(on_hand) AS on_hand, count(DISTINCT (store, item)) AS n
    FROM ledger GROUP BY policy
),
costed AS (
    SELECT s.*, v.lost, v.demand, v.on_hand, v.on_hand * v.n * c.unit_cost * c.holding_rate AS cost
    FROM sizing s JOIN service v USING (policy), (SELECT * FROM plan_configs WHERE config_id = 1) c
)
SELECT policy, n_series, round_even(ss, 1) AS avg_safety_stock,
       CASE WHEN policy = 'historical' THEN 0.0
            ELSE round_even(100 * (1 - ss / NULLIF((SELECT ss FROM costed WHERE policy = 'historical'), 0)), 1) END AS reduction_pct,
       round_even(eoq, 1) AS avg_eoq,
       round_even(100 * (1 - lost / NULLIF(demand, 0)), 2) AS fill_rate_pct,
       round_even(on_hand, 2) AS avg_on_hand,
       round_even(cost, 0) AS annual_holding_cost,
       round_even((SELECT cost FROM costed WHERE policy = 'historical') - cost, 0) AS savings,
       round_even(100 * ((SELECT cost FROM costed WHERE policy = 'historical') - cost)
                  / NULLIF((SELECT cost FROM costed WHERE policy = 'historical'), 0), 1) AS savings_pct
FROM costed"""

SERVICE_BY_CONFIG_SQL = f"""WITH RECURSIVE {PANEL_CTE},
last AS (SELECT max(date) AS d FROM panel),
cfg AS (SELECT *, (SELECT d FROM last) - CAST(horizon_days - 1 AS INTEGER) AS cutoff FROM plan_configs),
grid AS (
    SELECT c.config_id, p.store, p.item, avg(p.sales) AS mu, stddev_samp(p.sales) AS sigma
    FROM cfg c JOIN panel p ON p.date < c.cutoff GROUP BY 1, 2, 3 HAVING count(p.sales) >= 2
),
series AS (SELECT DISTINCT c.config_id, p.store, p.item FROM cfg c JOIN panel p ON p.date >= c.cutoff),
pol AS (
    SELECT g.config_id, g.store, g.item, c.review_days AS r, c.lead_time_days AS l,
           g.mu * (c.review_days + c.lead_time_days) + c.z * g.sigma * sqrt(c.review_days + c.lead_time_days) AS s_level
    FROM grid g JOIN cfg c USING (config_id) JOIN series USING (config_id, store, item)
),
days AS (SELECT CAST(unnest(generate_series((SELECT min(cutoff) FROM cfg), (SELECT d FROM last), INTERVAL 1 DAY)) AS DATE) AS date),
hd AS (
    SELECT s.config_id, s.store, s.item, CAST(d.date - c.cutoff AS INTEGER) AS t,
           CAST(greatest(coalesce(p.sales, 0), 0) AS DOUBLE) AS demand
    FROM series s JOIN cfg c USING (config_id) JOIN days d ON d.date >= c.cutoff
    LEFT JOIN panel p ON p.store = s.store AND p.item = s.item AND p.date = d.date
),
led AS (
    SELECT config_id, store, item, s_level, r, l, -1 AS t, s_level AS on_hand,
           list_transform(range(l), lambda x: 0.0::DOUBLE) AS pipe, NULL::DOUBLE AS demand, NULL::DOUBLE AS lost
    FROM pol
    UNION ALL
    SELECT x.config_id, x.store, x.item, x.s_level, x.r, x.l, d.t,
           x.on_hand + x.pipe[1] - least(x.on_hand + x.pipe[1], d.demand),
           list_concat(x.pipe[2:], [CASE WHEN d.t % x.r = 0 THEN greatest(
               x.s_level - (x.on_hand + x.pipe[1] - least(x.on_hand + x.pipe[1], d.demand))
               - coalesce(list_sum(x.pipe[2:]), 0), 0) ELSE 0 END]),
           d.demand, d.demand - least(x.on_hand + x.pipe[1], d.demand)
    FROM led x JOIN hd d ON d.config_id = x.config_id AND d.store = x.store AND d.item = x.item AND d.t = x.t + 1
),
agg AS (
    SELECT config_id, count(DISTINCT (store, item)) AS n_series, sum(lost) AS lost, sum(demand) AS demand, avg(on_hand) AS on_hand
    FROM led WHERE t >= 0 GROUP BY config_id
)
SELECT a.config_id, a.n_series,
       round_even(100 * (1 - a.lost / NULLIF(a.demand, 0)), 2) AS fill_rate_pct,
       round_even(a.on_hand, 2) AS avg_on_hand,
       round_even(a.on_hand * a.n_series * c.unit_cost * c.holding_rate, 0) AS annual_holding_cost
FROM agg a JOIN cfg c USING (config_id)"""

MULTI_YEAR_REPLAY_SQL = f"""WITH RECURSIVE {PANEL_CTE},
cfg AS (SELECT * FROM plan_configs WHERE config_id = 1),
sized AS (
    SELECT store, item, year(date) + 1 AS year,
           greatest(avg(sales) * (review_days + lead_time_days) + z * stddev_samp(sales) * sqrt(review_days + lead_time_days), 0) AS s_level
    FROM panel, cfg GROUP BY store, item, year(date), review_days, lead_time_days, z HAVING count(sales) >= 2
),
spans AS (
    SELECT s.store, s.item, make_date(min(s.year), 1, 1) AS first, l.last
    FROM sized s JOIN (SELECT store, item, max(date) AS last FROM panel GROUP BY store, item) l USING (store, item) GROUP BY s.store, s.item, l.last
),
days AS (SELECT store, item, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM spans WHERE first <= last),
hd AS (
    SELECT d.store, d.item, year(d.date) AS year, CAST(d.date - d.first AS INTEGER) AS t, s.s_level,
           CAST(greatest(coalesce(p.sales, 0), 0) AS DOUBLE) AS demand
    FROM (SELECT *, year(date) AS year FROM days) d
    ASOF JOIN sized s ON s.store = d.store AND s.item = d.item AND d.year >= s.year
    LEFT JOIN panel p ON p.store = d.store AND p.item = d.item AND p.date = d.date
),
led AS (
    SELECT store, item, NULL::BIGINT AS year, s_level, -1 AS t, s_level AS on_hand,
           list_transform(range((SELECT lead_time_days FROM cfg)), lambda x: 0.0::DOUBLE) AS pipe, NULL::DOUBLE AS demand, NULL::DOUBLE AS lost
    FROM hd WHERE t = 0
    UNION ALL
    SELECT x.store, x.item, d.year, d.s_level, d.t, x.on_hand + x.pipe[1] - least(x.on_hand + x.pipe[1], d.demand),
           list_concat(x.pipe[2:], [CASE WHEN d.t % (SELECT review_days FROM cfg) = 0 THEN greatest(
               d.s_level - (x.on_hand + x.pipe[1] - least(x.on_hand + x.pipe[1], d.demand)) - coalesce(list_sum(x.pipe[2:]), 0), 0) ELSE 0 END]),
           d.demand, d.demand - least(x.on_hand + x.pipe[1], d.demand)
    FROM led x JOIN hd d ON d.store = x.store AND d.item = x.item AND d.t = x.t + 1
)
SELECT store, item, CAST(year AS INTEGER) AS year, any_value(s_level) AS order_up_to, count(*) AS n_days, sum(demand) AS demand,
       sum(lost) AS lost, avg(on_hand) AS avg_on_hand, arg_max(on_hand, t) AS end_on_hand
FROM led WHERE t >= 0 GROUP BY store, item, year"""
