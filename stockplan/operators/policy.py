"""Stock policy sizing: demand statistics, forecast-error sigma, periodic-review order-up-to levels,
economic order quantities, policy summaries and the Pareto concentration of sales value.

Policies are rows, not columns (``policy`` = 'forecast' or 'historical'), so any number of them run
in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.functions import round_even, safe_ratio
from stockplan.settings import PlanConfig
from stockplan.workspace import shared_dir

DAYS_A_YEAR = 365


CENTRAL = (
    (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00),
    (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01, 1.0),
)
TAIL = (
    (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00),
    (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00, 1.0),
)
"""Coefficients, highest power first, of Acklam's rational approximation of the inverse normal distribution.

Its relative error is below 1.2e-9.
"""


def service_z(level: Column) -> Column:
    """z of a cycle service level: what a standard normal variable stays below with that probability.

    Null for levels that aren't between 0 and 1.
    """
    ratio = lambda x, tables: reduce(lambda acc, c: acc * x + c, map(F.lit, tables[0])) / reduce(lambda acc, c: acc * x + c, map(F.lit, tables[1]))
    off = level - 0.5
    tail = F.least(level, 1 - level)
    outer = ratio(F.sqrt(-2 * F.ln(tail)), TAIL)
    inner = off * ratio(off * off, CENTRAL)
    return F.when((level > 0) & (level < 1), F.when(tail >= 0.02425, inner).otherwise(F.when(off < 0, outer).otherwise(-outer)))


def demand_stats(history: DataFrame) -> DataFrame:
    """Per series: non-null history days, their mean ``mu`` and sample standard deviation ``sigma_hist``."""
    return history.groupBy(*KEYS).agg(
        F.count("sales").alias("n_days"),
        F.avg("sales").alias("mu"),
        F.stddev_samp("sales").alias("sigma_hist"),
    )


def residual_sigma(scored: DataFrame) -> DataFrame:
    """Per series: sample standard deviation of sales - forecast over rows where both are present.

    Taken about the mean error, so a constant bias adds nothing; null below two rows.
    """
    ok = F.col("sales").isNotNull() & F.col("forecast").isNotNull()
    err = F.when(ok, F.col("sales") - F.col("forecast"))
    return scored.groupBy(*KEYS).agg(F.count(err).alias("n_rows"), F.stddev_samp(err).alias("sigma_fcast"))


def safety_stock(z: Column, sigma: Column, protection_days: Column) -> Column:
    """z * sigma * sqrt(review + lead time)."""
    return z * sigma * F.sqrt(protection_days.cast("double"))


def order_up_to(mu: Column, protection_days: Column, buffer: Column) -> Column:
    """Periodic-review level S = mu * (review + lead time) + safety stock."""
    return mu * protection_days + buffer


def economic_order_quantity(mu: Column, order_cost: Column, unit_cost: Column, holding_rate: Column) -> Column:
    """sqrt(2 * 365 * mu * order cost / (unit cost * holding rate)); null for negative mean demand."""
    q = F.lit(2.0 * DAYS_A_YEAR) * mu * order_cost / (unit_cost * holding_rate)
    return F.when(mu >= 0, F.sqrt(q))


def policy_table(stats: DataFrame, residuals: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Two rows per series with mean, demand sigma and error sigma all present: 'forecast' sizes the
    buffer with the forecast-error sigma, 'historical' with the demand sigma. Both use the history mean."""
    both = (
        stats.join(residuals.select(*KEYS, "sigma_fcast"), list(KEYS), "inner")
        .filter(F.col("mu").isNotNull() & F.col("sigma_hist").isNotNull() & F.col("sigma_fcast").isNotNull())
    )
    sig = F.array(
        F.struct(F.lit("forecast").alias("policy"), F.col("sigma_fcast").alias("sigma")),
        F.struct(F.lit("historical").alias("policy"), F.col("sigma_hist").alias("sigma")),
    )
    long = both.select(*KEYS, "mu", F.inline(sig))
    prot = F.lit(cfg.protection_days)
    ss = safety_stock(F.lit(cfg.z), F.col("sigma"), prot)
    return long.select(
        *KEYS, "policy", "mu", "sigma",
        ss.alias("safety_stock"),
        order_up_to(F.col("mu"), prot, ss).alias("order_up_to"),
        economic_order_quantity(F.col("mu"), F.lit(cfg.order_cost), F.lit(cfg.unit_cost), F.lit(cfg.holding_rate)).alias("eoq"),
    )


def sized_by_errors(stats: DataFrame, errors: DataFrame, cfg: PlanConfig) -> DataFrame:
    """``errors`` (store, item, sigma_fcast, ...) with each series' ``mu``, safety stock and order-up-to level;
    what a missing input feeds is null."""
    buffer = safety_stock(F.lit(cfg.z), F.col("sigma_fcast"), F.lit(cfg.protection_days))
    level = order_up_to(F.col("mu"), F.lit(cfg.protection_days), F.col("safety_stock"))
    return errors.join(stats.select(*KEYS, "mu"), list(KEYS), "left").withColumn("safety_stock", buffer).withColumn("order_up_to", level)


def replenishment_plan(forecasts: DataFrame, errors: DataFrame, last_day: Column, cfg: PlanConfig) -> DataFrame:
    """Order-up-to level of every series at each coming review.

    Reviews fall on ``last_day`` and every review period after it, as long as the days that an order must
    cover lie within the horizon. Days without a forecast count as no demand. The buffer comes from
    ``errors`` (store, item, sigma_fcast); without a sigma it is null, and so is the level.
    """
    ahead = F.datediff("date", last_day)
    starts = range(0, cfg.horizon_days - cfg.protection_days + 1, cfg.review_days)
    covered = [F.sum(F.when((ahead > s) & (ahead <= s + cfg.protection_days), F.col("forecast"))) for s in starts]
    reviews = [F.struct(F.lit(s).alias("s"), F.coalesce(c, F.lit(0.0)).alias("expected_demand")) for s, c in zip(starts, covered)]
    if not reviews:
        raise ValueError("the horizon is shorter than the days that an order must cover")
    demand = forecasts.groupBy(*KEYS).agg(F.array(*reviews).alias("_reviews")).select(*KEYS, F.inline("_reviews"))
    buffer = safety_stock(F.lit(cfg.z), F.col("sigma_fcast"), F.lit(cfg.protection_days))
    return demand.join(errors.select(*KEYS, buffer.alias("safety_stock")), list(KEYS), "left").select(
        *KEYS, F.date_add(last_day, F.col("s")).alias("review_date"), "expected_demand", "safety_stock",
        (F.col("expected_demand") + F.col("safety_stock")).alias("order_up_to"),
    )


def policy_summary(policies: DataFrame, baseline: str = "historical") -> DataFrame:
    """Per policy: series, mean safety stock, its reduction against the baseline (ratio of unrounded
    means), and the mean EOQ, rounded to 1 decimal half to even."""
    per = policies.groupBy("policy").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg("safety_stock").alias("_ss"),
        F.avg("eoq").alias("_eoq"),
    )
    base = per.filter(F.col("policy") == baseline).select(F.col("_ss").alias("_base"))
    joined = per.withColumn("_base", base.scalar())
    reduction = F.when(F.col("policy") == baseline, F.lit(0.0)).otherwise(
        round_even(F.lit(100.0) * (F.lit(1.0) - safe_ratio(F.col("_ss"), F.col("_base"))), 1)
    )
    return joined.select(
        "policy", "n_series",
        round_even("_ss", 1).alias("avg_safety_stock"),
        reduction.alias("reduction_pct"),
        round_even("_eoq", 1).alias("avg_eoq"),
    )


def pareto_curve(stats: DataFrame, unit_cost: float = 8.0, buckets: int = 64, with_total: bool = False) -> DataFrame:
    """Series ranked by annual value (mu * 365 * unit cost, ties by store then item) with the
    cumulative share of the total value, in percent; ``with_total`` adds ``n_series``, the number of
    ranked series, on every row.

    Ranks and running sums are computed without one global window: rows are range-partitioned by
    value into ``buckets`` ordered slices, each slice ranks its own rows, and each slice's offset is
    the running total of the slices before it, taken over the small table of slice totals. The slices
    are stored first: slice bounds are sampled, so ranks and totals must come from the same ones.
    """
    shared_dir(stats.sparkSession)
    valued = stats.filter(F.col("mu").isNotNull()).select(
        *KEYS, (F.col("mu") * F.lit(float(DAYS_A_YEAR)) * F.lit(float(unit_cost))).alias("annual_value")
    )
    order = [F.col("annual_value").desc(), F.col("store").asc(), F.col("item").asc()]
    sliced = valued.repartitionByRange(buckets, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    in_slice = Window.partitionBy("_slice").orderBy(*order)
    ranked = sliced.select(
        "*",
        F.row_number().over(in_slice).alias("_local_rank"),
        F.sum("annual_value").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_cum"),
    )
    totals = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"), F.sum("annual_value").alias("_v"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_v").over(before), F.lit(0.0)).alias("_value_offset"),
        F.sum("_n").over(everything).alias("_n_total"),
        F.sum("_v").over(everything).alias("_v_total"),
    )
    out = ranked.join(F.broadcast(offsets), "_slice").select(
        *KEYS, "annual_value", "_n_total", "_v_total",
        (F.col("_rank_offset") + F.col("_local_rank")).cast("bigint").alias("rank"),
        (F.col("_value_offset") + F.col("_local_cum")).alias("_cum"),
    )
    cum = F.when(F.col("rank") == F.col("_n_total"), F.when(F.col("_v_total") != 0, F.lit(100.0))).otherwise(
        F.least(F.lit(100.0), F.lit(100.0) * safe_ratio(F.col("_cum"), F.col("_v_total")))
    )
    extra = [F.col("_n_total").alias("n_series")] if with_total else []
    return out.select(*KEYS, "annual_value", "rank", cum.alias("cum_pct"), *extra)


def top_rank(count: Column, fraction: float = 0.2, strict: bool = False) -> Column:
    """Rank of the last of the top ``fraction`` of ``count`` series: floor(count * fraction) + 1, at most
    ``count``; ``strict`` leaves out the + 1."""
    cut = F.floor(count * F.lit(fraction)) + (0 if strict else 1)
    return F.least(F.greatest(cut, F.lit(1)), count).cast("bigint")


def policies_by_level(policies: DataFrame, levels: Sequence[float], cfg: PlanConfig) -> DataFrame:
    """Each policy row sized for every service level: (store, item, plan, tier, z, safety_stock, order_up_to).

    ``plan`` is the policy and ``tier`` the service level; z is rounded to 4 decimals, as in parameter tables.
    """
    wrong = [level for level in levels if not 0 < level < 1]
    if wrong:
        raise ValueError(f"service levels {wrong} are not between 0 and 1")
    prot, tier = F.lit(cfg.protection_days), F.explode(F.array(*map(F.lit, map(float, sorted(set(levels))))))
    buffer = safety_stock(F.col("z"), F.col("sigma"), prot)
    sized = policies.select(*KEYS, F.col("policy").alias("plan"), "mu", "sigma", tier.alias("tier")).withColumn("z", F.round(service_z(F.col("tier")), 4))
    return sized.select(*KEYS, "plan", "tier", "z", buffer.alias("safety_stock"), order_up_to(F.col("mu"), prot, buffer).alias("order_up_to"))


def policies_by_z(policies: DataFrame, z: Sequence[float], cfg: PlanConfig) -> DataFrame:
    """Each policy row sized for every z: (store, item, plan, tier, safety_stock, order_up_to), ``tier`` being the z."""
    prot = F.lit(cfg.protection_days)
    buffer = safety_stock(F.col("tier"), F.col("sigma"), prot)
    sized = policies.select(*KEYS, F.col("policy").alias("plan"), "mu", "sigma", F.explode(F.array(*map(F.lit, map(float, z)))).alias("tier"))
    return sized.select(*KEYS, "plan", "tier", buffer.alias("safety_stock"), order_up_to(F.col("mu"), prot, buffer).alias("order_up_to"))


def order_cases(levels: DataFrame, stock: DataFrame, products: DataFrame) -> DataFrame:
    """Whole cases to order so that stock and open orders reach each series' order-up-to level.

    ``levels`` has (store, item, order_up_to), ``stock`` (store, item, on_hand, on_order); series without stock have
    none. A case holds at least one unit. Without a level, ``cases`` and ``units`` are null.
    """
    pack = F.greatest(F.coalesce(F.col("case_pack"), F.lit(1)), F.lit(1)).cast("int")
    packs = products.select(F.col("item").cast("bigint").alias("item"), pack.alias("case_pack"))
    rows = levels.select(*KEYS, "order_up_to").join(stock, list(KEYS), "left").join(packs, "item", "left").na.fill(0.0, ["on_hand", "on_order"])
    reaches = lambda cases: F.col("on_hand") + F.col("on_order") + cases * F.col("case_pack") >= F.col("order_up_to")
    near = F.ceil((F.col("order_up_to") - F.col("on_hand") - F.col("on_order")) / F.col("case_pack"))
    # The division may round across a whole number of cases.
    exact = F.when(reaches(near - 1), near - 1).when(reaches(near), near).otherwise(near + 1)
    cases = F.when(F.col("order_up_to").isNotNull(), F.greatest(exact, F.lit(0))).cast("bigint")
    return rows.withColumn("cases", cases).select(
        *KEYS, "on_hand", "on_order", "order_up_to", "case_pack", "cases", (F.col("cases") * F.col("case_pack")).alias("units")
    )


def tiered_policies(policies: DataFrame, pareto: DataFrame, plans: dict[str, tuple[float | Column, float | Column]], cfg: PlanConfig) -> DataFrame:
    """Each series' policy under several service plans, with (plan, tier) in place of ``policy``.

    ``pareto`` is a curve with ``n_series``: series up to its top rank are 'vital', the others 'rest'.
    ``plans`` maps a plan's name to the z values of the two tiers.
    """
    tier = F.when(F.col("rank") <= top_rank(F.col("n_series")), "vital").otherwise("rest")
    tiers = pareto.select(*KEYS, tier.alias("tier"))
    choices = F.array(*[
        F.struct(F.lit(name).alias("plan"), F.when(F.col("tier") == "vital", vital).otherwise(rest).alias("z"))
        for name, (vital, rest) in plans.items()
    ])
    prot = F.lit(cfg.protection_days)
    buffer = safety_stock(F.col("z"), F.col("sigma"), prot)
    return policies.join(tiers, list(KEYS)).select(*KEYS, "mu", "sigma", "tier", F.inline(choices)).select(
        *KEYS, "plan", "tier", buffer.alias("safety_stock"), order_up_to(F.col("mu"), prot, buffer).alias("order_up_to")
    )


def top_share(pareto: DataFrame, fraction: float = 0.2, strict: bool = False) -> DataFrame:
    """Cumulative value share of the top ``fraction`` of series.

    By default the cut is at one-based rank floor(n * fraction) + 1 (capped at n), which covers 101 of
    500 series; ``strict`` cuts at floor(n * fraction) for exactly that fraction. A curve made with
    ``pareto_curve(..., with_total=True)`` carries n on every row, so the cut row is found in one
    pass; otherwise n is counted first.
    """

    if "n_series" in pareto.columns:
        n = F.col("n_series")
        return pareto.filter(F.col("rank") == top_rank(n, fraction, strict)).select(
            n.cast("bigint").alias("n_series"), top_rank(n, fraction, strict).alias("top_rank"), round_even("cum_pct", 1).alias("share_pct")
        )
    n = pareto.agg(F.count(F.lit(1))).scalar()
    share = pareto.filter(F.col("rank") == top_rank(n, fraction, strict)).agg(F.max(round_even("cum_pct", 1))).scalar()
    return (
        pareto.agg(F.count(F.lit(1)).alias("n_series"))
        .filter(F.col("n_series") > 0)
        .select("n_series", top_rank(F.col("n_series"), fraction, strict).alias("top_rank"), share.alias("share_pct"))
    )


def history_moments(panel: DataFrame, cutoffs: DataFrame, first_day: Column) -> DataFrame:
    """Per series and cutoff: count ``n``, sum ``s`` and sum of squares ``ss`` of the non-null sales before it, exact.

    Each day belongs to the first cutoff after it. A series' sums for that stretch are added up from cutoff to
    cutoff, and go on to the cutoffs before which it has no new days. ``cutoffs`` are distinct days after ``first_day``.
    """
    previous = F.coalesce(F.lag("cutoff").over(Window.orderBy("cutoff")), first_day)  # at most the days of the panel
    days = cutoffs.withColumn("previous", previous).select("cutoff", F.explode(F.sequence("previous", F.date_sub("cutoff", 1))).alias("date"))
    sales = F.col("sales").cast("decimal(20,0)")
    stretches = panel.join(F.broadcast(days), "date").groupBy(*KEYS, "cutoff").agg(
        F.count("sales").alias("n"), F.sum(sales).alias("s"), F.sum(sales * sales).alias("ss")
    )
    series = Window.partitionBy(*KEYS).orderBy("cutoff")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every, following = cutoffs.agg(F.collect_list("cutoff")).scalar(), F.lead("cutoff").over(series)
    added = stretches.select(*KEYS, "cutoff", every.alias("_every"), following.alias("_next"), *[F.sum(c).over(so_far).alias(c) for c in ("n", "s", "ss")])
    valid = F.filter("_every", lambda c: (c >= F.col("cutoff")) & (F.col("_next").isNull() | (c < F.col("_next"))))
    return added.withColumn("cutoff", F.explode(valid)).drop("_every", "_next")


def policy_grid(panel: DataFrame, configs: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Historical-sigma policy of every series under every parameter set.

    For each set, history is the panel before its cutoff (last day - (horizon - 1)). Series with at
    least two non-null history values get mu, sigma_hist, safety stock, order-up-to level and EOQ.

    History is summed once per distinct cutoff, however many sets share it. Cutoffs on or before the
    panel's first day have no history, so those broadcast are at most the days of the panel.
    """
    horizon = F.greatest(F.col("horizon_days"), F.lit(0))
    cfg = configs.select("*", F.date_sub(last_day, horizon - 1).alias("cutoff"))
    cutoffs = cfg.select("cutoff").filter(F.col("cutoff") > first_day).distinct()
    sums = history_moments(panel, cutoffs, first_day).filter(F.col("n") >= 2).withColumn("n", F.col("n").cast("decimal(20,0)"))
    num = (F.col("n") * F.col("ss") - F.col("s") * F.col("s")).cast("double")
    var = num / (F.col("n") * (F.col("n") - 1)).cast("double")
    stats = sums.select(
        "cutoff", *KEYS,
        (F.col("s").cast("double") / F.col("n").cast("double")).alias("mu"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("sigma_hist"),
    )
    withcfg = stats.join(cfg, "cutoff")
    prot = F.col("review_days") + F.col("lead_time_days")
    ss = safety_stock(F.col("z"), F.col("sigma_hist"), prot)
    return withcfg.select(
        "config_id", *KEYS, "mu", "sigma_hist",
        ss.alias("safety_stock"),
        order_up_to(F.col("mu"), prot, ss).alias("order_up_to"),
        economic_order_quantity(F.col("mu"), F.col("order_cost"), F.col("unit_cost"), F.col("holding_rate")).alias("eoq"),
    )
