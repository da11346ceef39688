"""Trade-down under inflation: commodity price tiers, tier shares and panels.

Commodities are a dimension (hundreds to a few thousand rows), so their tier
windows run without a partition key.  The household x week panel grows with
the data; its ranking uses the distributed ranking and its medians the
distributed percentiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import day_to_date, is_steady_day, round_half_up, week_num
from cartwise.functions.ranking import qcut_bucket, with_position
from cartwise.functions.stats import correlation, multi_percentiles
from cartwise.operators import regression as rg

TIER_LABELS = ("Budget", "Low-Mid", "High-Mid", "Premium")
TIER_COLUMNS = ("budget_spend", "low_mid_spend", "high_mid_spend", "premium_spend")
INCOME_LOW = ("Level1", "Level2", "Level3")
INCOME_HIGH = ("Level10", "Level11", "Level12")
PPD_BUCKETS = ((2, "Low PPD (< 2)"), (4, "Mid PPD (2-4)"))
PPD_TOP_BUCKET = "High PPD (4+)"
#: First and last week of the seasons whose prices are compared.
SEASON, SEASON_A_YEAR_LATER = (17, 49), (69, 101)


def _tier_label(bucket: Column) -> Column:
    expr = F.when(bucket == 1, TIER_LABELS[0])
    for i, label in enumerate(TIER_LABELS[1:], start=2):
        expr = expr.when(bucket == i, label)
    return expr


def commodity_price_tiers(tx: DataFrame, products: DataFrame, min_quantity: int = 50,
                          min_lines: int = 100) -> DataFrame:
    """Average unit price per merchandise commodity and its price quartile in both flavours."""
    prod = (products.select("product_id", F.col("commodity_desc").alias("commodity"))
            .where(F.col("commodity").isNotNull() & ~F.upper("commodity").contains("COUPON")
                   & ~F.upper("commodity").contains("MISC")))
    sold = tx.where(F.col("quantity") > 0).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_value").alias("sales_value"))
    per = sold.join(prod, "product_id").groupBy("commodity").agg(
        F.sum("lines").alias("n_lines"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        (F.sum("sales_value").cast("double") / F.sum("quantity").cast("double")).alias("avg_unit_price"))
    nt_rows = per.where(F.col("total_quantity") >= min_quantity)
    nt = nt_rows.select("commodity", F.ntile(4).over(
        Window.orderBy("avg_unit_price", "commodity")).alias("_nt"))
    qc_rows = per.where(F.col("n_lines") >= min_lines).withColumn("_p4", round_half_up("avg_unit_price", 4))
    order = Window.orderBy("_p4", "commodity")
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    qc = qc_rows.select("commodity", qcut_bucket(F.row_number().over(order), F.count(F.lit(1)).over(every), 4)
                        .alias("_qc"))
    return (per.join(nt, "commodity", "left").join(qc, "commodity", "left")
            .select("commodity", "n_lines", "total_quantity", "avg_unit_price",
                    _tier_label(F.col("_nt")).alias("ntile_tier"), _tier_label(F.col("_qc")).alias("qcut_tier")))


def income_group(band: Column) -> Column:
    b = F.trim(band)
    return (F.when(b.isNull(), "Unknown").when(b.isin(*INCOME_LOW), "Low")
            .when(b.isin(*INCOME_HIGH), "High").otherwise("Mid"))


def household_income_group(demographics: DataFrame) -> DataFrame:
    return demographics.select("household_key", income_group(F.col("classification_3")).alias("income_group"))


def _tiered_steady_lines(tx: DataFrame, products: DataFrame, tiers: DataFrame, tier_col: str) -> DataFrame:
    t = tiers.where(F.col(tier_col).isNotNull()).select("commodity", F.col(tier_col).alias("tier"))
    prod = products.select("product_id", F.col("commodity_desc").alias("commodity")).join(t, "commodity")
    return tx.where(is_steady_day("day")).join(prod, "product_id").withColumn("week_num", week_num("day"))


def _shares(total: Column, budget: Column, premium: Column) -> list[Column]:
    ok = total != 0
    return [F.when(ok, round_half_up(budget / total * 100, 2)).alias("budget_share_pct"),
            F.when(ok, round_half_up(premium / total * 100, 2)).alias("premium_share_pct")]


def _tier_sums(tier: str) -> Column:
    return F.sum(F.when(F.col("tier") == tier, F.col("sales_value"))).cast("double")


def weekly_tier_share(tx: DataFrame, products: DataFrame, tiers: DataFrame, macro: DataFrame) -> DataFrame:
    daily = tx.groupBy("product_id", "day").agg(F.sum("sales_value").alias("sales_value"))
    lines = _tiered_steady_lines(daily, products, tiers, "ntile_tier")
    m = macro.select("week_num", F.col("ppd_index").cast("double").alias("ppd_index"))
    lines = lines.join(F.broadcast(m), "week_num").withColumn("year", F.year(day_to_date("day")))
    per = lines.groupBy("week_num", "year", "ppd_index").agg(
        F.min("day").alias("_d"), F.sum("sales_value").cast("double").alias("_t"),
        F.coalesce(_tier_sums("Budget"), F.lit(0.0)).alias("_b"),
        F.coalesce(_tier_sums("Premium"), F.lit(0.0)).alias("_p"))
    per = per.select("week_num", "year", day_to_date("_d").alias("week_start_date"), "ppd_index",
                     *_shares(F.col("_t"), F.col("_b"), F.col("_p")))
    return per.crossJoin(per.agg(correlation("ppd_index", "budget_share_pct").alias("corr_ppd_budget")))


def ppd_bucket(ppd: Column) -> Column:
    expr = None
    for bound, label in PPD_BUCKETS:
        expr = F.when(ppd < bound, label) if expr is None else expr.when(ppd < bound, label)
    return expr.otherwise(PPD_TOP_BUCKET)


def tier_share_by_pressure(tx: DataFrame, products: DataFrame, tiers: DataFrame, macro: DataFrame,
                           demographics: DataFrame) -> DataFrame:
    lines = _tiered_steady_lines(tx, products, tiers, "ntile_tier")
    m = macro.select("week_num", ppd_bucket(F.col("ppd_index").cast("double")).alias("ppd_bucket"))
    inc = household_income_group(demographics).where(F.col("income_group") != "Unknown")
    lines = lines.join(F.broadcast(m), "week_num").join(inc, "household_key")
    per = lines.groupBy("ppd_bucket", "income_group").agg(
        F.countDistinct("household_key").alias("n_households"),
        F.sum("sales_value").cast("double").alias("_t"),
        F.coalesce(_tier_sums("Budget"), F.lit(0.0)).alias("_b"),
        F.coalesce(_tier_sums("Premium"), F.lit(0.0)).alias("_p"))
    return per.select("ppd_bucket", "income_group", "n_households", *_shares(F.col("_t"), F.col("_b"), F.col("_p")))


def tier_panel(tx: DataFrame, products: DataFrame, tiers: DataFrame) -> DataFrame:
    """Household x (week, year, month) spend per qcut price tier with Budget and Premium fractions."""
    lines = _tiered_steady_lines(tx, products, tiers, "qcut_tier")
    date = day_to_date("day")
    lines = lines.withColumn("year", F.year(date)).withColumn("month", F.month(date))
    per = lines.groupBy("household_key", "week_num", "year", "month").agg(
        F.sum("sales_value").alias("total_spend"),
        *[F.coalesce(_tier_sums(label), F.lit(0.0)).alias(c) for label, c in zip(TIER_LABELS, TIER_COLUMNS)])
    # purchases and returns that cancel out sum to exactly zero only as decimals
    per = per.where(F.col("total_spend") != 0).withColumn("total_spend", F.col("total_spend").cast("double"))
    return per.select("household_key", "week_num", "year", "month", *TIER_COLUMNS, "total_spend",
                      (F.col("budget_spend") / F.col("total_spend")).alias("budget_share"),
                      (F.col("premium_spend") / F.col("total_spend")).alias("premium_share"))


def enrich_panel(panel: DataFrame, macro: DataFrame, demographics: DataFrame, keep_band: bool = False) -> DataFrame:
    m = macro.select("week_num", "year", F.col("ppd_index").cast("double").alias("ppd_index"),
                     F.col("food_inflation").cast("double").alias("food_inflation"))
    inc = demographics.select("household_key", income_group(F.col("classification_3")).alias("income_group"),
                              F.trim("classification_3").alias("level_value"))
    j = (panel.join(F.broadcast(m), ["week_num", "year"])
         .join(inc, "household_key").where(F.col("income_group") != "Unknown"))
    first_year = j.agg(F.min("year").alias("_y0"))
    j = j.crossJoin(F.broadcast(first_year)).withColumn(
        "week_trend", ((F.col("year") - F.col("_y0")) * 52 + F.col("week_num")).cast("int"))
    cols = ["household_key", "week_num", "year", "month", "budget_share", "premium_share", "total_spend",
            "ppd_index", "food_inflation", "income_group", "week_trend"]
    return j.select(*cols, *(["level_value"] if keep_band else []))


def weekly_budget_share(panel: DataFrame) -> DataFrame:
    """Mean Budget share and price index per week of the enriched panel; every row counts once, whatever its spend."""
    return panel.groupBy("year", "week_num", F.col("week_trend").alias("time_index")).agg(
        F.count(F.lit(1)).alias("panel_rows"), F.avg("budget_share").alias("mean_budget_share"),
        F.avg("ppd_index").alias("mean_ppd_index"))


def macro_gaps(panel: DataFrame, macro: DataFrame) -> DataFrame:
    keys = panel.groupBy("week_num", "year").agg(F.count(F.lit(1)).alias("rows_lost"))
    return keys.join(F.broadcast(macro.select("week_num", "year")), ["week_num", "year"], "left_anti")


def panel_summary(panel: DataFrame) -> DataFrame:
    ranked = with_position(panel, [F.col("ppd_index"), F.col("year"), F.col("week_num"), F.col("month"),
                                   F.col("household_key")])
    q = ranked.withColumn("ppd_quintile", F.concat(F.lit("Q"), qcut_bucket("pos", "n", 5).cast("string")))
    by = ["ppd_quintile", "income_group"]
    means = q.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("ppd_index").alias("mean_ppd_index"))
    med = multi_percentiles(q, {"budget_share": {"median_budget_share": 0.5}}, by)
    return means.join(med, by, "left").select(*by, "n_rows", "median_budget_share", "mean_ppd_index")


def _trade_down_terms() -> dict[str, list[tuple[str, Column]]]:
    """Terms of both models: price index, trend and income group, without and with interactions."""
    ppd = F.col("ppd_index")
    base = [("intercept", F.lit(1.0)), ("ppd_index", ppd), ("week_trend", F.col("week_trend"))]
    groups = rg.dummies("income_group", ["Low", "High"], "income_")
    inter = [(f"ppd_index:{n}", ppd * e) for n, e in groups]
    return {"main": base + groups, "interact": base + groups + inter}


def _trade_down_fits(panel: DataFrame) -> dict[str, dict]:
    """Budget share on the terms of both models."""
    return {model: rg.ols_clustered(panel, "budget_share", terms, "household_key") for model, terms in _trade_down_terms().items()}


def trade_down_regression(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """One row per model and term of the trade-down regressions."""
    tables = [rg.fit_table(spark, fit).withColumn("model", F.lit(model)) for model, fit in _trade_down_fits(panel).items()]
    return tables[0].unionByName(tables[1]).select(
        "model", "term", "coef", "se", "p_value", "ci_low", "ci_high", "significant", "n_obs", "r_squared")


def trade_down_fit(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """One row per trade-down model: how well it fits, its joint test and its condition number."""
    return rg.fit_summary(spark, _trade_down_fits(panel))


def regression_diagnostics(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """Per trade-down model: rows, households, fit, the joint F test of its terms and their condition number.

    The test is NULL where an income group has rows of fewer than three households, too
    few for clustered errors.  It and the condition are NULL where terms depend on each other.
    """
    groups = {r["income_group"]: r["n"] for r in panel.groupBy("income_group").agg(F.countDistinct("household_key").alias("n")).collect()}
    enough = all(groups.get(g, 0) >= 3 for g in ("Low", "Mid", "High"))
    low, high = panel.agg(F.min("budget_share"), F.max("budget_share")).first()
    rows = []
    for model, terms in _trade_down_terms().items():
        fit = rg.ols_clustered(panel, "budget_share", terms, "household_key")
        condition = rg.condition_number(rg.triangular_factor(panel, terms))
        f, p = rg.f_test(fit) if enough and condition is not None else (None, None)
        rows.append((model, int(fit["n"]), int(fit["clusters"]), float(fit["r2"]) if low != high else None, f, p, condition))
    return spark.createDataFrame(rows, "model string, n_obs bigint, n_households bigint, r_squared double, f_statistic double, "
                                       "f_p_value double, condition_number double")


def trade_down_by_level(spark: SparkSession, panel: DataFrame, min_obs: int = 500) -> DataFrame:
    """Price-index effect on Budget share by raw income band (bands with at least min_obs rows)."""
    counts = panel.groupBy("level_value").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_obs)
    levels = sorted(r["level_value"] for r in counts.collect() if r["level_value"] is not None)
    schema = ("level_value string, coef double, se double, p_value double, ci_low double, ci_high double, "
              "significant boolean, n_obs bigint")
    if len(levels) < 2:
        return spark.createDataFrame([], schema)
    kept = panel.where(F.col("level_value").isin(levels))
    ppd = F.col("ppd_index")
    others = levels[1:]
    terms = [("intercept", F.lit(1.0)), ("ppd_index", ppd), ("week_trend", F.col("week_trend"))]
    terms += [(f"level_{lv}", (F.col("level_value") == lv).cast("double")) for lv in others]
    terms += [(f"ppd_x_{lv}", ppd * (F.col("level_value") == lv).cast("double")) for lv in others]
    fit = rg.ols_clustered(kept, "budget_share", terms, "household_key")
    t = rg.fit_table(spark, fit).where(F.col("term").startswith("ppd_x_"))
    return t.select(F.regexp_replace("term", "^ppd_x_", "").alias("level_value"), "coef", "se", "p_value",
                    "ci_low", "ci_high", "significant", "n_obs")


def price_mix_split(tx: DataFrame, products: DataFrame, demographics: DataFrame) -> DataFrame:
    """Change in price paid per commodity and income group from one season to the same a year later, in two parts.

    price_ratio compares the same products' prices (a Fisher index); what remains,
    mix_ratio, is below 1 where households switched to cheaper products.  Lines are
    summed per household and product before any join, so a product in every basket meets no single task.
    """
    week = week_num("day")
    period = F.when(week.between(*SEASON), 0).when(week.between(*SEASON_A_YEAR_LATER), 1)
    name = F.upper("commodity_desc")
    goods = products.where(~name.contains("COUPON") & ~name.contains("MISC")).select("product_id", F.col("commodity_desc").alias("commodity"))
    bought = (tx.where((F.col("quantity") > 0) & (F.col("sales_value") > 0)).withColumn("period", period).where("period is not null")
              .groupBy("household_key", "product_id", "period").agg(F.sum("sales_value").alias("s"), F.sum("quantity").alias("q")))

    def during(p: int, c: str) -> Column:
        return F.sum(F.when(F.col("period") == p, F.col(c))).cast("double").alias(f"{c}{p}")

    per_product = (bought.join(household_income_group(demographics), "household_key", "left")
                   .groupBy(F.coalesce("income_group", F.lit("Unknown")).alias("income_group"), "product_id")
                   .agg(during(0, "s"), during(0, "q"), during(1, "s"), during(1, "q")).join(goods, "product_id"))
    # sums leave out products that lack one of the periods, as their terms are NULL
    both = F.col("s0").isNotNull() & F.col("s1").isNotNull()
    per_commodity = per_product.groupBy("income_group", "commodity").agg(
        *(F.sum(c).alias(c) for c in ("s0", "q0", "s1", "q1")),
        F.sum(F.expr("s1 / q1 * q0")).alias("new_price_old_mix"), F.sum(F.when(both, F.col("s0"))).alias("old_price_old_mix"),
        F.sum(F.when(both, F.col("s1"))).alias("new_price_new_mix"), F.sum(F.expr("s0 / q0 * q1")).alias("old_price_new_mix"))
    return (per_commodity.where("s0 is not null and s1 is not null")
            .select("income_group", "commodity", F.expr("(s1 / q1) / (s0 / q0)").alias("paid_ratio"),
                    F.expr("sqrt(new_price_old_mix / old_price_old_mix * (new_price_new_mix / old_price_new_mix))").alias("price_ratio"))
            .withColumn("mix_ratio", F.col("paid_ratio") / F.col("price_ratio")))
