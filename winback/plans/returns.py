"""What a reminder earns: payments of reminded carts beyond those of carts left out, with their uncertainty."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.model import Campaign
from winback.operators.report import valid_orders
from winback.plans.uplift import FIRST_QUALIFIED_CTES_SQL, first_qualified, ordered_in_time
from winback.sources.sinks import materialize
from winback.sources.tables import ShopTables

#: Times that the customers of a shop are drawn anew; the limits then stray by about 2 % of their distance.
RESAMPLES = 2000
#: Fewest customers of either group for which limits are given.
LEAST_CUSTOMERS = 100
SUMS = ("n_reminded", "n_left_out", "sum_reminded", "sum_left_out")


def cart_earnings(shop: ShopTables, campaign: Campaign, run_hour: int, window_days: int) -> DataFrame:
    """What each newly qualified cart brought within ``window_days`` days of its run, in ``paid``."""
    orders = valid_orders(shop.shop_orders).select(
        "id_cart", F.col("date_add").alias("ordered_at"), "total_paid_real")
    paid = F.sum(F.when(ordered_in_time(run_hour, window_days), F.col("total_paid_real")))
    return (first_qualified(shop, campaign, run_hour, window_days).join(orders, "id_cart", "left")
            .groupBy("id_cart", "id_shop", "id_customer", "reminded").agg(F.coalesce(paid, F.lit(0)).alias("paid")))


def resampled_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums of each shop in every resample, over the customers of one batch.

    Each customer is drawn a Poisson number of times, so that parts of a shop
    add up.  ``alike`` customers with equal sums are drawn together.  Seeds come
    from the rows, so a task that runs again draws the same.
    """
    for frame in frames:
        for id_shop, part in frame.groupby("id_shop"):
            sums = np.zeros((len(SUMS), RESAMPLES))
            for seed, alike, *values in part[["seed", "alike", *SUMS]].itertuples(index=False):
                sums += np.outer(values, np.random.default_rng(seed).poisson(alike, RESAMPLES))
            yield pd.DataFrame({"id_shop": id_shop, "resample": np.arange(RESAMPLES), **dict(zip(SUMS, sums))})


def gains(carts: DataFrame) -> DataFrame:
    """Per shop, the mean of ``paid`` of reminded carts less that of carts left out.

    ``low`` and ``high`` hold 95 % of the gains found when the shop's customers,
    each with all their carts, are drawn anew with replacement.  They are null
    where either group has fewer than ``LEAST_CUSTOMERS`` customers.
    """
    reminded = F.col("reminded")
    customers = carts.groupBy("id_shop", "id_customer").agg(
        F.count_if(reminded).alias("n_reminded"), F.count_if(~reminded).alias("n_left_out"),
        *(F.coalesce(F.sum(F.when(group, F.col("paid"))), F.lit(0)).alias(name)
          for name, group in (("sum_reminded", reminded), ("sum_left_out", ~reminded))))
    kinds = materialize(customers.groupBy("id_shop", *SUMS).agg(F.count(F.lit(1)).alias("alike")))
    shops = kinds.groupBy("id_shop").agg(
        *(F.sum(F.col(c) * F.col("alike")).alias(c) for c in SUMS),
        F.least(*(F.sum(F.when(F.col(c) > 0, F.col("alike")).otherwise(0)) for c in SUMS[:2])).alias("customers"))
    paid = [F.try_divide(F.col(f"sum_{g}").cast("double"), F.col(f"n_{g}")) for g in ("reminded", "left_out")]
    drawn = (kinds.join(shops.filter(F.col("customers") >= LEAST_CUSTOMERS), "id_shop", "left_semi")
             .select("id_shop", "alike", *(F.col(c).cast("double").alias(c) for c in SUMS),
                     F.xxhash64("id_shop", *SUMS).bitwiseAND((1 << 62) - 1).alias("seed"))
             .sortWithinPartitions("id_shop")
             .mapInPandas(resampled_sums, "id_shop long, resample int, " + ", ".join(f"{c} double" for c in SUMS)))
    limits = (drawn.groupBy("id_shop", "resample").agg(*(F.sum(c).alias(c) for c in SUMS))
              .groupBy("id_shop").agg(F.percentile(paid[0] - paid[1], F.array(F.lit(0.025), F.lit(0.975))).alias("at")))
    return (shops.join(limits, "id_shop", "left")
            .select("id_shop", "n_reminded", "n_left_out",
                    paid[0].alias("paid_reminded"), paid[1].alias("paid_left_out"),
                    (paid[0] - paid[1]).alias("gain"),
                    F.get("at", F.lit(0)).alias("low"), F.get("at", F.lit(1)).alias("high")))


def campaign_return(shop: ShopTables, campaign: Campaign, run_hour: int = 3, window_days: int = 7) -> DataFrame:
    """Per shop, what reminded carts paid beyond carts that qualified but were left out; see ``gains``."""
    return gains(cart_earnings(shop, campaign, run_hour, window_days))


#: All but the limits, which are drawn at random.
MEAN_RETURN_SQL = "WITH " + FIRST_QUALIFIED_CTES_SQL + """,
counted AS (
  SELECT p.id_shop,
    EXISTS (SELECT 1 FROM reminder_log l WHERE l.id_email_type = 1 AND l.id_cart = f.id_cart
            AND l.date_add >= f.t AND l.date_add < f.t + INTERVAL 1 DAY) AS reminded,
    coalesce((SELECT sum(o.total_paid_real) FROM shop_orders o WHERE o.valid AND o.id_cart = f.id_cart
              AND o.date_add > f.t AND o.date_add <= f.t + INTERVAL 7 DAY), 0) AS paid
  FROM firsts f JOIN picked p ON p.id_cart = f.id_cart AND p.t = f.t)
SELECT id_shop, count(*) FILTER (reminded) AS n_reminded, count(*) FILTER (NOT reminded) AS n_left_out,
       avg(paid) FILTER (reminded) AS paid_reminded, avg(paid) FILTER (NOT reminded) AS paid_left_out,
       avg(paid) FILTER (reminded) - avg(paid) FILTER (NOT reminded) AS gain
FROM counted GROUP BY id_shop
"""
