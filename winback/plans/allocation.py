"""A fixed voucher budget, spent where a voucher is most likely to make the difference.

Two models learn from past messages how likely an order was: one from those
with a voucher, one from those without.  The difference between the two for a
cart is what its voucher is expected to change.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.time import as_of_lit
from winback.model import Campaign
from winback.operators.contents import cart_contents
from winback.operators.running import running_total
from winback.plans.propensity import audience_features, fit, training_set
from winback.sources.sinks import materialize

#: The models, by the value of ``with_voucher`` in the messages that they learn from.
MODELS = {"p_voucher": 1.0, "p_plain": 0.0}
HELD_OUT_FOLDS = 5


def past_messages(tables, campaign: Campaign, window_days: int = 7) -> DataFrame:
    """Past messages about known carts whose window has closed, with features, outcome and fold."""
    closed = F.col("sent_at") + F.make_dt_interval(days=F.lit(window_days)) <= as_of_lit(campaign.as_of)
    known = tables.carts.select("id_cart").distinct()
    return (training_set(tables, window_days).filter(closed).join(known, "id_cart", "left_semi")
            .withColumn("fold", F.pmod(F.xxhash64("id_log_email"), F.lit(HELD_OUT_FOLDS))))


def score(rows: DataFrame, past: DataFrame) -> DataFrame | None:
    """``rows`` with the probability of each model fitted on ``past``; None if either kind of message is missing."""
    kinds = {row["with_voucher"] for row in past.select("with_voucher").distinct().collect()}
    if not kinds.issuperset(MODELS.values()):
        return None
    for name, kind in MODELS.items():
        before = rows.columns
        rows = fit(past.filter(F.col("with_voucher") == kind)).transform(rows).select(
            *before, vector_to_array("probability")[1].alias(name))
    return rows


def held_out_fit(past: DataFrame) -> DataFrame:
    """How well the models fit messages they did not learn from, one row per kind of message.

    ``log_loss`` and ``brier`` are the mean errors of the probabilities;
    ``base_log_loss`` is that of always predicting the share of recovered carts.
    """
    scored = score(past.filter("fold = 0"), past.filter("fold > 0"))
    if scored is None:
        return past.sparkSession.createDataFrame(
            [], "with_voucher double, n long, recovered double, predicted double, brier double, "
                "log_loss double, base_log_loss double")
    p, label = F.when(F.col("with_voucher") == 1, F.col("p_voucher")).otherwise(F.col("p_plain")), F.col("label")
    bounded = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    share = F.avg("label")
    return scored.groupBy("with_voucher").agg(
        F.count("*").alias("n"), share.alias("recovered"), F.avg(p).alias("predicted"),
        F.avg((p - label) ** 2).alias("brier"),
        F.avg(-F.log(F.when(label == 1, bounded).otherwise(1 - bounded))).alias("log_loss"),
        -(F.coalesce(share * F.log(share), F.lit(0)) + F.coalesce((1 - share) * F.log(1 - share), F.lit(0)))
        .alias("base_log_loss"))


def spend(priced: DataFrame, budget: Decimal) -> DataFrame:
    """``priced`` with ``gets_voucher``: the carts with the greatest difference, as long as ``budget`` lasts."""
    difference = F.col("p_voucher") - F.col("p_plain")
    paid = (running_total(priced.filter(difference > 0), F.col("discount"), [F.desc(difference), F.col("id_cart")])
            .filter(F.col("total") <= F.lit(budget)).select("id_cart", F.lit(True).alias("gets_voucher")))
    return priced.join(paid, "id_cart", "left").withColumn("gets_voucher", F.coalesce("gets_voucher", F.lit(False)))


def voucher_allocation(audience: DataFrame, tables, campaign: Campaign, report_path: str,
                       budget: Decimal | None = None) -> DataFrame:
    """Discount, both probabilities and the decision for each cart of ``audience``.

    ``budget`` defaults to half of what vouchers for all carts could cost.  How
    well the models fit held-out messages is written to ``report_path``.
    """
    past = materialize(past_messages(tables, campaign))
    held_out_fit(past).write.parquet(report_path)
    lines = tables.cart_lines.join(audience.select("id_cart"), "id_cart", "left_semi")
    share = F.lit(Decimal(str(campaign.percent)) / 100)
    discount = F.round(F.col("value") * share, 2).cast("decimal(38,2)")
    scored = score(audience_features(audience, tables, campaign), past)
    if scored is None:
        unknown = F.lit(None).cast("double")
        scored = audience.withColumns({name: unknown for name in MODELS})
    priced = materialize(
        scored.select("id_cart", "id_customer", *MODELS)
        .join(cart_contents(lines, tables.products).select("id_cart", discount.alias("discount")), "id_cart"))
    if budget is None:
        budget = (priced.agg(F.sum("discount")).first()[0] or Decimal(0)) / 2
    return spend(priced, budget).select(
        "id_cart", "id_customer", "discount", "p_voucher", "p_plain", "gets_voucher")
