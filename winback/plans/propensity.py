"""Recovery propensity: how likely an abandoned cart is to end in a valid order
within seven days of a reminder, learned from past sends.

Training rows are the past abandoned-cart messages; the label is whether the
reminded cart got a valid order within ``window_days`` after the send.
Features describe the cart at the send (contents and value, age, time of the
last change, voucher or not) and the customer before it (tenure, earlier
valid orders, earlier reminders, consent flags).  A logistic regression from
Spark ML is fitted on the sends and scores the current audience with the same
features, taking ``as_of`` as the send time.  Feature building is joins and
aggregations keyed by cart and customer; the model is fitted by Spark ML's
distributed optimiser.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.time import as_of_lit, hours_between, utc_hour
from winback.model import GUEST_CUSTOMER, NO_VOUCHER, Campaign
from winback.operators.analytics import reminder_attribution
from winback.operators.audience import abandoned_carts, reminded_log
from winback.operators.report import valid_orders

FEATURES = ("n_products", "units", "log_value", "cart_age_hours", "idle_hours", "hour_sin",
            "hour_cos", "with_voucher", "tenure_days", "past_orders", "past_reminders",
            "newsletter", "optin")


def _contents(sends: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """What each cart held at the send: lines added later are left out."""
    held = (sends.join(lines.filter(F.col("quantity") > 0), "id_cart")
            .filter(F.col("date_add") <= F.col("sent_at"))
            .groupBy("id_cart", "sent_at", "id_product", "id_product_attribute")
            .agg(F.max("quantity").alias("quantity"))
            .join(products.select("id_product", "price"), "id_product"))
    return held.groupBy("id_cart", "sent_at").agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("value"))


def _changes(sends: DataFrame, carts: DataFrame) -> DataFrame:
    """When each cart was created, and last changed before the send."""
    known = F.when(F.col("date_upd") <= F.col("sent_at"), F.col("date_upd"))
    return (sends.join(carts.select("id_cart", "date_add", "date_upd"), "id_cart")
            .groupBy("id_cart", "sent_at")
            .agg(F.min("date_add").alias("date_add"),
                 F.coalesce(F.max(known), F.min("date_add")).alias("date_upd")))


def _history(sends: DataFrame, orders: DataFrame, log: DataFrame) -> DataFrame:
    """Orders and reminders of each registered customer before each send, as running counts."""
    def marks(df: DataFrame, at: str, kind: str) -> DataFrame:
        return (df.filter(F.col("id_customer") != GUEST_CUSTOMER)
                .select("id_customer", F.col(at).alias("sent_at"), F.lit(kind).alias("kind")))

    earlier = (Window.partitionBy("id_customer").orderBy(F.unix_micros("sent_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    return (marks(sends, "sent_at", "send").distinct()
            .unionByName(marks(orders, "date_add", "order"))
            .unionByName(marks(log, "date_add", "reminder"))
            .withColumn("past_orders", F.count_if(F.col("kind") == "order").over(earlier))
            .withColumn("past_reminders", F.count_if(F.col("kind") == "reminder").over(earlier))
            .filter(F.col("kind") == "send").drop("kind"))


def _features(sends: DataFrame, tables) -> DataFrame:
    """Features of ``sends`` (``id_cart, id_customer, sent_at, with_voucher``), as known at the send."""
    keys = sends.select("id_cart", "sent_at").distinct()
    carts = _changes(keys, tables.carts)
    contents = _contents(keys, tables.cart_lines, tables.products)
    people = tables.shop_customers.select(
        "id_customer", F.col("date_add").alias("registered"), "newsletter", "optin")
    history = _history(sends, valid_orders(tables.shop_orders), reminded_log(tables.reminder_log))
    hour = utc_hour("date_upd").cast("double") * F.lit(2 * 3.141592653589793 / 24)
    df = (sends.join(carts, ["id_cart", "sent_at"], "left")
          .join(contents, ["id_cart", "sent_at"], "left")
          .join(people, "id_customer", "left")
          .join(history, ["id_customer", "sent_at"], "left"))
    return df.select(
        "*",
        F.coalesce(F.col("n_products").cast("double"), F.lit(0.0)).alias("_n_products"),
        F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("_units"),
        F.log1p(F.coalesce(F.col("value").cast("double"), F.lit(0.0))).alias("log_value"),
        F.coalesce(hours_between(F.col("sent_at"), F.col("date_add")), F.lit(0.0))
        .alias("cart_age_hours"),
        F.coalesce(hours_between(F.col("sent_at"), F.col("date_upd")), F.lit(0.0))
        .alias("idle_hours"),
        F.coalesce(F.sin(hour), F.lit(0.0)).alias("hour_sin"),
        F.coalesce(F.cos(hour), F.lit(0.0)).alias("hour_cos"),
        F.coalesce(hours_between(F.col("sent_at"), F.col("registered")) / 24, F.lit(0.0))
        .alias("tenure_days"),
        F.coalesce(F.col("past_orders").cast("double"), F.lit(0.0)).alias("_past_orders"),
        F.coalesce(F.col("past_reminders").cast("double"), F.lit(0.0)).alias("_past_reminders"),
        F.coalesce(F.col("newsletter").cast("double"), F.lit(0.0)).alias("_newsletter"),
        F.coalesce(F.col("optin").cast("double"), F.lit(0.0)).alias("_optin"),
    ).drop("n_products", "units", "value", "past_orders", "past_reminders", "newsletter",
           "optin").withColumnsRenamed({
        "_n_products": "n_products", "_units": "units", "_past_orders": "past_orders",
        "_past_reminders": "past_reminders", "_newsletter": "newsletter", "_optin": "optin"})


def training_set(tables, window_days: int = 7) -> DataFrame:
    """Past abandoned-cart sends with features and ``label`` (1.0: recovered)."""
    attributed = reminder_attribution(tables.reminder_log, tables.shop_orders,
                                      tables.order_vouchers, window_days)
    sends = (reminded_log(tables.reminder_log)
             .select("id_log_email", "id_customer",
                     (F.col("id_cart_rule") > NO_VOUCHER).cast("double").alias("with_voucher"))
             .join(attributed.select("id_log_email", "id_cart", "sent_at", "recovered"),
                   "id_log_email"))
    return _features(sends, tables).withColumn("label", F.col("recovered").cast("double"))


def fit(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the scaled logistic regression on ``train``."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=50),
    ])
    return pipeline.fit(train)


def holdout_auc(tables, split_at, window_days: int = 7) -> tuple[float, float]:
    """Area under the ROC curve on sends after ``split_at``, for a model fitted
    on the sends before it; also the share of recovered sends in that holdout."""
    data = training_set(tables, window_days)
    cut = as_of_lit(split_at)
    model = fit(data.filter(F.col("sent_at") < cut))
    test = data.filter(F.col("sent_at") >= cut)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label",
                                        rawPredictionCol="rawPrediction").evaluate(scored)
    base = test.agg(F.avg("label")).first()[0]
    return auc, base


def audience_features(audience: DataFrame, tables, campaign: Campaign) -> DataFrame:
    """Features of carts about to get a message, with ``as_of`` as the send time."""
    return _features(audience.select(
        "id_cart", "id_customer", as_of_lit(campaign.as_of).alias("sent_at"),
        F.lit(1.0 if campaign.with_voucher else 0.0).alias("with_voucher")), tables)


def recovery_propensity(tables, campaign: Campaign, window_days: int = 7) -> DataFrame:
    """Score each cart of the current audience by its learned recovery probability.

    Only sends whose outcome window has closed by ``as_of`` are used to train.
    """
    now = as_of_lit(campaign.as_of)
    data = training_set(tables, window_days).filter(
        F.col("sent_at") + F.make_dt_interval(days=F.lit(window_days)) <= now)
    model = fit(data)
    scored = model.transform(audience_features(abandoned_carts(tables, campaign), tables, campaign))
    return scored.select("id_cart", "id_customer",
                         vector_to_array(F.col("probability"))[1].alias("score"))
