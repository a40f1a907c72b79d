"""The daily campaign run, its restart, and multi-run drills.

A run is a sequence of writes into a ``CampaignStore``, each idempotent for
the run's ``run_id``:

1. the audience (sendable carts), stored first, because the run later writes
   the very log its selection reads;
2. the run's vouchers, appended next to the stored ones (when vouchers are
   enabled), with a report of which were stored;
3. the outbox partition of finished messages;
4. the send-log rows, last -- a mailer only takes runs whose log exists;
5. the purge of expired campaign vouchers (when enabled), as tombstones plus a
   new snapshot of the surviving vouchers.

After each write a progress marker is stored.  A restarted run skips the
steps whose marker exists and redoes the others from the stored audience;
since ids and codes are hashes of the run's own inputs, a restart reproduces
exactly the rows an uninterrupted run writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.functions.codes import surrogate_id
from winback.functions.time import as_of_lit, utc_date
from winback.model import NO_VOUCHER, Campaign, SCHEMAS
from winback.operators import audience, carts, contents, messages, vouchers
from winback.operators.components import components
from winback.sources import sinks
from winback.sources.tables import ShopTables

AUDIENCE_COLUMNS = audience.RECIPIENT_COLUMNS + ("n_products",)
AUDIENCE_SCHEMA = T.StructType(
    [SCHEMAS["carts"][c] for c in ("id_cart", "id_lang", "id_customer", "id_shop")]
    + [SCHEMAS["shop_customers"][c] for c in ("firstname", "lastname", "email")]
    + [T.StructField("n_products", T.LongType())])
ISSUED_SCHEMA = T.StructType([
    T.StructField("id_cart", T.LongType()), T.StructField("id_cart_rule", T.LongType()),
    T.StructField("code", T.StringType()), T.StructField("stored", T.BooleanType())])
OUTBOX_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("id_cart", "id_customer", "id_shop")]
    + [T.StructField(c, T.StringType()) for c in ("iso_code", "variant", "to_email", "to_name",
                                                  "subject", "html", "text", "voucher_code")]
    + [T.StructField("unresolved", T.ArrayType(T.StringType()))])

_RUN_ID = T.StructField("run_id", T.StringType())
STORE_SCHEMAS = {
    "log": T.StructType(list(SCHEMAS["reminder_log"].fields)
                        + [T.StructField("log_date", T.DateType()), _RUN_ID]),
    "vouchers": T.StructType(list(SCHEMAS["vouchers"].fields) + [_RUN_ID]),
    "audience": T.StructType(list(AUDIENCE_SCHEMA.fields) + [_RUN_ID]),
    "issued": T.StructType(list(ISSUED_SCHEMA.fields) + [_RUN_ID]),
    "outbox": T.StructType(list(OUTBOX_SCHEMA.fields) + [_RUN_ID]),
    "purged": T.StructType([T.StructField("id_cart_rule", T.LongType()), _RUN_ID]),
}


class CampaignStore:
    """The campaign's own tables under one folder.

    ``log`` (partitioned by ``run_id`` and ``log_date``) and ``vouchers``
    (by ``run_id``) start from the shop's extract under run id ``history``;
    ``audience``, ``issued``, ``outbox``, ``purged`` and ``progress`` hold
    each run's partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    @classmethod
    def create(cls, spark: SparkSession, path: str, shop: ShopTables) -> "CampaignStore":
        """A store seeded from the shop's send log and vouchers (run id ``history``)."""
        store = cls(spark, path)
        if not store.done("history", "log"):
            sinks.seed_log(shop.reminder_log, store.table_path("log"))
            store.mark_done("history", "log")
        if not store.done("history", "vouchers"):
            sinks.write_run_partition(shop.vouchers, store.table_path("vouchers"), "history")
            store.mark_done("history", "vouchers")
        return store

    def read(self, name: str) -> DataFrame | None:
        return sinks.read_partitioned(self.spark, self.table_path(name), STORE_SCHEMAS.get(name))

    def read_run(self, name: str, run_id: str, schema: T.StructType | None = None
                 ) -> DataFrame | None:
        """The ``run_id`` partition of table ``name``; empty (with ``schema``) when the
        run stored no row there, None when neither exists."""
        df = sinks.read_run(self.spark, self.table_path(name), run_id)
        if df is None and schema is not None:
            df = self.spark.createDataFrame([], schema).withColumn("run_id", F.lit(run_id))
        return df

    def write_run(self, name: str, df: DataFrame, run_id: str) -> DataFrame:
        sinks.write_run_partition(df, self.table_path(name), run_id)
        return self.read_run(name, run_id, df.schema)

    def log(self) -> DataFrame:
        """The whole send log in the shop's columns."""
        return self.read("log").select(*sinks.LOG_COLUMNS)

    def log_table(self) -> DataFrame:
        """The send log with its partition columns."""
        return self.read("log").select(*sinks.LOG_COLUMNS, "log_date", "run_id")

    def all_vouchers(self, exclude_run: str | None = None) -> DataFrame:
        df = self.read("vouchers")
        if exclude_run is not None:
            df = df.filter(F.col("run_id") != F.lit(exclude_run))
        return df

    def live_vouchers(self, exclude_run: str | None = None,
                      before_purge: str | None = None) -> DataFrame:
        """Stored vouchers minus every purged id, in the shop's columns.

        With ``before_purge``, vouchers that only that run purged count as live.
        """
        df = self.all_vouchers(exclude_run)
        purged = self.read("purged")
        if purged is not None:
            if before_purge is not None:
                purged = purged.filter(F.col("run_id") != F.lit(before_purge))
            df = df.join(purged.select("id_cart_rule"), "id_cart_rule", "left_anti")
        return df.select(*SCHEMAS["vouchers"].fieldNames())

    def _marker(self, run_id: str, step: str) -> str:
        return f"{self.table_path('progress')}/{sinks.folder_name(run_id)}/{step}.done"

    def done(self, run_id: str, step: str) -> bool:
        """Whether step ``step`` of run ``run_id`` finished its write."""
        return sinks.path_exists(self.spark, self._marker(run_id, step))

    def mark_done(self, run_id: str, step: str) -> None:
        """Record that the write of ``step`` committed; written after the data."""
        sinks.touch(self.spark, self._marker(run_id, step))


def _log_ids(rows: DataFrame, taken: DataFrame, run_id: str) -> DataFrame:
    """Give each row a new ``id_log_email`` unused in ``taken`` and among the rows."""
    current = rows.withColumn("_attempt", F.lit(0))
    for _ in range(vouchers.MAX_ATTEMPTS):
        keyed = current.withColumn("id_log_email", surrogate_id(
            "log", F.lit(run_id), F.col("id_cart"), F.col("_attempt")))
        used = vouchers.taken(taken, keyed, "id_log_email").withColumn("_taken", F.lit(True))
        first = Window.partitionBy("id_log_email").orderBy("id_cart")
        flagged = (keyed.join(used, "id_log_email", "left")
                   .withColumn("_clash", F.col("_taken").isNotNull()
                               | (F.row_number().over(first) > 1))
                   .drop("_taken"))
        if flagged.filter("_clash").isEmpty():
            return keyed.drop("_attempt")
        current = flagged.withColumn(
            "_attempt", F.col("_attempt") + F.when(F.col("_clash"), 1).otherwise(0)
        ).drop("_clash", "id_log_email")
    raise vouchers.CodeSpaceExhausted("could not find unused log ids")


def refuse_clashing(new: DataFrame, stored: DataFrame) -> DataFrame:
    """New vouchers with ``stored``: false when the code or id already exists,
    or when another new voucher has the same code."""
    codes = vouchers.taken(stored, new, "code").withColumn("_code_taken", F.lit(True))
    ids = vouchers.taken(stored, new, "id_cart_rule").withColumn("_id_taken", F.lit(True))
    same_code = Window.partitionBy("code")
    return (new.join(codes, "code", "left").join(ids, "id_cart_rule", "left")
            .withColumn("stored", F.col("_code_taken").isNull() & F.col("_id_taken").isNull()
                        & (F.count(F.lit(1)).over(same_code) == 1))
            .drop("_code_taken", "_id_taken"))


class CampaignRun:
    """One run of the campaign: ``run()`` performs every step not yet stored."""

    def __init__(self, shop: ShopTables, store: CampaignStore, campaign: Campaign, run_id: str):
        run_id = str(run_id)
        if run_id == "history":
            raise ValueError("run id 'history' is reserved for the seeded extract")
        self.shop = shop
        self.store = store
        self.campaign = campaign
        self.run_id = run_id

    def inputs(self) -> ShopTables:
        """The shop tables as this run sees them: the store's log and live vouchers."""
        return (self.shop.with_table("reminder_log", self.store.log())
                .with_table("vouchers", self.store.live_vouchers(exclude_run=self.run_id)))

    def store_audience(self) -> DataFrame:
        if not self.store.done(self.run_id, "audience"):
            chosen = audience.sendable_carts(self.inputs(), self.campaign)
            self.store.write_run("audience", chosen.select(*AUDIENCE_COLUMNS), self.run_id)
            self.store.mark_done(self.run_id, "audience")
        return self.store.read_run("audience", self.run_id, AUDIENCE_SCHEMA).select(
            *AUDIENCE_COLUMNS)

    def store_vouchers(self) -> DataFrame | None:
        """The run's issue report (``id_cart, id_cart_rule, code, stored``), or None."""
        if not self.campaign.with_voucher:
            return None
        if not self.store.done(self.run_id, "vouchers"):
            others = self.store.all_vouchers(exclude_run=self.run_id)
            new = vouchers.issue_vouchers(self.store_audience(), self.shop.languages, others,
                                          self.campaign)
            checked = refuse_clashing(new, others)
            report = self.store.write_run(
                "issued", checked.select("id_cart", "id_cart_rule", "code", "stored"),
                self.run_id)
            kept = (new.join(report.filter("stored").select("id_cart"), "id_cart", "left_semi")
                    .select(*SCHEMAS["vouchers"].fieldNames()))
            self.store.write_run("vouchers", kept, self.run_id)
            self.store.mark_done(self.run_id, "vouchers")
        return self.store.read_run("issued", self.run_id, ISSUED_SCHEMA).select(
            "id_cart", "id_cart_rule", "code", "stored")

    def store_outbox(self) -> DataFrame:
        if not self.store.done(self.run_id, "outbox"):
            chosen = self.store_audience()
            issued = self.store_vouchers()
            if issued is not None:
                kept = issued.filter("stored")
                chosen = chosen.join(kept.select("id_cart"), "id_cart", "left_semi")
                issued = kept
            blocks = contents.product_blocks(chosen, self.shop.cart_lines, self.shop.products,
                                             self.shop.shops)
            msgs = messages.render_messages(chosen, self.shop.shops, blocks, issued,
                                            self.shop.languages, self.shop.templates,
                                            self.campaign)
            self.store.write_run("outbox", msgs, self.run_id)
            self.store.mark_done(self.run_id, "outbox")
        return self.store.read_run("outbox", self.run_id, OUTBOX_SCHEMA)

    def store_log(self) -> DataFrame:
        if not self.store.done(self.run_id, "log"):
            outbox = self.store_outbox()
            issued = self.store_vouchers()
            rows = outbox.select("id_cart", "id_customer")
            if issued is not None:
                rows = rows.join(issued.filter("stored").select("id_cart", "id_cart_rule"),
                                 "id_cart", "left")
            else:
                rows = rows.withColumn("id_cart_rule", F.lit(NO_VOUCHER).cast("long"))
            rows = log_rows(rows, self.campaign.as_of, self.campaign.email_type)
            taken = self.store.log_table().filter(F.col("run_id") != F.lit(self.run_id))
            logged = _log_ids(rows.drop("id_log_email"), taken, self.run_id)
            sinks.append_log(logged.select(*sinks.LOG_COLUMNS), self.store.table_path("log"),
                             self.run_id)
            self.store.mark_done(self.run_id, "log")
        return self.run_log()

    def run_log(self) -> DataFrame:
        """The log rows this run appended."""
        log = self.store.read("log")
        return log.filter(F.col("run_id") == F.lit(self.run_id)).select(*sinks.LOG_COLUMNS)

    def purge(self) -> None:
        if not self.campaign.purge or self.store.done(self.run_id, "purge"):
            return
        live = self.store.live_vouchers(before_purge=self.run_id)
        expired = (live.filter(vouchers.expired_condition(self.campaign.as_of,
                                                          self.campaign.code_prefix))
                   .select("id_cart_rule"))
        self.store.write_run("purged", expired, self.run_id)
        snapshot = sinks.run_folder(self.store.table_path("voucher_snapshots"), self.run_id)
        survivors = self.store.live_vouchers()
        survivors.write.mode("overwrite").parquet(snapshot)
        self.store.mark_done(self.run_id, "purge")

    def run(self) -> DataFrame:
        """Perform the pending steps; return the run's log rows."""
        if self.campaign.enabled:
            self.store_audience()
            self.store_vouchers()
            self.store_outbox()
            self.store_log()
        self.purge()
        if not self.campaign.enabled:
            empty = self.shop.spark.createDataFrame([], SCHEMAS["reminder_log"])
            return empty.select(*sinks.LOG_COLUMNS)
        return self.run_log()


def outbox_summary(store: CampaignStore, languages: DataFrame) -> DataFrame:
    """Per run, language used and variant: messages queued, English fallbacks,
    messages with a voucher and messages with placeholders left unfilled.

    A fallback is a message whose template language differs from the cart's
    language (or whose cart language is unknown).  Runs without an outbox
    partition do not appear.
    """
    outbox = store.read("outbox")
    audience_rows = store.read("audience")
    if outbox is None or audience_rows is None:
        spark = store.spark
        return spark.createDataFrame(
            [], "run_id string, iso_code string, variant string, n_messages bigint, "
                "n_fallback bigint, n_voucher bigint, n_unresolved bigint")
    langs = languages.select("id_lang", F.col("iso_code").alias("_lang_iso"))
    rows = (outbox.join(audience_rows.select("run_id", "id_cart", "id_lang"),
                        ["run_id", "id_cart"], "left")
            .join(langs, "id_lang", "left"))
    fallback = F.col("_lang_iso").isNull() | (F.col("_lang_iso") != F.col("iso_code"))
    return (rows.groupBy("run_id", "iso_code", "variant")
            .agg(F.count(F.lit(1)).cast("long").alias("n_messages"),
                 F.count_if(fallback).cast("long").alias("n_fallback"),
                 F.count_if(F.col("voucher_code").isNotNull()).cast("long").alias("n_voucher"),
                 F.count_if(F.size("unresolved") > 0).cast("long").alias("n_unresolved")))


def log_rows(sent: DataFrame, as_of, email_type: int) -> DataFrame:
    """Log rows for sent messages: voucher id or 0; a 0 or missing cart or customer is null."""
    return sent.select(
        F.lit(None).cast("long").alias("id_log_email"),
        F.lit(email_type).cast("long").alias("id_email_type"),
        F.coalesce(F.col("id_cart_rule"), F.lit(NO_VOUCHER)).cast("long").alias("id_cart_rule"),
        F.nullif(F.col("id_customer"), F.lit(0)).cast("long").alias("id_customer"),
        F.nullif(F.col("id_cart"), F.lit(0)).cast("long").alias("id_cart"),
        as_of_lit(as_of).alias("date_add"))


def run_campaign(shop: ShopTables, store: CampaignStore, campaign: Campaign,
                 run_id: str) -> DataFrame:
    """Run (or finish) the daily campaign ``run_id``; returns its log rows."""
    return CampaignRun(shop, store, campaign, run_id).run()


def drain_backlog(shop: ShopTables, store: CampaignStore, campaign: Campaign,
                  run_prefix: str = "drain") -> DataFrame:
    """Repeat the run at one ``as_of`` with fresh run ids until a run sends nothing.

    One row per round: the audience size and the messages sent.  Each round is
    a full distributed run; only the two counts come back to the driver.
    Between rounds only the log and the vouchers change, so the carts that pass
    all other rules, and their lines, are found once for all rounds.
    """
    spark = shop.spark
    campaign = campaign.replace(enabled=True, purge=False)
    backlog = sinks.materialize(audience.eligible_carts(shop.with_table("reminder_log", store.log()), campaign))
    lines = sinks.materialize(shop.cart_lines.join(backlog.select("id_cart"), "id_cart", "left_semi"))
    shop = (shop.with_table("carts", backlog).with_table("cart_lines", lines)
            .with_table("shop_orders", shop.shop_orders.limit(0)))  # carts of the backlog have no order
    rounds = []
    n = 0
    while True:
        n += 1
        run = CampaignRun(shop, store, campaign, f"{run_prefix}-{n}")
        n_selected = audience.abandoned_carts(run.inputs(), campaign).count()
        n_sent = run.run().count()
        rounds.append((n, n_selected, n_sent))
        if n_sent == 0:
            break
    return spark.createDataFrame(rounds, "round int, n_selected bigint, n_sent bigint")


def daily_candidates(shop: ShopTables, start: dt.date | None, end: dt.date, run_hour: int,
                     campaign: Campaign, log: DataFrame) -> DataFrame:
    """Per day up to ``end``, every cart that a run at ``run_hour`` could have picked.

    Carts are seen as they stood at each run; ``log`` suppresses the carts that
    it had followed up by then.  Without ``start`` the days begin with the first cart.

    Each cart version is expanded only to the few days on which it can be the
    latest visible version inside the lookback (at most ``lookback_days + 2``
    days), and the exact rules are then checked against that day's ``as_of``.
    What orders, log and lines say of a cart is joined before, once per version.
    Rows: ``run_date, id_customer, id_shop, id_cart, date_upd, has_products``.
    """
    versions = shop.carts.select("id_cart", "id_customer", "id_shop", "date_add",
                                 "date_upd").dropDuplicates(["id_cart", "date_upd"])
    later = Window.partitionBy("id_cart").orderBy("date_upd")
    versions = versions.withColumn("next_upd", F.lead("date_upd").over(later))
    first_day = utc_date("date_upd")
    if start is not None:
        first_day = F.greatest(F.lit(start), first_day)
    last_day = F.least(F.lit(end), F.date_add(utc_date("date_add"), campaign.lookback_days))
    first_order = shop.shop_orders.groupBy("id_cart").agg(F.min("date_add").alias("first_order"))
    stocked = (contents.usable_lines(shop.cart_lines, shop.products)
               .select("id_cart", F.lit(True).alias("has_products")).distinct())
    known = (versions
             .filter((first_day <= last_day)  # a sequence would else run backwards
                     & (F.col("id_customer") != F.lit(0)))
             .join(first_order, "id_cart", "left")
             .join(audience.reminded_carts(log).select("id_cart", "first_sent"), "id_cart", "left")
             .join(stocked, "id_cart", "left")
             .join(shop.shop_customers.select("id_customer"), "id_customer", "left_semi"))
    if campaign.id_shop is not None:
        known = known.join(
            carts.shops_sharing_customers(shop.shops, campaign.id_shop), "id_shop", "left_semi")
    as_of = F.timestamp_seconds(F.unix_date("run_date").cast("long") * 86400 + run_hour * 3600)
    midnight = F.timestamp_seconds(F.unix_date("run_date").cast("long") * 86400)
    idle = F.make_dt_interval(hours=F.lit(campaign.idle_hours))
    lookback = F.make_dt_interval(days=F.lit(campaign.lookback_days))
    return (known.withColumn("run_date", F.explode(F.sequence(first_day, last_day)))
            .filter((F.col("date_upd") <= as_of)
                    & (F.col("next_upd").isNull() | (F.col("next_upd") > as_of))
                    & (F.col("date_add") >= midnight - lookback)
                    & (F.col("date_upd") <= as_of - idle)
                    & (F.col("first_order").isNull() | (F.col("first_order") > as_of))
                    & (F.col("first_sent").isNull() | (F.col("first_sent") >= as_of)))
            .select("run_date", "id_customer", "id_shop", "id_cart", "date_upd",
                    F.coalesce("has_products", F.lit(False)).alias("has_products")))


def joint_customers(shop: ShopTables, since: dt.date) -> tuple[DataFrame, DataFrame]:
    """Carts made from ``since`` on that passed from one customer to another, and the customers they tie.

    Returns (``id_cart``) and (``id_customer, first``), in which customers tied by
    such carts, directly or through others, have the same ``first``; the first
    one itself is left out.
    """
    held = shop.carts.filter((F.col("id_customer") != 0) & (F.col("date_add") >= as_of_lit(
        dt.datetime.combine(since, dt.time())))).select("id_cart", "id_customer")
    moved = sinks.materialize(
        held.groupBy("id_cart").agg(F.min("id_customer").alias("a"), F.max("id_customer").alias("last"))
        .filter("a < last").select("id_cart", "a"))
    ties = held.join(moved, "id_cart").filter("a < id_customer").select("a", F.col("id_customer").alias("b")).distinct()
    return moved.select("id_cart"), components(ties).toDF("id_customer", "first")


def replay_campaign_days(shop: ShopTables, start: dt.date, end: dt.date, run_hour: int = 3,
                         campaign: Campaign | None = None) -> DataFrame:
    """Replay the daily selection over ``start``..``end`` in one distributed pass.

    Which cart a customer gets on a day depends only on that customer's own
    candidates and on which of them earlier days already sent, so days are
    simulated per customer with a built-in ``aggregate`` that keeps the carts
    sent so far; customers between whom a cart passed are simulated together.
    A day's pick is the newest candidate not yet sent, and fewer than
    ``n_days`` carts that stay with a customer can have been sent before it,
    so only each day's ``n_days`` newest of those take part: a customer
    brings at most ``n_days`` squared rows to the fold besides carts that
    passed on, however many carts they have.
    Candidates held back by an earlier send are counted with a join on
    the cart.  Returns per day the audience size, the messages sent
    and the eligible carts held back by an earlier replay send.
    """
    spark = shop.spark
    campaign = campaign or Campaign()
    n_days = (end - start).days + 1
    history = shop.reminder_log.filter(
        F.col("date_add") < as_of_lit(dt.datetime.combine(start, dt.time())))
    cands = daily_candidates(shop, start, end, run_hour, campaign, history)
    moved, tied = joint_customers(shop, start - dt.timedelta(days=campaign.lookback_days + 1))
    newest = Window.partitionBy("id_customer", "run_date").orderBy(
        F.desc("date_upd"), F.desc("id_cart"))
    staying = (cands.join(moved, "id_cart", "left_anti")
               .withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= n_days).drop("_rank"))
    together = (staying.unionByName(cands.join(moved, "id_cart", "left_semi")).join(tied, "id_customer", "left")
                .groupBy(F.coalesce("first", "id_customer")).agg(F.array_sort(F.collect_list(F.struct(
                    "run_date", "id_customer", (-F.unix_micros("date_upd")).alias("age"),
                    (-F.col("id_cart")).alias("later"), "id_cart", "has_products"))).alias("rows")))
    acc0 = F.struct(F.array().cast("array<bigint>").alias("sent"),
                    F.lit(None).cast("date").alias("day"), F.lit(None).cast("bigint").alias("id_customer"),
                    F.lit(False).alias("picked"),
                    F.array().cast("array<struct<d:date,id_cart:bigint,sent:boolean>>")
                    .alias("out"))

    def step(acc, x):
        same = acc["day"].eqNullSafe(x["run_date"]) & acc["id_customer"].eqNullSafe(x["id_customer"])
        picked = F.when(same, acc["picked"]).otherwise(F.lit(False))
        take = ~picked & ~F.array_contains(acc["sent"], x["id_cart"])
        out = F.when(take, F.concat(acc["out"], F.array(F.struct(
            x["run_date"].alias("d"), x["id_cart"].alias("id_cart"),
            x["has_products"].alias("sent"))))).otherwise(acc["out"])
        sent = F.when(take & x["has_products"],
                      F.concat(acc["sent"], F.array(x["id_cart"]))).otherwise(acc["sent"])
        return F.struct(sent.alias("sent"), x["run_date"].alias("day"), x["id_customer"].alias("id_customer"),
                        (picked | take).alias("picked"), out.alias("out"))

    picks = together.select(F.explode(F.aggregate("rows", acc0, step)["out"]).alias("o")).select(
        F.col("o.d").alias("run_date"), F.col("o.id_cart").alias("id_cart"), F.col("o.sent").alias("sent"))
    chosen = picks.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_selected"),
        F.count_if("sent").cast("long").alias("n_sent"))
    sent_on = picks.filter("sent").select("id_cart", F.col("run_date").alias("_sent_on"))
    held = (cands.join(sent_on, "id_cart")
            .filter(F.col("run_date") > F.col("_sent_on"))
            .groupBy("run_date").agg(F.count(F.lit(1)).cast("long").alias("n_suppressed")))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"))
    zero = F.lit(0).cast("long")
    return (calendar.join(chosen, "run_date", "left").join(held, "run_date", "left")
            .select("run_date", *[F.coalesce(c, zero).alias(c)
                                  for c in ("n_selected", "n_sent", "n_suppressed")])
            .orderBy("run_date"))


def replay_campaign_days_stepwise(shop: ShopTables, work: str, start: dt.date, end: dt.date,
                                  run_hour: int = 3, campaign: Campaign | None = None
                                  ) -> DataFrame:
    """Replay the daily selection over ``start``..``end`` as it would have run then.

    Each run at ``d + run_hour`` sees cart versions and orders known by then,
    the log rows dated before ``start`` and the rows of earlier replay runs.
    A day is one distributed pass: the carts passing every rule but
    suppression are flagged by the two logs, picked per customer, checked for
    products and written, with the suppressed ones, under ``work``; the next
    day reads its sends back from there, so lineage stays one day long.
    Returns per day the audience size, the messages sent and the eligible
    carts held back by an earlier replay send.
    """
    spark = shop.spark
    campaign = campaign or Campaign()
    start_ts = dt.datetime.combine(start, dt.time())
    history = shop.reminder_log.filter(F.col("date_add") < as_of_lit(start_ts))
    by_history = (audience.reminded_log(history).select("id_cart").distinct()
                  .withColumn("_by_history", F.lit(True)))
    replay_path = f"{work}/replay"
    replay_schema = T.StructType([
        T.StructField("id_cart", T.LongType()), T.StructField("id_customer", T.LongType()),
        T.StructField("kind", T.StringType()), T.StructField("run_date", T.DateType())])
    customers = shop.shop_customers.select("id_customer")
    results = []
    day = start
    while day <= end:
        as_of = dt.datetime.combine(day, dt.time(hour=run_hour))
        now = as_of_lit(as_of)
        replayed = sinks.read_partitioned(spark, replay_path, replay_schema)
        by_replay = (replayed.filter(F.col("kind") == "sent").select("id_cart").distinct()
                     .withColumn("_by_replay", F.lit(True))
                     if replayed is not None else None)
        seen = (shop.with_table("carts", shop.carts.filter(F.col("date_upd") <= now))
                .with_table("shop_orders", shop.shop_orders.filter(F.col("date_add") <= now))
                .with_table("reminder_log", history.limit(0)))
        day_campaign = campaign.replace(as_of=as_of)
        base = (audience.eligible_carts(seen, day_campaign)
                .join(customers, "id_customer", "left_semi")
                .join(by_history, "id_cart", "left"))
        if by_replay is not None:
            base = base.join(by_replay, "id_cart", "left")
        else:
            base = base.withColumn("_by_replay", F.lit(None).cast("boolean"))
        picked = carts.latest_per_customer(
            base.filter(F.col("_by_history").isNull() & F.col("_by_replay").isNull()))
        with_products = audience.cart_product_counts(
            shop.cart_lines.join(picked.select("id_cart"), "id_cart", "left_semi"),
            shop.products).select("id_cart", F.lit(True).alias("_has_products"))
        chosen = (picked.join(with_products, "id_cart", "left")
                  .select("id_cart", "id_customer",
                          F.when(F.col("_has_products"), "sent").otherwise("picked")
                          .alias("kind")))
        held = (base.filter(F.col("_by_replay").isNotNull())
                .select("id_cart", "id_customer", F.lit("suppressed").alias("kind")))
        (chosen.unionByName(held).withColumn("run_date", F.lit(day))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(replay_path))
        counts = (sinks.read_partitioned(spark, replay_path, replay_schema)
                  .filter(F.col("run_date") == F.lit(day))
                  .agg(F.count_if(F.col("kind") != "suppressed").alias("n_selected"),
                       F.count_if(F.col("kind") == "sent").alias("n_sent"),
                       F.count_if(F.col("kind") == "suppressed").alias("n_suppressed"))
                  .first())
        results.append((day, counts.n_selected, counts.n_sent, counts.n_suppressed))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(
        results, "run_date date, n_selected bigint, n_sent bigint, n_suppressed bigint")


def carts_snapshot(spark: SparkSession, extract: DataFrame, path: str) -> DataFrame:
    """Merge a cart extract into the snapshot table at ``path`` and return the snapshot.

    Each merge writes a new version folder and never overwrites the one it
    reads; merging the same extract again gives the same rows.
    """
    versions = sinks.read_partitioned(spark, path)
    if versions is None:
        merged = carts.current_carts(extract)
        version = 1
    else:
        latest = versions.agg(F.max("version")).first()[0]
        current = versions.filter(F.col("version") == latest).drop("version")
        merged = carts.merge_carts(current, extract)
        version = latest + 1
    (merged.withColumn("version", F.lit(version)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path))
    return spark.read.parquet(f"{path}/version={version}").select(*carts.CART_COLUMNS)
