"""Ready-to-run jobs: each reads the shop tables under a folder and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per shop table, plus keyword settings with the defaults of
a daily run at the extract time.  They are the entry points a scheduler or a
notebook calls; the operators they compose live in ``winback.operators``.
Jobs that write (sinks, the campaign run) place their tables under the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is
shared storage.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.model import CAMPAIGN_CODE_PREFIX, Campaign
from winback.operators import (
    analytics, audience, audit, budget, carts, contents, events, identities, messages, quality,
    reconciliation, report, schedule, suggestions, survival, vouchers,
)
from winback.plans import campaign as campaign_plan
from winback.plans import allocation, erasure, propensity, returns, uplift
from winback.sources import sinks
from winback.sources import tables as tables_mod
from winback.sources.tables import open_tables


def _campaign(**settings) -> Campaign:
    return Campaign(**settings)


# -- audience -------------------------------------------------------------------------------

def abandoned_carts(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The follow-up audience: one abandoned, never-reminded cart per customer."""
    return audience.abandoned_carts(open_tables(spark, root), _campaign(**settings))


def pending_count(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Dry run: how many recipients the next run would select."""
    return audience.pending_count(open_tables(spark, root), _campaign(**settings))


def sendable_carts(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The audience without carts that hold no usable product."""
    return audience.sendable_carts(open_tables(spark, root), _campaign(**settings))


def sendable_carts_before_pick(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The audience, dropping empty carts before choosing one cart per customer."""
    return audience.sendable_carts_before_pick(open_tables(spark, root), _campaign(**settings))


def reminded_carts(spark: SparkSession, root: str) -> DataFrame:
    """Every cart ever followed up by the abandoned-cart campaign."""
    return audience.reminded_carts(open_tables(spark, root).reminder_log)


def not_yet_reminded(spark: SparkSession, root: str) -> DataFrame:
    """Current carts never followed up."""
    t = open_tables(spark, root)
    return audience.not_yet_reminded(carts.current_carts(t.carts), t.reminder_log).select(
        "id_cart", "id_customer")


# -- cart snapshot and filters ---------------------------------------------------------------

def current_carts(spark: SparkSession, root: str) -> DataFrame:
    """The current cart snapshot: the latest version of each cart."""
    return carts.current_carts(open_tables(spark, root).carts)


def created_within(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                   days: int = 7) -> DataFrame:
    """Current carts created since midnight ``days`` days before ``as_of``."""
    cur = carts.current_carts(open_tables(spark, root).carts)
    return carts.created_within(cur, as_of, days).select(
        "id_cart", "id_customer", "date_add", "date_upd")


def idle_for(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
             hours: int = 4) -> DataFrame:
    """Current carts untouched for at least ``hours`` hours."""
    cur = carts.current_carts(open_tables(spark, root).carts)
    return carts.idle_for(cur, as_of, hours).select(
        "id_cart", "id_customer", "date_add", "date_upd")


def in_shops(spark: SparkSession, root: str, id_shop: int | None = None) -> DataFrame:
    """Current carts of the shops sharing customers with ``id_shop`` (all for None)."""
    t = open_tables(spark, root)
    return carts.in_shops(carts.current_carts(t.carts), t.shops, id_shop).select(
        "id_cart", "id_shop")


def carts_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Current carts that never turned into an order."""
    t = open_tables(spark, root)
    return carts.carts_without_order(carts.current_carts(t.carts), t.shop_orders).select(
        "id_cart", "id_customer", "date_upd")


def one_cart_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per registered customer, the most recently changed cart."""
    return carts.one_cart_per_customer(open_tables(spark, root).carts)


# -- contents --------------------------------------------------------------------------------

def cart_contents(spark: SparkSession, root: str) -> DataFrame:
    """Each cart's usable products as an ordered list, with units and value."""
    t = open_tables(spark, root)
    return contents.cart_contents(t.cart_lines, t.products)


def escape_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue names escaped for HTML attributes and HTML text."""
    return contents.escape_product_names(open_tables(spark, root).products)


def product_links(spark: SparkSession, root: str) -> DataFrame:
    """Product page and thumbnail URLs per active shop and product."""
    t = open_tables(spark, root)
    return contents.product_links(t.products, t.shops)


def product_blocks(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The HTML product table of every sendable cart."""
    t = open_tables(spark, root)
    sendable = _sendable(t, _campaign(**settings))
    return contents.product_blocks(sendable, t.cart_lines, t.products, t.shops)


# -- messages --------------------------------------------------------------------------------

def _sendable(t, campaign: Campaign):
    """The sendable audience, checkpointed: the message jobs read it several times."""
    return sinks.materialize(audience.sendable_carts(t, campaign))


def _sendable_and_vouchers(t, campaign: Campaign):
    sendable = _sendable(t, campaign)
    issued = (vouchers.issue_vouchers(sendable, t.languages, t.vouchers, campaign)
              if campaign.with_voucher else None)
    return sendable, issued


def issue_vouchers(spark: SparkSession, root: str, **settings) -> DataFrame:
    """One new single-use voucher per sendable cart."""
    t = open_tables(spark, root)
    campaign = _campaign(**settings)
    return vouchers.issue_vouchers(_sendable(t, campaign), t.languages, t.vouchers, campaign)


def message_templates(spark: SparkSession, root: str, variant: str = "plain",
                      **settings) -> DataFrame:
    """The template each sendable cart's message uses."""
    t = open_tables(spark, root)
    sendable = audience.sendable_carts(t, _campaign(**settings))
    return messages.message_templates(sendable, t.languages, t.templates, variant)


def message_variables(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Placeholder values of each sendable cart's message."""
    t = open_tables(spark, root)
    campaign = _campaign(**settings)
    sendable, issued = _sendable_and_vouchers(t, campaign)
    blocks = contents.product_blocks(sendable, t.cart_lines, t.products, t.shops)
    vars_ = messages.message_variables(sendable, t.shops, blocks, issued, campaign)
    return vars_.select("id_cart", "vars", F.size("vars").cast("int").alias("n_vars"))


def render_messages(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The finished follow-up message of every sendable cart."""
    t = open_tables(spark, root)
    campaign = _campaign(**settings)
    sendable, issued = _sendable_and_vouchers(t, campaign)
    blocks = contents.product_blocks(sendable, t.cart_lines, t.products, t.shops)
    return messages.render_messages(sendable, t.shops, blocks, issued, t.languages, t.templates,
                                    campaign)


# -- reporting -------------------------------------------------------------------------------

def conversion_report(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                      report_days: int = 30) -> DataFrame:
    """Daily conversion of abandoned-cart messages over the last ``report_days`` days."""
    t = open_tables(spark, root)
    return report.conversion_report(t.reminder_log, t.order_vouchers, t.shop_orders, as_of,
                                    report_days)


def daily_sent(spark: SparkSession, root: str) -> DataFrame:
    """Messages per day and e-mail type over the whole log."""
    return report.daily_sent(open_tables(spark, root).reminder_log)


def valid_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Every use of a logged voucher on a valid order."""
    t = open_tables(spark, root)
    return report.valid_redemptions(t.reminder_log, t.order_vouchers, t.shop_orders)


def used_by_send_time(spark: SparkSession, root: str) -> DataFrame:
    """Sends and valid redemptions per e-mail type and send second."""
    t = open_tables(spark, root)
    return report.used_by_send_time(t.reminder_log, t.order_vouchers, t.shop_orders)


def type_grid(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
              report_days: int = 30) -> DataFrame:
    """The report as a grid over e-mail types 1 to 4."""
    t = open_tables(spark, root)
    return report.type_grid(t.reminder_log, t.order_vouchers, t.shop_orders, as_of, report_days)


def conversion_by_shop(spark: SparkSession, root: str) -> DataFrame:
    """Abandoned-cart conversion per send date and shop."""
    t = open_tables(spark, root)
    return report.conversion_by_shop(t.reminder_log, t.order_vouchers, t.shop_orders,
                                     carts.current_carts(t.carts))


# -- vouchers --------------------------------------------------------------------------------

def purge_vouchers(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                   prefix: str = CAMPAIGN_CODE_PREFIX, snapshot_path: str | None = None
                   ) -> DataFrame:
    """Flag expired campaign vouchers and write the survivors as a new snapshot.

    The snapshot goes to ``snapshot_path``, by default a fresh folder under the
    session's checkpoint folder; the input table is never overwritten.
    """
    t = open_tables(spark, root)
    target = snapshot_path or sinks.fresh_folder(spark, "vouchers-snapshot")
    sinks.write_snapshot(vouchers.surviving_vouchers(t.vouchers, as_of, prefix), target)
    return vouchers.purge_vouchers(t.vouchers, as_of, prefix)


def outstanding_vouchers(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                         prefix: str = CAMPAIGN_CODE_PREFIX) -> DataFrame:
    """Open liability of campaign vouchers by expiry date."""
    t = open_tables(spark, root)
    return vouchers.outstanding_vouchers(t.vouchers, t.order_vouchers, t.shop_orders, as_of,
                                         prefix)


def duplicate_voucher_codes(spark: SparkSession, root: str) -> DataFrame:
    """Voucher codes held by more than one voucher."""
    return vouchers.duplicate_voucher_codes(open_tables(spark, root).vouchers)


def voucher_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Campaign vouchers whose quantity disagrees with their valid uses."""
    t = open_tables(spark, root)
    return vouchers.voucher_reconciliation(t.vouchers, t.order_vouchers, t.shop_orders)


def voucher_redemption_latency(spark: SparkSession, root: str,
                               prefix: str = CAMPAIGN_CODE_PREFIX) -> DataFrame:
    """Hours from issue to first valid use per used campaign voucher."""
    t = open_tables(spark, root)
    return vouchers.voucher_redemption_latency(t.vouchers, t.order_vouchers, t.shop_orders,
                                               prefix)


# -- analytics -------------------------------------------------------------------------------

def _current(t):
    return carts.current_carts(t.carts)


def abandonment_daily(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                      idle_hours: int = 4) -> DataFrame:
    """Carts created, ordered and abandoned per day and shop."""
    t = open_tables(spark, root)
    return analytics.abandonment_daily(_current(t), t.shop_orders, as_of, idle_hours)


def abandoned_value_daily(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                          idle_hours: int = 4) -> DataFrame:
    """Value left in abandoned carts per day and shop."""
    t = open_tables(spark, root)
    return analytics.abandoned_value_daily(_current(t), t.shop_orders, t.cart_lines, t.products,
                                           as_of, idle_hours)


def top_abandoned_products(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                           idle_hours: int = 4, k: int = 10) -> DataFrame:
    """Per shop, the products most often left in abandoned carts."""
    t = open_tables(spark, root)
    return analytics.top_abandoned_products(_current(t), t.shop_orders, t.cart_lines, t.products,
                                            as_of, idle_hours, k)


def hourly_abandonment_profile(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                               idle_hours: int = 4) -> DataFrame:
    """Abandoned carts by weekday and hour of their last change."""
    t = open_tables(spark, root)
    return analytics.hourly_abandonment_profile(_current(t), t.shop_orders, as_of, idle_hours)


def repeat_abandoners(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                      idle_hours: int = 4, min_carts: int = 3) -> DataFrame:
    """Registered customers who abandon carts again and again."""
    t = open_tables(spark, root)
    return analytics.repeat_abandoners(_current(t), t.shop_orders, t.shop_customers, as_of,
                                       idle_hours, min_carts)


def reminder_attribution(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Per abandoned-cart message: recovered soon after, and via its voucher."""
    t = open_tables(spark, root)
    return analytics.reminder_attribution(t.reminder_log, t.shop_orders, t.order_vouchers,
                                          window_days)


def recovered_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of valid orders that used an abandoned-cart voucher, by send day."""
    t = open_tables(spark, root)
    return analytics.recovered_revenue_daily(t.reminder_log, t.order_vouchers, t.shop_orders)


def double_sends(spark: SparkSession, root: str) -> DataFrame:
    """Carts that received the abandoned-cart message more than once."""
    return analytics.double_sends(open_tables(spark, root).reminder_log)


def customer_winback_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per registered customer: carts, orders, reminders and carts won back."""
    t = open_tables(spark, root)
    return analytics.customer_winback_summary(_current(t), t.shop_orders, t.reminder_log,
                                              t.shop_customers)


def time_to_order_survival(spark: SparkSession, root: str, as_of: str = Campaign.as_of) -> DataFrame:
    """How long carts left alone take to be ordered, counting those still open."""
    t = open_tables(spark, root)
    return survival.time_to_order_survival(t.carts, t.shop_orders, t.reminder_log, as_of)


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The person behind each customer account, by shared addresses and carts."""
    t = open_tables(spark, root)
    return identities.customer_identities(t.shop_customers, t.carts, t.shop_orders, t.cart_events)


def reminder_fatigue(spark: SparkSession, root: str, as_of: str = Campaign.as_of,
                     days: int = 30, min_sends: int = 3) -> DataFrame:
    """Customers who received many abandoned-cart messages recently."""
    return analytics.reminder_fatigue(open_tables(spark, root).reminder_log, as_of, days,
                                      min_sends)


def reminded_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts by first abandoned-cart message and their 30-day conversion."""
    t = open_tables(spark, root)
    return analytics.reminded_cohorts(t.reminder_log, t.shop_orders)


def reminder_timing_effect(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Recovery rate of abandoned-cart messages by the cart's idle time at the send."""
    t = open_tables(spark, root)
    return analytics.reminder_timing_effect(t.reminder_log, t.shop_orders, t.order_vouchers,
                                            t.cart_events, window_days)


def voucher_lift_daily(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Per send date, recovery with a voucher against recovery without one."""
    t = open_tables(spark, root)
    return analytics.voucher_lift_daily(t.reminder_log, t.shop_orders, t.order_vouchers,
                                        window_days)


def send_hour_effect(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Recovery rate of abandoned-cart messages by UTC hour of the send."""
    t = open_tables(spark, root)
    return analytics.send_hour_effect(t.reminder_log, t.shop_orders, t.order_vouchers,
                                      window_days)


def approx_distinct_reminded(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and carts reminded per day."""
    return analytics.approx_distinct_reminded(open_tables(spark, root).reminder_log)


def approx_time_to_order_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of hours from cart creation to first order, per shop."""
    t = open_tables(spark, root)
    return analytics.approx_time_to_order_quantiles(_current(t), t.shop_orders)


# -- data quality ----------------------------------------------------------------------------

def load_shop_tables(spark: SparkSession, root: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """Rows read, kept and rejected per shop table; rejected rows are set aside."""
    target = quarantine_path or sinks.fresh_folder(spark, "rejected-rows")
    return tables_mod.load_shop_tables(spark, root, target)


def quarantine_carts(spark: SparkSession, root: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """Current carts with broken references or times, written to a quarantine table."""
    t = open_tables(spark, root)
    failing = quality.quarantine_carts(_current(t), t.shops, t.languages, t.shop_customers)
    target = quarantine_path or sinks.fresh_folder(spark, "quarantined-carts")
    sinks.write_snapshot(failing, target)
    return spark.read.parquet(target)


def invalid_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose e-mail address cannot receive a message."""
    return quality.invalid_customer_emails(open_tables(spark, root).shop_customers)


def eligible_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Customers who may receive a follow-up."""
    return quality.eligible_recipients(open_tables(spark, root).shop_customers)


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses shared by several customer accounts."""
    return quality.duplicate_customer_emails(open_tables(spark, root).shop_customers)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows and ids pointing to a missing parent, per reference between tables."""
    return quality.orphan_references(open_tables(spark, root))


# -- activity feed ---------------------------------------------------------------------------

def dedupe_cart_events(spark: SparkSession, root: str) -> DataFrame:
    """The activity feed without redelivered copies."""
    return events.dedupe_cart_events(open_tables(spark, root).cart_events)


def cart_sessions(spark: SparkSession, root: str, gap_hours: int = 4) -> DataFrame:
    """Each cart's activity split into sessions at idle gaps."""
    return events.cart_sessions(open_tables(spark, root).cart_events, gap_hours)


def cart_state_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every cart rebuilt from the activity feed."""
    return events.cart_state_from_events(open_tables(spark, root).cart_events)


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Carts on which the activity feed and the shop extract disagree."""
    t = open_tables(spark, root)
    return reconciliation.feed_reconciliation(t.cart_events, t.carts, t.shop_orders)


def late_cart_events(spark: SparkSession, root: str, delay_hours: float = 1.0) -> DataFrame:
    """Events that arrived later than ``delay_hours`` behind the newest time seen."""
    return events.late_cart_events(open_tables(spark, root).cart_events,
                                   dt.timedelta(hours=delay_hours))


def event_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily cart funnel per shop from the activity feed."""
    return events.event_funnel_daily(open_tables(spark, root).cart_events)


# -- campaign runs ---------------------------------------------------------------------------

def _store(spark: SparkSession, t, store_path: str | None):
    return campaign_plan.CampaignStore.create(
        spark, store_path or sinks.fresh_folder(spark, "campaign-store"), t)


def run_campaign(spark: SparkSession, root: str, run_id: str = "daily",
                 store_path: str | None = None, **settings) -> DataFrame:
    """The daily run: select, issue vouchers, write the outbox, log; then purge.

    The store (send log, vouchers, outbox and the run's audience) lives at
    ``store_path``, by default a new store seeded from the extract.
    """
    t = open_tables(spark, root)
    store = _store(spark, t, store_path)
    return campaign_plan.run_campaign(t, store, _campaign(**settings), run_id)


def append_log(spark: SparkSession, root: str, run_id: str = "daily",
               store_path: str | None = None, **settings) -> DataFrame:
    """The send-log table after one run appended its rows (history included)."""
    t = open_tables(spark, root)
    store = _store(spark, t, store_path)
    campaign_plan.run_campaign(t, store, _campaign(**settings), run_id)
    return store.log_table()


def append_vouchers(spark: SparkSession, root: str, run_id: str = "daily",
                    store_path: str | None = None, **settings) -> DataFrame:
    """Which of a run's new vouchers were stored next to the existing ones."""
    t = open_tables(spark, root)
    store = _store(spark, t, store_path)
    settings.setdefault("with_voucher", True)
    run = campaign_plan.CampaignRun(t, store, _campaign(**settings), run_id)
    return run.store_vouchers()


def write_outbox(spark: SparkSession, root: str, run_id: str = "daily",
                 store_path: str | None = None, **settings) -> DataFrame:
    """The outbox partition of a run: its finished messages, with ``run_id``."""
    t = open_tables(spark, root)
    store = _store(spark, t, store_path)
    run = campaign_plan.CampaignRun(t, store, _campaign(**settings), run_id)
    out = run.store_outbox()
    return out.select("run_id", *[c for c in out.columns if c != "run_id"])


def outbox_summary(spark: SparkSession, root: str, run_id: str = "daily",
                   store_path: str | None = None, **settings) -> DataFrame:
    """Per run, language and variant: messages queued, fallbacks, vouchers, unfilled
    placeholders.  Without ``store_path`` a daily run is made on a new store first."""
    t = open_tables(spark, root)
    store = _store(spark, t, store_path)
    if store_path is None:
        campaign_plan.run_campaign(t, store, _campaign(**settings), run_id)
    return campaign_plan.outbox_summary(store, t.languages)


def drain_backlog(spark: SparkSession, root: str, store_path: str | None = None,
                  **settings) -> DataFrame:
    """Rounds of the daily run at one ``as_of`` until a round sends nothing."""
    t = open_tables(spark, root)
    return campaign_plan.drain_backlog(t, _store(spark, t, store_path), _campaign(**settings))


def replay_campaign_days(spark: SparkSession, root: str, start: str = "2024-11-02",
                         end: str = "2024-12-01", run_hour: int = 3) -> DataFrame:
    """Replay the daily selection over a range of days, as known at each run."""
    t = open_tables(spark, root)
    return campaign_plan.replay_campaign_days(
        t, dt.date.fromisoformat(start), dt.date.fromisoformat(end), run_hour)


def current_carts_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the cart extract into the snapshot table at ``path`` and return it."""
    t = open_tables(spark, root)
    target = path or sinks.fresh_folder(spark, "carts-snapshot")
    return campaign_plan.carts_snapshot(spark, t.carts, target)


def recovery_propensity(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Score the current audience by its learned probability of a valid order after a reminder."""
    return propensity.recovery_propensity(open_tables(spark, root), _campaign(**settings))


def audit_past_sends(spark: SparkSession, root: str) -> DataFrame:
    """Past abandoned-cart messages that broke a selection rule when they were sent."""
    t = open_tables(spark, root)
    return audit.audit_past_sends(t.reminder_log, t.carts, t.shop_orders, t.shop_customers)


def cart_suggestions(spark: SparkSession, root: str, k: int = 3, **settings) -> DataFrame:
    """Products to suggest for each cart about to get a message."""
    t = open_tables(spark, root)
    return suggestions.cart_suggestions(_sendable(t, _campaign(**settings)), t.shop_orders,
                                        t.cart_lines, t.products, k)


def voucher_budget_forecast(spark: SparkSession, root: str, **settings) -> DataFrame:
    """What the next run's vouchers will cost in discounts, per shop."""
    t, chosen = open_tables(spark, root), _campaign(**settings)
    return budget.voucher_budget_forecast(_sendable(t, chosen), t, chosen)


def voucher_allocation(spark: SparkSession, root: str, budget: float | None = None,
                       report_path: str | None = None, **settings) -> DataFrame:
    """Which carts of the next run get a voucher out of a fixed budget."""
    t, chosen = open_tables(spark, root), _campaign(**settings)
    return allocation.voucher_allocation(
        _sendable(t, chosen), t, chosen, report_path or sinks.fresh_folder(spark, "voucher-model-fit"),
        None if budget is None else Decimal(str(budget)))


def delivery_schedule(spark: SparkSession, root: str, per_minute: int = 5, **settings) -> DataFrame:
    """When to send each message of the next run."""
    t, chosen = open_tables(spark, root), _campaign(**settings)
    return schedule.delivery_schedule(_sendable(t, chosen), t.cart_events, chosen.as_of, per_minute)


def reminder_uplift(spark: SparkSession, root: str, run_hour: int = 3, window_days: int = 7,
                    **settings) -> DataFrame:
    """Order rates of carts reminded when they first qualified against carts left out, per day."""
    return uplift.reminder_uplift(open_tables(spark, root), _campaign(**settings), run_hour, window_days)


def campaign_return(spark: SparkSession, root: str, run_hour: int = 3, window_days: int = 7,
                    **settings) -> DataFrame:
    """What reminded carts paid beyond carts left out, per shop, with the limits of chance."""
    return returns.campaign_return(open_tables(spark, root), _campaign(**settings), run_hour, window_days)


def erase_customers(spark: SparkSession, root: str, target: str | None = None,
                    store_path: str | None = None) -> DataFrame:
    """Write the tables anew without deleted customers, and count what changed in each.

    With ``store_path``, all tables of that campaign store are written anew too.
    """
    store = campaign_plan.CampaignStore(spark, store_path) if store_path else None
    return erasure.erase_customers(spark, root, target or sinks.fresh_folder(spark, "erasure"), store)
