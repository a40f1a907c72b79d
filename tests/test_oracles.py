"""Each job against SQL that states its result, run by DuckDB over the same files."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck_connection
from winback.operators import (
    analytics, audience, audit, budget, carts, contents, events, identities, messages, quality,
    reconciliation, report, schedule, suggestions, survival, vouchers,
)
from winback.plans import erasure, jobs, uplift

CASES = {
    "abandoned_carts": audience.ABANDONED_CARTS_SQL,
    "pending_count": audience.PENDING_COUNT_SQL,
    "sendable_carts": audience.SENDABLE_CARTS_SQL,
    "sendable_carts_before_pick": audience.SENDABLE_CARTS_BEFORE_PICK_SQL,
    "reminded_carts": audience.REMINDED_CARTS_SQL,
    "not_yet_reminded": audience.NOT_YET_REMINDED_SQL,
    "current_carts": carts.CURRENT_CARTS_SQL,
    "current_carts_table": carts.CURRENT_CARTS_SQL,
    "created_within": carts.CREATED_WITHIN_SQL,
    "idle_for": carts.IDLE_FOR_SQL,
    "in_shops": carts.IN_SHOPS_SQL,
    "carts_without_order": carts.CARTS_WITHOUT_ORDER_SQL,
    "one_cart_per_customer": carts.ONE_CART_PER_CUSTOMER_SQL,
    "cart_contents": contents.CART_CONTENTS_SQL,
    "product_links": contents.PRODUCT_LINKS_SQL,
    "message_templates": messages.MESSAGE_TEMPLATES_SQL,
    "conversion_report": report.CONVERSION_REPORT_SQL,
    "daily_sent": report.DAILY_SENT_SQL,
    "valid_redemptions": report.VALID_REDEMPTIONS_SQL,
    "used_by_send_time": report.USED_BY_SEND_TIME_SQL,
    "type_grid": report.TYPE_GRID_SQL,
    "conversion_by_shop": report.CONVERSION_BY_SHOP_SQL,
    "purge_vouchers": vouchers.PURGE_VOUCHERS_SQL,
    "outstanding_vouchers": vouchers.OUTSTANDING_VOUCHERS_SQL,
    "duplicate_voucher_codes": vouchers.DUPLICATE_VOUCHER_CODES_SQL,
    "voucher_reconciliation": vouchers.VOUCHER_RECONCILIATION_SQL,
    "voucher_redemption_latency": vouchers.VOUCHER_REDEMPTION_LATENCY_SQL,
    "abandonment_daily": analytics.ABANDONMENT_DAILY_SQL,
    "abandoned_value_daily": analytics.ABANDONED_VALUE_DAILY_SQL,
    "top_abandoned_products": analytics.TOP_ABANDONED_PRODUCTS_SQL,
    "hourly_abandonment_profile": analytics.HOURLY_ABANDONMENT_PROFILE_SQL,
    "repeat_abandoners": analytics.REPEAT_ABANDONERS_SQL,
    "reminder_attribution": analytics.REMINDER_ATTRIBUTION_SQL,
    "recovered_revenue_daily": analytics.RECOVERED_REVENUE_DAILY_SQL,
    "double_sends": analytics.DOUBLE_SENDS_SQL,
    "customer_winback_summary": analytics.CUSTOMER_WINBACK_SUMMARY_SQL,
    "reminder_fatigue": analytics.REMINDER_FATIGUE_SQL,
    "reminded_cohorts": analytics.REMINDED_COHORTS_SQL,
    "reminder_timing_effect": analytics.REMINDER_TIMING_EFFECT_SQL,
    "voucher_lift_daily": analytics.VOUCHER_LIFT_DAILY_SQL,
    "send_hour_effect": analytics.SEND_HOUR_EFFECT_SQL,
    "invalid_customer_emails": quality.INVALID_CUSTOMER_EMAILS_SQL,
    "eligible_recipients": quality.ELIGIBLE_RECIPIENTS_SQL,
    "duplicate_customer_emails": quality.DUPLICATE_CUSTOMER_EMAILS_SQL,
    "quarantine_carts": quality.QUARANTINE_CARTS_SQL,
    "orphan_references": quality.ORPHAN_REFERENCES_SQL,
    "dedupe_cart_events": events.DEDUPE_CART_EVENTS_SQL,
    "cart_sessions": events.CART_SESSIONS_SQL,
    "cart_state_from_events": events.CART_STATE_FROM_EVENTS_SQL,
    "late_cart_events": events.LATE_CART_EVENTS_SQL,
    "event_funnel_daily": events.EVENT_FUNNEL_DAILY_SQL,
    "audit_past_sends": audit.AUDIT_PAST_SENDS_SQL,
    "cart_suggestions": suggestions.CART_SUGGESTIONS_SQL,
    "voucher_budget_forecast": budget.VOUCHER_BUDGET_FORECAST_SQL,
    "reminder_uplift": uplift.REMINDER_UPLIFT_SQL,
    "erase_customers": erasure.ERASE_CUSTOMERS_SQL,
    "time_to_order_survival": survival.TIME_TO_ORDER_SURVIVAL_SQL,
    "customer_identities": identities.CUSTOMER_IDENTITIES_SQL,
    "delivery_schedule": schedule.DELIVERY_SCHEDULE_SQL,
    "feed_reconciliation": reconciliation.FEED_RECONCILIATION_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def extract(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck_connection(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, extract, name):
    root, con = extract
    assert_same(getattr(jobs, name)(spark, root), con, CASES[name])
