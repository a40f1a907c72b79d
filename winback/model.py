"""Data model: table schemas, required columns and the campaign settings.

Every time-dependent operator takes an explicit ``as_of``; nothing reads the
clock.  All dates and hours are UTC calendar values computed from epoch
arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(20, 6)
_PCT = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VOUCHER_NAME_TYPE = T.ArrayType(
    T.StructType([T.StructField("id_lang", _L, True), T.StructField("name", _S, True)])
)

# Declared schema of every shop table, in column order.
SCHEMAS: dict[str, T.StructType] = {
    "shops": _schema(
        ("id_shop", _L), ("id_shop_group", _L), ("shop_name", _S), ("shop_url", _S),
        ("shop_logo", _S), ("active", _B),
    ),
    "languages": _schema(("id_lang", _L), ("iso_code", _S), ("name", _S), ("active", _B)),
    "templates": _schema(
        ("iso_code", _S), ("variant", _S), ("subject", _S), ("html", _S), ("text", _S),
    ),
    "products": _schema(
        ("id_product", _L), ("name", _S), ("link_rewrite", _S), ("category", _S),
        ("id_image", _L), ("price", _MONEY), ("active", _B),
    ),
    "shop_customers": _schema(
        ("id_customer", _L), ("id_shop", _L), ("id_lang", _L), ("firstname", _S),
        ("lastname", _S), ("email", _S), ("newsletter", _B), ("optin", _B), ("active", _B),
        ("deleted", _B), ("date_add", _TS),
    ),
    "carts": _schema(
        ("id_cart", _L), ("id_shop", _L), ("id_lang", _L), ("id_customer", _L),
        ("date_add", _TS), ("date_upd", _TS),
    ),
    "cart_lines": _schema(
        ("id_cart", _L), ("id_product", _L), ("id_product_attribute", _L), ("id_shop", _L),
        ("quantity", _I), ("date_add", _TS),
    ),
    "shop_orders": _schema(
        ("id_order", _L), ("reference", _S), ("id_cart", _L), ("id_customer", _L),
        ("id_shop", _L), ("valid", _B), ("current_state", _L), ("total_paid_real", _MONEY),
        ("date_add", _TS),
    ),
    "reminder_log": _schema(
        ("id_log_email", _L), ("id_email_type", _L), ("id_cart_rule", _L),
        ("id_customer", _L), ("id_cart", _L), ("date_add", _TS),
    ),
    "vouchers": _schema(
        ("id_cart_rule", _L), ("id_customer", _L), ("code", _S), ("date_from", _TS),
        ("date_to", _TS), ("reduction_percent", _PCT), ("quantity", _I),
        ("quantity_per_user", _I), ("cart_rule_restriction", _B), ("minimum_amount", _MONEY),
        ("active", _B), ("name", VOUCHER_NAME_TYPE),
    ),
    "order_vouchers": _schema(
        ("id_order_cart_rule", _L), ("id_order", _L), ("id_cart_rule", _L), ("value", _MONEY),
    ),
    "cart_events": _schema(
        ("event_id", _L), ("ts", _TS), ("id_cart", _L), ("id_customer", _L), ("id_shop", _L),
        ("kind", _S), ("id_product", _L), ("quantity", _I),
    ),
}

# Columns that must never be null; a row with a null here is rejected on load.
REQUIRED: dict[str, tuple[str, ...]] = {
    "shops": ("id_shop", "id_shop_group", "shop_name", "shop_url", "shop_logo", "active"),
    "languages": ("id_lang", "iso_code", "name", "active"),
    "templates": ("iso_code", "variant", "subject", "html", "text"),
    "products": ("id_product", "name", "link_rewrite", "category", "price", "active"),
    "shop_customers": (
        "id_customer", "id_shop", "id_lang", "firstname", "lastname", "email", "newsletter",
        "optin", "active", "deleted", "date_add",
    ),
    "carts": ("id_cart", "id_shop", "id_lang", "id_customer", "date_add", "date_upd"),
    "cart_lines": (
        "id_cart", "id_product", "id_product_attribute", "id_shop", "quantity", "date_add",
    ),
    "shop_orders": (
        "id_order", "reference", "id_cart", "id_customer", "id_shop", "valid",
        "current_state", "total_paid_real", "date_add",
    ),
    "reminder_log": ("id_log_email", "id_email_type", "id_cart_rule", "date_add"),
    "vouchers": (
        "id_cart_rule", "id_customer", "code", "date_from", "reduction_percent", "quantity",
        "quantity_per_user", "cart_rule_restriction", "minimum_amount", "active", "name",
    ),
    "order_vouchers": ("id_order_cart_rule", "id_order", "id_cart_rule", "value"),
    "cart_events": ("event_id", "ts", "id_cart", "id_customer", "id_shop", "kind"),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Magic values of the shop data model.
GUEST_CUSTOMER = 0  # customer id of a guest cart
NO_VOUCHER = 0  # voucher id meaning "no voucher"
ABANDONED_CART_EMAIL = 1  # e-mail type of the abandoned-cart campaign
CAMPAIGN_CODE_PREFIX = "FLW-1-"  # prefix of codes issued by the abandoned-cart campaign
CAMPAIGN_CODE_PATTERN = r"^FLW-[0-9]-"  # codes of any follow-up campaign
DEFAULT_AS_OF = "2024-12-02 00:00:00"


def parse_as_of(as_of: str | dt.datetime) -> dt.datetime:
    """A naive UTC datetime, cut to whole seconds."""
    if isinstance(as_of, dt.datetime):
        value = as_of
    else:
        value = dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value.replace(microsecond=0)


@dataclasses.dataclass(frozen=True)
class Campaign:
    """Settings of the abandoned-cart follow-up campaign.

    ``as_of`` is the instant the run considers "now", in UTC.  ``code_secret``
    keys the voucher-code hash; set a private value in production so that codes
    cannot be guessed from cart ids.
    """

    as_of: str = DEFAULT_AS_OF
    enabled: bool = True
    with_voucher: bool = False
    purge: bool = False
    percent: Decimal = Decimal("10")
    valid_days: int = 10
    name_text: str = "Your win-back offer"
    lookback_days: int = 7
    idle_hours: int = 4
    report_days: int = 30
    id_shop: int | None = None
    email_type: int = ABANDONED_CART_EMAIL
    code_prefix: str = CAMPAIGN_CODE_PREFIX
    code_secret: str = "winback"
    skip_empty: str = "after_pick"

    def __post_init__(self) -> None:
        pct = Decimal(str(self.percent))
        if not (Decimal(0) < pct <= Decimal(100)):
            raise ValueError("percent must be above 0 and at most 100")
        if pct != pct.quantize(Decimal("0.01")):
            raise ValueError("percent has at most two decimals")
        object.__setattr__(self, "percent", pct)
        if int(self.valid_days) < 1:
            raise ValueError("valid_days must be at least 1")
        if self.skip_empty not in ("after_pick", "before_pick"):
            raise ValueError("skip_empty is 'after_pick' or 'before_pick'")
        object.__setattr__(self, "as_of", parse_as_of(self.as_of).isoformat(sep=" "))

    @property
    def as_of_dt(self) -> dt.datetime:
        return parse_as_of(self.as_of)

    def replace(self, **changes) -> "Campaign":
        return dataclasses.replace(self, **changes)
