"""Build small shop tables from Python rows for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from winback.model import SCHEMAS
from winback.sources.tables import ShopTables


def ts(text: str) -> dt.datetime:
    """A UTC instant written as 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


SHOPS = [dict(id_shop=1, id_shop_group=1, shop_name="Shop & Co", shop_url="https://one.test",
              shop_logo="one.png", active=True),
         dict(id_shop=2, id_shop_group=1, shop_name="Two", shop_url="https://two.test",
              shop_logo="two.png", active=True),
         dict(id_shop=3, id_shop_group=2, shop_name="Three", shop_url="https://three.test",
              shop_logo="three.png", active=True)]
LANGUAGES = [dict(id_lang=1, iso_code="en", name="English", active=True),
             dict(id_lang=2, iso_code="fr", name="French", active=True),
             dict(id_lang=3, iso_code="de", name="German", active=False)]
TEMPLATES = [
    dict(iso_code="en", variant="voucher", subject="A gift",
         html="<style>p{margin:0}</style><p>{firstname} {lastname}: {amount}% with {voucher_num}"
              " for {days} days at {shop_name}. {order_url}</p>{products_cart}",
         text="{firstname} {lastname}: {amount}% with {voucher_num} for {days} days."),
    dict(iso_code="en", variant="plain", subject="Still there?",
         html="<style>p{margin:0}</style><p>{firstname} {lastname} at {shop_name}, {amount}%"
              " {order_url}</p>{products_cart}",
         text="{firstname} {lastname}: come back to {shop_name}."),
    dict(iso_code="fr", variant="plain", subject="Toujours la ?",
         html="<p>{firstname}</p>{products_cart}", text="{firstname}"),
]


def product(i: int, name: str | None = None) -> dict:
    return dict(id_product=i, name=name or f"Product {i}", link_rewrite=f"product-{i}",
                category="home", id_image=100 + i, price=Decimal("10.000000"), active=True)


def customer(i: int, first: str | None = None, last: str | None = None,
             email: str | None = None, lang: int = 1) -> dict:
    return dict(id_customer=i, id_shop=1, id_lang=lang, firstname=first or f"First{i}",
                lastname=last or f"Last{i}", email=email or f"c{i}@example.test",
                newsletter=False, optin=False, active=True, deleted=False,
                date_add=ts("2023-01-01 00:00:00"))


def tables(spark, **rows) -> ShopTables:
    """Shop tables from lists of row dicts; missing tables are empty or defaults."""
    defaults = dict(shops=SHOPS, languages=LANGUAGES, templates=TEMPLATES)
    frames = {}
    for name in SCHEMAS:
        frames[name] = frame(spark, name, rows.get(name, defaults.get(name, [])))
    return ShopTables(spark, None, frames)
