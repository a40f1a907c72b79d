"""Vouchers, product blocks and message rendering on hand-made rows.

Customer names here are made up for the test, including ones that look like
markup or placeholders.
"""

from __future__ import annotations

import datetime as dt
import html
import re

import pytest
from pyspark.sql import functions as F

from shop import customer, product, tables, ts
from winback.functions.text import escape_attr, escape_text, fill_tokens, template_tokens
from winback.model import Campaign
from winback.operators import audience, contents, messages, vouchers

AS_OF = "2024-01-31 12:00:00"


@pytest.fixture(scope="module")
def shop(spark):
    people = [customer(1, first="{voucher_num}"), customer(2, first="<b>", last="O'Neil"),
              customer(3, lang=2), customer(4)]
    cart_rows, lines = [], []
    for i, lang in ((1, 1), (2, 1), (3, 2), (4, 3)):
        cart_rows.append(dict(id_cart=i, id_shop=1, id_lang=lang, id_customer=i,
                              date_add=ts("2024-01-30 10:00:00"),
                              date_upd=ts("2024-01-30 10:00:00")))
        lines.append(dict(id_cart=i, id_product=7, id_product_attribute=0, id_shop=1,
                          quantity=1, date_add=ts("2024-01-30 10:00:00")))
    lines.append(dict(id_cart=1, id_product=8, id_product_attribute=0, id_shop=1, quantity=2,
                      date_add=ts("2024-01-30 09:00:00")))
    return tables(spark, carts=cart_rows, cart_lines=lines, shop_customers=people,
                  products=[product(7, '<R&D> "été"'), product(8)])


def test_vouchers_fields_and_codes(spark, shop):
    campaign = Campaign(as_of=AS_OF, with_voucher=True)
    sendable = audience.sendable_carts(shop, campaign)
    issued = vouchers.issue_vouchers(sendable, shop.languages, shop.vouchers, campaign).collect()
    assert len(issued) == 4
    for v in issued:
        assert re.fullmatch(r"FLW-1-[0-9A-Z]{10}", v.code)
        assert v.date_from == dt.datetime(2024, 1, 31, 12, 0)
        assert v.date_to == dt.datetime(2024, 2, 10, 0, 0)
        assert v.id_customer == v.id_cart
        assert [n.id_lang for n in v.name] == [1, 2]
        assert (v.quantity, v.quantity_per_user, v.cart_rule_restriction) == (1, 1, True)
    assert len({v.code for v in issued}) == 4
    again = vouchers.issue_vouchers(sendable, shop.languages, shop.vouchers, campaign).collect()
    assert sorted((v.id_cart, v.code) for v in again) == sorted((v.id_cart, v.code) for v in issued)


def test_clashing_codes_take_another_attempt(spark, shop):
    campaign = Campaign(as_of=AS_OF, with_voucher=True)
    sendable = audience.sendable_carts(shop, campaign)
    first = vouchers.issue_vouchers(sendable, shop.languages, shop.vouchers, campaign)
    stored = first.filter("id_cart = 1").select(*vouchers.VOUCHER_COLUMNS)
    second = vouchers.issue_vouchers(sendable, shop.languages, stored, campaign).collect()
    taken = stored.first()
    assert taken.code not in {v.code for v in second}
    assert taken.id_cart_rule not in {v.id_cart_rule for v in second}


def test_escaping_round_trips(spark):
    names = ['<R&D> "été"', "  padded  ", "ß – 東京", "it's"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select("name", escape_attr("name").alias("a"), escape_text("name").alias("t")).collect()
    for r in rows:
        assert html.unescape(r.a) == r.name
        assert html.unescape(r.t) == r.name
    first = rows[0]
    assert first.a == "&lt;R&amp;D&gt; &quot;été&quot;"
    assert first.t == "&lt;R&amp;D&gt; &quot;&eacute;t&eacute;&quot;"
    assert rows[2].t == "&szlig; &ndash; 東京"


def test_single_pass_fill_keeps_css_and_unknown_placeholders(spark):
    df = spark.createDataFrame([("p{margin:0} {a} {b} {", {"a": "{b}"})],
                               "body string, vars map<string,string>")
    out = df.select(fill_tokens(template_tokens("body"), F.col("vars"))).first()[0]
    assert out == "p{margin:0} {b} {b} {"


def test_product_blocks_order_links_and_escape(spark, shop):
    sendable = audience.sendable_carts(shop, Campaign(as_of=AS_OF))
    blocks = {r.id_cart: r for r in contents.product_blocks(
        sendable, shop.cart_lines, shop.products, shop.shops).collect()}
    assert blocks[1].product_ids == [8, 7]
    block = blocks[1].html
    assert "https://one.test/home/7-product-7.html" in block
    assert "https://one.test/107-small_default/product-7.jpg" in block
    assert 'title="&lt;R&amp;D&gt; &quot;été&quot;"' in block
    assert "&lt;R&amp;D&gt; &quot;&eacute;t&eacute;&quot;</a>" in block


def test_render_messages(spark, shop):
    campaign = Campaign(as_of=AS_OF, with_voucher=False)
    sendable = audience.sendable_carts(shop, campaign)
    blocks = contents.product_blocks(sendable, shop.cart_lines, shop.products, shop.shops)
    msgs = {r.id_cart: r for r in messages.render_messages(
        sendable, shop.shops, blocks, None, shop.languages, shop.templates, campaign).collect()}
    assert msgs[1].html.startswith("<style>p{margin:0}</style><p>{voucher_num} Last1")
    assert "{voucher_num}" in msgs[1].text
    assert "&lt;b&gt; O&#039;Neil" in msgs[2].html and "<b> O'Neil" in msgs[2].text
    assert msgs[2].to_name == "<b> O'Neil"
    assert msgs[2].unresolved == ["{amount}"]
    assert "Shop &amp; Co" in msgs[2].html and "Shop & Co" in msgs[2].text
    assert (msgs[3].iso_code, msgs[4].iso_code) == ("fr", "en")
    assert msgs[1].voucher_code is None


def test_render_messages_with_vouchers(spark, shop):
    campaign = Campaign(as_of=AS_OF, with_voucher=True, percent="12.5")
    sendable = audience.sendable_carts(shop, campaign)
    issued = vouchers.issue_vouchers(sendable, shop.languages, shop.vouchers, campaign)
    blocks = contents.product_blocks(sendable, shop.cart_lines, shop.products, shop.shops)
    msgs = messages.render_messages(sendable, shop.shops, blocks, issued, shop.languages,
                                    shop.templates, campaign).collect()
    codes = {r.id_cart: r.code for r in issued.collect()}
    for m in msgs:
        assert m.variant == "voucher" and m.iso_code == "en"
        assert m.voucher_code == codes[m.id_cart]
        assert "12.5% with " + codes[m.id_cart] + " for 10 days" in m.text
        assert m.unresolved == []
    templates = messages.message_templates(sendable, shop.languages, shop.templates, "voucher")
    flags = {r.id_cart: (r.lang_iso, r.iso_code, r.fallback) for r in templates.collect()}
    assert flags[3] == ("fr", "en", True) and flags[1] == ("en", "en", False)
