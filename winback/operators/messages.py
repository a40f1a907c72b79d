"""Localised follow-up messages.

Templates are resolved and tokenised on the small side: one row per language
and variant, with the English fallback taken from a scalar subquery.  Each
message then joins its template tokens and fills them from a map of its own
values in a single pass, so a value that looks like a placeholder (a customer
named ``{voucher_num}``) is never expanded, and CSS braces stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.text import (
    escape_attr, fill_tokens, plain_number, template_tokens, unresolved_placeholders,
)
from winback.model import Campaign
from winback.operators.audience import AUDIENCE_CTES_SQL

FALLBACK_ISO = "en"


def variant_of(with_voucher: bool) -> str:
    return "voucher" if with_voucher else "plain"


def _template_struct(tpl: DataFrame):
    return F.struct(
        F.col("iso_code").alias("iso_code"), F.col("subject").alias("subject"),
        template_tokens("html").alias("html_tokens"), template_tokens("text").alias("text_tokens"))


def templates_by_language(languages: DataFrame, templates: DataFrame, variant: str):
    """Per ``id_lang``: its ISO code and the resolved template of ``variant``.

    Returns the per-language frame and the fallback template as a scalar
    column.  Languages without their own template get the fallback.
    """
    tpl = (templates.filter(F.col("variant") == F.lit(variant))
           .dropDuplicates(["iso_code", "variant"]))
    own = tpl.select(F.col("iso_code").alias("lang_iso"), _template_struct(tpl).alias("own"))
    fallback = (tpl.filter(F.col("iso_code") == F.lit(FALLBACK_ISO))
                .select(_template_struct(tpl).alias("t")).scalar())
    by_lang = (languages.select("id_lang", F.col("iso_code").alias("lang_iso"))
               .join(own, "lang_iso", "left"))
    return by_lang, fallback


def with_template(carts: DataFrame, languages: DataFrame, templates: DataFrame,
                  variant: str) -> DataFrame:
    """Add ``lang_iso``, ``fallback`` and the chosen template ``tpl`` by the cart's language."""
    by_lang, fallback = templates_by_language(languages, templates, variant)
    return (carts.join(by_lang, "id_lang", "left")
            .withColumn("tpl", F.coalesce(F.col("own"), fallback))
            .withColumn("fallback", F.col("lang_iso").isNull()
                        | (F.col("tpl.iso_code") != F.col("lang_iso")))
            .drop("own"))


def message_templates(carts: DataFrame, languages: DataFrame, templates: DataFrame,
                      variant: str) -> DataFrame:
    """The template chosen for each cart, with its language and the fallback flag."""
    return with_template(carts, languages, templates, variant).select(
        "id_cart", "id_lang", "lang_iso", F.col("tpl.iso_code").alias("iso_code"),
        "fallback", F.col("tpl.subject").alias("subject"))


def message_variables(carts: DataFrame, shops: DataFrame, blocks: DataFrame,
                      vouchers: DataFrame | None, campaign: Campaign) -> DataFrame:
    """Raw placeholder values per cart as a map; nulls become empty strings.

    ``carts`` carries the recipient columns, ``blocks`` the product block
    (``id_cart``, ``html``) and ``vouchers`` the issued codes when the
    campaign sends vouchers.
    """
    df = (carts.join(shops.select("id_shop", "shop_name", "shop_url", "shop_logo"), "id_shop",
                     "left")
          .join(blocks.select("id_cart", F.col("html").alias("_block")), "id_cart", "left"))
    pairs = [
        ("firstname", F.col("firstname")), ("lastname", F.col("lastname")),
        ("email", F.col("email")), ("products_cart", F.col("_block")),
        ("order_url", F.concat(F.col("shop_url"), F.lit("/order"))),
        ("shop_name", F.col("shop_name")), ("shop_url", F.col("shop_url")),
        ("shop_logo", F.col("shop_logo")),
    ]
    if vouchers is not None:
        df = df.join(vouchers.select("id_cart", F.col("code").alias("voucher_code")), "id_cart",
                     "left")
        pairs += [("amount", F.lit(plain_number(campaign.percent))),
                  ("days", F.lit(str(int(campaign.valid_days)))),
                  ("voucher_num", F.col("voucher_code"))]
    else:
        df = df.withColumn("voucher_code", F.lit(None).cast("string"))
    args = []
    for key, value in pairs:
        args += [F.lit(key), F.coalesce(value.cast("string"), F.lit(""))]
    return df.withColumn("vars", F.create_map(*args))


def html_value(name, value):
    """A placeholder's value escaped for HTML; the product block is HTML already."""
    return F.when(name == F.lit("products_cart"), value).otherwise(escape_attr(value))


def render_messages(carts: DataFrame, shops: DataFrame, blocks: DataFrame,
                    vouchers: DataFrame | None, languages: DataFrame, templates: DataFrame,
                    campaign: Campaign) -> DataFrame:
    """Recipient, subject, HTML and text bodies per cart, with unresolved placeholders."""
    variant = variant_of(campaign.with_voucher)
    df = message_variables(carts, shops, blocks, vouchers if campaign.with_voucher else None,
                           campaign)
    df = with_template(df, languages, templates, variant)
    html_tokens = F.col("tpl.html_tokens")
    text_tokens = F.col("tpl.text_tokens")
    return df.select(
        "id_cart", "id_customer", "id_shop", F.col("tpl.iso_code").alias("iso_code"),
        F.lit(variant).alias("variant"),
        F.col("email").alias("to_email"),
        F.concat_ws(" ", F.coalesce("firstname", F.lit("")), F.coalesce("lastname", F.lit("")))
        .alias("to_name"),
        F.col("tpl.subject").alias("subject"),
        fill_tokens(html_tokens, F.col("vars"), html_value).alias("html"),
        fill_tokens(text_tokens, F.col("vars")).alias("text"),
        "voucher_code",
        F.array_sort(F.array_distinct(F.concat(
            unresolved_placeholders(html_tokens, F.col("vars")),
            unresolved_placeholders(text_tokens, F.col("vars"))))).alias("unresolved"))


MESSAGE_TEMPLATES_SQL = "WITH " + AUDIENCE_CTES_SQL + """,
picked AS (
  SELECT * FROM elig
  QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY date_upd DESC, id_cart DESC) = 1),
send AS (
  SELECT p.* FROM picked p
  JOIN shop_customers s ON s.id_customer = p.id_customer
  JOIN usable u ON u.id_cart = p.id_cart),
tpl AS (SELECT DISTINCT iso_code, variant, subject FROM templates WHERE variant = 'plain')
SELECT c.id_cart, c.id_lang, l.iso_code AS lang_iso,
       coalesce(t.iso_code, 'en') AS iso_code,
       (l.iso_code IS NULL OR coalesce(t.iso_code, 'en') <> l.iso_code) AS fallback,
       coalesce(t.subject, e.subject) AS subject
FROM send c
LEFT JOIN languages l ON l.id_lang = c.id_lang
LEFT JOIN tpl t ON t.iso_code = l.iso_code
LEFT JOIN tpl e ON e.iso_code = 'en'
"""
