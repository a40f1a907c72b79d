"""Cart contents, product links and the HTML product block of a message.

Product names are escaped once per catalogue row and links built once per
(shop, product), never per cart line; the per-cart work is one grouping of the
cart's own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.text import escape_attr, escape_text


def usable_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with a positive quantity and a known product."""
    return (lines.filter(F.col("quantity") > 0)
            .join(products.select("id_product"), "id_product", "left_semi"))


def cart_entries(lines: DataFrame) -> DataFrame:
    """One entry per (cart, product, attribute): largest quantity, earliest date.

    The lines are dealt by cart, so that a later grouping by cart needs no
    further shuffle.
    """
    return (lines.filter(F.col("quantity") > 0)
            .select("id_cart", "id_product", "id_product_attribute", "quantity", "date_add")
            .repartition("id_cart")
            .groupBy("id_cart", "id_product", "id_product_attribute")
            .agg(F.max("quantity").alias("quantity"), F.min("date_add").alias("first_added")))


def cart_contents(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each cart's usable products as an ordered list, with units and value."""
    catalogue = products.select("id_product", "name", "price")
    entries = cart_entries(lines).join(catalogue, "id_product")
    return (entries.groupBy("id_cart").agg(
        F.array_sort(F.collect_list(F.struct(
            "first_added", "id_product", "id_product_attribute", "name", "quantity"))).alias("_e"),
        F.count(F.lit(1)).cast("long").alias("n_products"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(38,6)")
        .alias("value"))
        .select(
            "id_cart",
            F.transform("_e", lambda e: F.struct(
                e["id_product"].alias("id_product"),
                e["id_product_attribute"].alias("id_product_attribute"),
                e["name"].alias("name"), e["quantity"].alias("quantity"))).alias("products"),
            "n_products", "units", "value"))


def escape_product_names(products: DataFrame) -> DataFrame:
    """Names escaped for HTML attributes and for HTML text."""
    return products.select("id_product", escape_attr("name").alias("name_attr"),
                           escape_text("name").alias("name_text"))


def product_url(shop_url, category, id_product, link_rewrite):
    return F.concat(shop_url, F.lit("/"), category, F.lit("/"), id_product.cast("string"),
                    F.lit("-"), link_rewrite, F.lit(".html"))


def image_url(shop_url, id_image, link_rewrite):
    """Thumbnail URL, null without an image."""
    return F.when(id_image.isNotNull(), F.concat(
        shop_url, F.lit("/"), id_image.cast("string"), F.lit("-small_default/"), link_rewrite,
        F.lit(".jpg")))


def active_shop_ids(shops: DataFrame):
    """The active shops as one array column (a bounded dimension, evaluated once)."""
    return shops.filter("active").agg(
        F.array_sort(F.collect_list(F.struct("id_shop", "shop_url")))).scalar()


def product_links(products: DataFrame, shops: DataFrame) -> DataFrame:
    """Product page and thumbnail URLs for every product in every active shop."""
    per_shop = products.select(
        "id_product", "category", "link_rewrite", "id_image",
        F.explode(active_shop_ids(shops)).alias("shop"))
    return per_shop.select(
        F.col("shop.id_shop").alias("id_shop"), "id_product",
        product_url(F.col("shop.shop_url"), F.col("category"), F.col("id_product"),
                    F.col("link_rewrite")).alias("product_url"),
        image_url(F.col("shop.shop_url"), F.col("id_image"), F.col("link_rewrite"))
        .alias("image_url"))


def _row_html(url, img, name_attr, name_text):
    link_open = F.concat(F.lit('<a href="'), escape_attr(url), F.lit('" title="'), name_attr,
                         F.lit('">'))
    image = F.when(img.isNotNull(), F.concat(
        link_open, F.lit('<img src="'), escape_attr(img), F.lit('" alt="'), name_attr,
        F.lit('"/></a>'))).otherwise(F.lit(""))
    return F.concat(F.lit("<tr><td>"), image, F.lit("</td><td>"), link_open, name_text,
                    F.lit("</a></td></tr>"))


def product_blocks(carts: DataFrame, lines: DataFrame, products: DataFrame,
                   shops: DataFrame) -> DataFrame:
    """The HTML product table of each cart in ``carts`` (``id_cart``, ``id_shop``).

    One row per usable line, ordered by the earliest time it was added, with a
    thumbnail and the escaped name linked to the product page of the cart's
    shop (a relative link where the shop is unknown).  No price or quantity is shown.  The carts are joined to their lines
    once (a small audience is broadcast against the lines), and each product that
    they hold is escaped once.
    """
    filled = (lines.filter(F.col("quantity") > 0)
              .select("id_cart", "id_product", "id_product_attribute", "date_add"))
    entries = (carts.select("id_cart", "id_shop").join(filled, "id_cart")
               .groupBy("id_cart", "id_shop", "id_product", "id_product_attribute")
               .agg(F.min("date_add").alias("first_added")))
    held = products.join(entries.select("id_product").distinct(), "id_product", "left_semi")
    names = held.select(
        "id_product", "category", "link_rewrite", "id_image",
        escape_attr("name").alias("name_attr"), escape_text("name").alias("name_text"))
    rows = (entries.join(names, "id_product")
            .join(shops.select("id_shop", "shop_url"), "id_shop", "left")
            .withColumn("shop_url", F.coalesce("shop_url", F.lit(""))))
    rows = rows.select(
        "id_cart", "first_added", "id_product", "id_product_attribute",
        _row_html(product_url(F.col("shop_url"), F.col("category"), F.col("id_product"),
                              F.col("link_rewrite")),
                  image_url(F.col("shop_url"), F.col("id_image"), F.col("link_rewrite")),
                  F.col("name_attr"), F.col("name_text")).alias("row_html"))
    return (rows.groupBy("id_cart").agg(F.array_sort(F.collect_list(F.struct(
        "first_added", "id_product", "id_product_attribute", "row_html"))).alias("_e"))
        .select(
            "id_cart",
            F.transform("_e", lambda e: e["id_product"]).alias("product_ids"),
            F.concat(F.lit('<table class="products">'),
                     F.array_join(F.transform("_e", lambda e: e["row_html"]), ""),
                     F.lit("</table>")).alias("html")))


CART_CONTENTS_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM cart_lines
  WHERE quantity > 0 AND id_product IN (SELECT id_product FROM products)),
e AS (
  SELECT id_cart, id_product, id_product_attribute, max(quantity) AS quantity,
         min(date_add) AS first_added
  FROM u GROUP BY id_cart, id_product, id_product_attribute)
SELECT e.id_cart,
       list({'id_product': e.id_product, 'id_product_attribute': e.id_product_attribute,
             'name': p.name, 'quantity': e.quantity}
            ORDER BY e.first_added, e.id_product, e.id_product_attribute) AS products,
       CAST(count(*) AS BIGINT) AS n_products,
       CAST(sum(e.quantity) AS BIGINT) AS units,
       CAST(sum(e.quantity * p.price) AS DECIMAL(38,6)) AS value
FROM e JOIN products p ON p.id_product = e.id_product
GROUP BY e.id_cart
"""

PRODUCT_LINKS_SQL = """
SELECT s.id_shop, p.id_product,
       s.shop_url || '/' || p.category || '/' || CAST(p.id_product AS VARCHAR) || '-'
         || p.link_rewrite || '.html' AS product_url,
       CASE WHEN p.id_image IS NULL THEN NULL
            ELSE s.shop_url || '/' || CAST(p.id_image AS VARCHAR) || '-small_default/'
                 || p.link_rewrite || '.jpg' END AS image_url
FROM shops s, products p
WHERE s.active
"""
