"""Products to suggest in a follow-up: what other shoppers ordered together with the cart's contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.operators.audience import AUDIENCE_CTES_SQL
from winback.operators.contents import usable_lines
from winback.operators.report import valid_orders
from winback.sources.sinks import materialize

#: More than rounding can add to a score.
ROUNDING = 2e-6


def level(weight: Column) -> Column:
    """The power of two at or below ``weight``, from 0 for a weight of 1 down to -40."""
    return F.floor(F.log2(F.greatest(weight, F.lit(2.0 ** -40)))).cast("int")


def promising(held: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Each cart of ``held`` with all products that can be among its ``k`` best, and few others.

    Of the products that go with one of the cart's ``n`` own, ``k`` that it does
    not hold weigh at least as much as the one at place ``k + n - 1``.  A product
    that scores as much has at least an ``n``-th of it from one of the cart's own.
    Weights are found by level, so that lighter ones are never joined.
    """
    mine = held.select("id_cart", F.col("id_product").alias("own"),
                       F.count(F.lit(1)).over(Window.partitionBy("id_cart")).alias("n_held"))
    reached = (mine.withColumn("place", F.col("n_held") + (k - 1))
               .join(weights.select("own", "place", "weight"), ["own", "place"])
               .groupBy("id_cart").agg(F.max("weight").alias("reached")))
    sought = (mine.join(reached, "id_cart", "left")
              .withColumn("least", (F.coalesce("reached", F.lit(0.0)) - ROUNDING) / F.col("n_held"))
              .select("id_cart", "own", "least", F.explode(F.sequence(level(F.col("least")), F.lit(0))).alias("level")))
    return (sought.join(weights, ["own", "level"]).filter("weight >= least")
            .select("id_cart", "id_product").distinct()
            .join(held, ["id_cart", "id_product"], "left_anti"))


def cart_suggestions(audience: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                     k: int = 3) -> DataFrame:
    """The ``k`` best products for each cart of ``audience``, or fewer if fewer were ordered with its own.

    A product scores, for each product of the cart, the number of ordered carts
    that hold both, over the root of the product of how many hold each.  Only
    pairs with a product that some cart of the audience holds are counted, and
    only products that can be among the best of a cart are scored for it.
    """
    sets = usable_lines(lines, products).select("id_cart", "id_product").distinct()
    ordered = sets.join(valid_orders(orders).select("id_cart"), "id_cart", "left_semi")
    held = materialize(sets.join(audience.select("id_cart"), "id_cart", "left_semi"))
    n_carts = ordered.groupBy("id_product").agg(F.count(F.lit(1)).alias("n"))
    active = products.filter("active").select("id_product", "name")
    own = (ordered.join(held.select("id_product"), "id_product", "left_semi")
           .withColumnRenamed("id_product", "own"))
    other = ordered.join(active, "id_product", "left_semi")
    together = (own.join(other, "id_cart").filter("own != id_product")
                .groupBy("own", "id_product").agg(F.count(F.lit(1)).alias("n_both")))
    heaviest = Window.partitionBy("own").orderBy(F.desc("weight"))
    weights = materialize(
        together.join(n_carts, "id_product")
        .join(n_carts.select(F.col("id_product").alias("own"), F.col("n").alias("n_own")), "own")
        .select("own", "id_product", (F.col("n_both") / F.sqrt(F.col("n") * F.col("n_own"))).alias("weight"))
        .select("*", level(F.col("weight")).alias("level"), F.row_number().over(heaviest).alias("place")))
    scores = (promising(held, weights, k)
              .join(held.withColumnRenamed("id_product", "own"), "id_cart")
              .join(weights.select("own", "id_product", "weight"), ["own", "id_product"])
              .groupBy("id_cart", "id_product").agg(F.round(F.sum("weight"), 6).alias("score"))
              .filter("score > 0"))
    best = Window.partitionBy("id_cart").orderBy(F.desc("score"), "id_product")
    return (scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .join(active, "id_product")
            .select("id_cart", "rank", "id_product", "name", "score"))


CART_SUGGESTIONS_SQL = "WITH " + AUDIENCE_CTES_SQL + """,
picked AS (
  SELECT * FROM elig
  QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY date_upd DESC, id_cart DESC) = 1),
sets AS (
  SELECT DISTINCT id_cart, id_product FROM cart_lines
  WHERE quantity > 0 AND id_product IN (SELECT id_product FROM products)),
held AS (
  SELECT * FROM sets WHERE id_cart IN (
    SELECT id_cart FROM picked WHERE id_customer IN (SELECT id_customer FROM shop_customers))),
ordered AS (SELECT * FROM sets WHERE id_cart IN (SELECT id_cart FROM shop_orders WHERE valid)),
n AS (SELECT id_product, count(*) AS n FROM ordered GROUP BY id_product),
both_held AS (
  SELECT a.id_product AS q, b.id_product AS p, count(*) AS n
  FROM ordered a JOIN ordered b ON a.id_cart = b.id_cart AND a.id_product <> b.id_product
  GROUP BY a.id_product, b.id_product),
scored AS (
  SELECT h.id_cart, t.p AS id_product, round(sum(t.n / sqrt(np.n * nq.n)), 6) AS score
  FROM held h JOIN both_held t ON t.q = h.id_product
  JOIN n np ON np.id_product = t.p JOIN n nq ON nq.id_product = t.q
  GROUP BY h.id_cart, t.p)
SELECT s.id_cart, row_number() OVER (PARTITION BY s.id_cart ORDER BY s.score DESC, s.id_product) AS rank,
       s.id_product, p.name, s.score
FROM scored s JOIN products p ON p.id_product = s.id_product AND p.active
WHERE s.score > 0 AND NOT EXISTS (
  SELECT 1 FROM held h WHERE h.id_cart = s.id_cart AND h.id_product = s.id_product)
QUALIFY rank <= 3
"""
