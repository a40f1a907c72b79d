"""Which customer accounts belong to the same person, so that one person gets one message.

Accounts are linked by a shared address or a shared cart.  Each address and
each cart links its accounts to the smallest of them, never all pairs, and
chains of links are followed to the end.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.model import GUEST_CUSTOMER
from winback.operators.components import components
from winback.operators.quality import email_is_valid, trimmed_email


def _links(shared: DataFrame, key: str) -> DataFrame:
    """(a, b): every account of a ``key`` with the smallest one of that key."""
    least = (shared.groupBy(key).agg(F.min("id_customer").alias("b"), F.max("id_customer").alias("last"))
             .filter("b < last").select(key, "b"))
    return shared.join(least, key).filter("id_customer > b").select(F.col("id_customer").alias("a"), "b")


def customer_identities(customers: DataFrame, *naming: DataFrame) -> DataFrame:
    """The person behind each account: the smallest linked id_customer, and the person's number of accounts.

    ``naming`` are tables that name a customer with a cart (id_cart,
    id_customer).  Guests and customers without an account link nobody.
    """
    accounts = customers.filter(F.col("id_customer") != GUEST_CUSTOMER)
    addresses = accounts.filter(email_is_valid("email")).select(
        F.lower(trimmed_email("email")).alias("address"), "id_customer")
    pairs = [rows.select("id_cart", "id_customer").filter(F.col("id_customer") != GUEST_CUSTOMER).distinct()
             for rows in naming]
    named = (functools.reduce(DataFrame.union, pairs).distinct()
             .join(accounts.select("id_customer"), "id_customer", "left_semi"))
    persons = components(_links(addresses, "address").union(_links(named, "id_cart")))
    sizes = persons.groupBy("root").agg((F.count("*") + 1).alias("n_accounts"))
    linked = persons.select(F.col("node").alias("id_customer"), F.col("root").alias("id_person"))
    person = F.coalesce("id_person", "id_customer")
    return (accounts.select("id_customer").join(linked, "id_customer", "left")
            .withColumn("id_person", person)
            .join(sizes.withColumnRenamed("root", "id_person"), "id_person", "left")
            .select("id_customer", "id_person", F.coalesce("n_accounts", F.lit(1)).alias("n_accounts")))


CUSTOMER_IDENTITIES_SQL = r"""
WITH RECURSIVE accounts AS (
  SELECT id_customer, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS address
  FROM shop_customers WHERE id_customer <> 0),
shared AS (
  SELECT 'cart ' || id_cart AS k, id_customer
  FROM (SELECT id_cart, id_customer FROM carts UNION SELECT id_cart, id_customer FROM shop_orders
        UNION SELECT id_cart, id_customer FROM cart_events) JOIN accounts USING (id_customer)
  UNION
  SELECT 'address ' || address, id_customer FROM accounts
  WHERE regexp_matches(address, '^[^@\s]+@[^@\s]+\.[^@\s]+$')),
links AS (SELECT DISTINCT x.id_customer AS a, y.id_customer AS b FROM shared x JOIN shared y USING (k)),
reach AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
persons AS (
  SELECT id_customer, coalesce((SELECT min(b) FROM reach WHERE a = id_customer), id_customer) AS id_person
  FROM accounts)
SELECT id_customer, id_person, count(*) OVER (PARTITION BY id_person) AS n_accounts FROM persons
"""
