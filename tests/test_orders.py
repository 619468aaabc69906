"""The second model: the same builder over orders, customers and nations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.plans.orders.model import orders_star


def test_orders_star(spark, sf_small):
    def read(name):
        return spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))

    orders, customer, nation = read("orders"), read("customer"), read("nation")
    star = orders_star(orders, customer, nation)
    fact = star["orders"]
    assert fact.count() == orders.count()
    assert fact.select("o_orderkey").distinct().count() == fact.count()
    # The matched member is the order's own customer, or none.
    j = fact.join(orders.select("o_orderkey", "o_custkey"), "o_orderkey")
    assert j.where(F.col("c_custkey").isNotNull() & (F.col("c_custkey") != F.col("o_custkey"))).count() == 0
    known = orders.join(customer, orders.o_custkey == customer.c_custkey, "left_semi").count()
    assert fact.where(F.col("customer_key").isNotNull()).count() == known
    # The nation key names the customer's nation.
    chk = (
        fact.where(F.col("nation_key").isNotNull())
        .join(star["nation"], "nation_key")
        .join(customer.select("c_custkey", "c_nationkey"), "c_custkey")
        .where(F.col("n_nationkey") != F.col("c_nationkey"))
    )
    assert chk.count() == 0
    for name, key in (("nation", "nation_key"), ("customer", "customer_key")):
        dim = star[name]
        assert dim.select(key).distinct().count() == dim.count()
