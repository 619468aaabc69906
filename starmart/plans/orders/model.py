"""Orders star: customer and nation dimensions and an order fact.

Built with the same :mod:`starmart.plans.star` builder as the cash-machine
model; only the specification differs.  The fact keeps one row per order
(no de-duplication) and its own order key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star import Dimension, Fact, Lookup, StarModel, build_dimension, build_dimensions, build_fact
from starmart.sources.tables import read_table

NATION = Dimension(
    name="nation",
    key="nation_key",
    members={"n_nationkey": "n_nationkey", "n_name": "n_name"},
    columns=("nation_key", "n_nationkey", "n_name"),
)

CUSTOMER = Dimension(
    name="customer",
    key="customer_key",
    members={
        "c_custkey": "c_custkey",
        "c_name": "c_name",
        "c_mktsegment": "c_mktsegment",
        "c_nationkey": "c_nationkey",
    },
    parents=(Lookup("nation", {"c_nationkey": "n_nationkey"}, key_as="nation_key", null_safe=False),),
    columns=("customer_key", "c_custkey", "c_name", "c_mktsegment", "c_nationkey", "nation_key"),
)

ORDER_FACT = Fact(
    name="orders",
    key=None,
    source_columns=("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "o_orderstatus"),
    lookups=(
        Lookup(
            "customer",
            {"o_custkey": "c_custkey"},
            key_as="customer_key",
            null_safe=False,
            carry={"nation_key": "nation_key", "c_custkey": "c_custkey"},
        ),
    ),
    columns=("o_orderkey", "o_orderdate", "o_totalprice", "o_orderstatus", "customer_key", "nation_key", "c_custkey"),
    dedupe=False,
)

ORDERS_MODEL = StarModel(dimensions=(NATION, CUSTOMER), fact=ORDER_FACT)


def orders_star(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> dict[str, DataFrame]:
    """Nation and customer dimensions and the order fact."""
    nation_dim = build_dimensions(nation, StarModel((NATION,), ORDER_FACT), ["nation"])["nation"]
    customer_dim = build_dimension(customer, CUSTOMER, {"nation": nation_dim}).cache()
    fact = build_fact(
        orders.withColumn("o_orderdate", F.col("o_orderdate").cast("timestamp_ntz")),
        ORDER_FACT,
        {"customer": customer_dim},
    )
    return {"nation": nation_dim, "customer": customer_dim, "orders": fact}


def run_orders_star_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = orders_star(
        read_table(spark, tables_dir, "orders"),
        read_table(spark, tables_dir, "customer"),
        read_table(spark, tables_dir, "nation"),
    )
    return star["orders"]
