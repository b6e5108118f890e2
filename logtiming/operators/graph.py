"""Connected components, and those of accounts linked through shared client addresses.

Components are found by alternating large-star and small-star steps (Kiveris et al., 2014).
Each step is a grouped minimum and a join, and the number of steps grows with the square of
the logarithm of the largest component, also on long chains.  Every round is written to the
shared folder, so plans stay short and a lost executor loses no finished round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtiming.session import run_folder

# Node ids: a kind prefix and the value, so account ids sort before addresses and the
# smallest label of a component that has an account is its smallest account.
ACCOUNT_PREFIX = "a:"
ADDRESS_PREFIX = "i:"


def _named_account(col):
    return ~col.isin("", "-")


def connected_components(spark: SparkSession, links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of the undirected ``links``.

    ``component`` is the smallest node that links reach.  Nodes may be of any ordered type;
    repeated links and links of a node with itself are allowed.
    """
    root = run_folder(spark, "components")
    ends = links.select(F.col(left).alias("node"), F.col(right).alias("other"))
    nodes = ends.select("node").unionByName(ends.select(F.col("other").alias("node"))).where("node is not null").distinct()
    edges = (
        ends.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    )
    before, step = None, 0
    while True:
        edges.write.parquet(f"{root}/{step}")
        edges = spark.read.schema(edges.schema).parquet(f"{root}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        edges = _small_star(_large_star(edges))
    return nodes.join(edges, "node", "left").select("node", F.coalesce("other", "node").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    return (
        around.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    neighbours = edges.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return neighbours.unionByName(least.withColumnRenamed("least", "other")).distinct()


def account_ip_components(entries: DataFrame) -> DataFrame:
    """``account_id, component, accounts, ips`` for every named account.

    ``component`` is the smallest account id (code-point order) of the account's component;
    ``accounts`` and ``ips`` count its accounts and addresses.  An account never seen with
    an address is a component of its own with no addresses.
    """
    named = entries.where(_named_account(F.col("account_id")))
    links = (
        named.where(F.col("ip") != "")
        .select(
            F.concat(F.lit(ACCOUNT_PREFIX), "account_id").alias("a"),
            F.concat(F.lit(ADDRESS_PREFIX), "ip").alias("b"),
        )
        .distinct()
    )
    linked = connected_components(entries.sparkSession, links, "a", "b")
    alone = (
        named.select(F.concat(F.lit(ACCOUNT_PREFIX), "account_id").alias("node"))
        .distinct()
        .join(linked.select("node"), "node", "left_anti")
    )
    labels = linked.unionByName(alone.select("node", F.col("node").alias("component"))).withColumnRenamed("component", "label")
    is_account = F.col("node").startswith(ACCOUNT_PREFIX)
    sizes = labels.groupBy("label").agg(
        F.sum(F.when(is_account, 1).otherwise(0)).cast("bigint").alias("accounts"),
        F.sum(F.when(is_account, 0).otherwise(1)).cast("bigint").alias("ips"),
    )
    strip = len(ACCOUNT_PREFIX) + 1
    return (
        labels.where(is_account)
        .join(sizes, "label")
        .select(
            F.substring("node", strip, 1 << 30).alias("account_id"),
            F.substring("label", strip, 1 << 30).alias("component"),
            "accounts",
            "ips",
        )
    )
