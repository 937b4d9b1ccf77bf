"""Find the network of every logged client in a long register of IPv4 and IPv6 networks."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .logs import CONNECT, STATEMENT, distinct_log_lines


def leading_bits(address, length: int) -> str:
    """The first bits of an address as text, after the digit of its IP version."""
    return f"{address.version}{int(address):0{address.max_prefixlen}b}"[:length + 1]


def _address(text: str | None) -> str | None:
    try:
        address = ipaddress.ip_address((text or "").strip())
    except ValueError:
        return None
    return leading_bits(address, address.max_prefixlen)


def _network(text: str) -> str:
    network = ipaddress.ip_network(text.strip(), strict=False)
    return leading_bits(network.network_address, network.prefixlen)


@F.pandas_udf(StringType())
def address_bits(texts: pd.Series) -> pd.Series:
    """All bits of each address, NULL for text that is none."""
    return texts.map(_address)


@F.pandas_udf(StringType())
def network_bits(texts: pd.Series) -> pd.Series:
    """The bits that the addresses of each network share; fails on text that is no network."""
    return texts.map(_network)


def log_client_networks(log: DataFrame, networks: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per database user and network: distinct clients, connections, statements and rows returned.

    ``networks`` has one column ``network`` with ranges such as ``10.0.0.0/8``, of any number
    and both IP versions. A client belongs to the smallest range that holds it, or to
    ``none``, like text that is no address; local sockets (NULL) are left out. The log is
    added up per user and address first. Each different address is then looked up by its
    leading bits, once for each length that the register uses, so the work does not grow
    with the register times the log.
    """
    event = lambda name: F.col("event") == name
    used = (distinct_log_lines(log, deduplicated).where(F.col("client_addr").isNotNull()).groupBy("user_name", "client_addr")
            .agg(F.count_if(event(CONNECT)).alias("connections"), F.count_if(event(STATEMENT)).alias("statements"),
                 F.sum(F.when(event(STATEMENT), F.col("rows_returned"))).alias("rows_returned")))
    register = networks.select(network_bits("network").alias("bits"), "network").groupBy("bits").agg(F.min("network").alias("network"))
    # At most 33 lengths of IPv4 and 129 of IPv6 ranges.
    lengths = [r.n for r in register.select(F.length("bits").alias("n")).distinct().collect()]
    addresses = used.select("client_addr").distinct().withColumn("address", address_bits("client_addr"))
    prefixes = (addresses.where("address is not null").withColumn("n", F.explode(F.lit(lengths).cast("array<int>")))
                .select("client_addr", F.expr("substring(address, 1, n)").alias("bits"), "n"))
    smallest = prefixes.join(register, "bits").groupBy("client_addr").agg(F.max_by("network", "n").alias("network"))
    return (used.join(addresses, "client_addr").join(smallest, "client_addr", "left")
            .groupBy("user_name", F.coalesce("network", F.lit("none")).alias("network"))
            .agg(F.countDistinct(F.coalesce("address", "client_addr")).alias("clients"), F.sum("connections").alias("connections"),
                 F.sum("statements").alias("statements"), F.coalesce(F.sum("rows_returned"), F.lit(0)).alias("rows_returned")))
