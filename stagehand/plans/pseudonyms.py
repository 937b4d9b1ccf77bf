"""A copy of the core in which no customer can be recognised by name, e-mail or phone.

Pseudonyms come from HMAC-SHA-256 under a secret, so they are the same in every run and
cannot be checked against a guess without it. Phones keep the prefix that names their
carrier; the digits after it are exchanged by a keyed Feistel network, a permutation, so
that different phones stay different and keep their format.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TABLES
from ..sources.publish import Publication
from .core_load import write_all
from .load import OrderLoad

CARRIER_PREFIX = 6
#: The digits after the prefix are two numbers below these, changed in turn.
FRONT, BACK = 1_000, 10_000
ROUNDS = 10


def keyed_hash(secret: str, purpose: str, text: Column) -> Column:
    """HMAC-SHA-256 of ``text`` in hexadecimal; each purpose has a key of its own."""
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def phone_pseudonym(secret: str, phone: Column) -> Column:
    """Another phone of the same carrier; no two phones get the same."""
    prefix = F.substring(phone, 1, CARRIER_PREFIX)

    def mixed(i: Column, half: Column) -> Column:
        digest = keyed_hash(secret, "phone", F.concat_ws(":", prefix, i, half))
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def step(halves: Column, i: Column) -> Column:
        front = (halves["front"] + mixed(i, halves["back"])) % FRONT
        back = (halves["back"] + mixed(i, halves["front"])) % BACK
        return F.struct(F.when(i % 2 == 0, front).otherwise(halves["front"]).alias("front"),
                        F.when(i % 2 == 1, back).otherwise(halves["back"]).alias("back"))

    start = F.struct(F.substring(phone, CARRIER_PREFIX + 1, 3).cast("bigint").alias("front"),
                     F.substring(phone, CARRIER_PREFIX + 4, 4).cast("bigint").alias("back"))
    digits = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda h: h["front"] * BACK + h["back"])
    return F.concat(prefix, F.lpad(digits.cast("string"), 7, "0"))


def pseudonymous_customers(customers: DataFrame, secret: str) -> DataFrame:
    """``customers`` with name, e-mail and phone replaced; every rule of the load still holds."""
    code = lambda c: F.substring(keyed_hash(secret, c, F.col(c)), 1, 32)
    return customers.withColumns({
        "full_name": F.concat(F.lit("Customer "), code("full_name")),
        "email": F.concat(code("email"), F.lit("@pseudonym.invalid")),
        "phone": phone_pseudonym(secret, F.col("phone"))})


def core_analyst_copy(spark: SparkSession, ld: OrderLoad, root: str, secret: str | None = None) -> DataFrame:
    """Publish all seven core tables under ``root`` with pseudonymous customers; returns those.

    Without a ``secret`` a random one is drawn and forgotten, so a later copy has other pseudonyms.
    """
    pub = Publication(spark, root)
    run = pub.new_run_id()
    tables = {spec.name: ld.loaded(spec.name) for spec in TABLES}
    tables["customers"] = pseudonymous_customers(tables["customers"], secret or secrets.token_hex(32))
    write_all(tables, lambda name: pub.table_path(run, name))
    pub.publish(run, list(tables))
    return pub.read("customers", run)
