"""Networks of logged clients against a plain search of the register."""

from __future__ import annotations

import ipaddress
import random
from collections import defaultdict

from stagehand.plans.networks import log_client_networks

REGISTER = ["10.0.0.0/8", "10.1.0.0/16", "10.1.2.0/23", "10.1.2.7/32", "2001:db8::/32", "2001:DB8:0:1::/64", "0.0.0.0/1"]
CLIENTS = ["10.1.2.7", "10.1.3.9", "10.1.9.9", "10.200.0.1", "127.0.0.1", "192.168.1.1", "2001:db8::1", "2001:0db8:0:0::1",
           "2001:db8:0:1::5", "::1", "::ffff:10.1.2.7", "no address", "10.1.2.300", "", None]


def smallest(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return text, "none"
    held = [n for n in map(ipaddress.ip_network, map(str.lower, REGISTER)) if address.version == n.version and address in n]
    best = max(held, key=lambda n: n.prefixlen, default=None)
    return address, next((r for r in REGISTER if best and ipaddress.ip_network(r.lower()) == best), "none")


def test_smallest_network_of_each_client(spark):
    draw = random.Random(3)
    log = [(i, draw.choice(["ana", "bo", None]), draw.choice(CLIENTS), draw.choice(["connection_authorized", "statement", "error"]),
            draw.choice([None, 0, 5, 70])) for i in range(400)]
    want = defaultdict(lambda: [set(), 0, 0, 0])
    for _, user, client, event, rows in log:
        if client is not None:
            address, network = smallest(client)
            cell = want[user, network]
            cell[0].add(address)
            cell[1] += event == "connection_authorized"
            cell[2] += event == "statement"
            cell[3] += (rows or 0) * (event == "statement")
    lines = spark.createDataFrame(log + log[:50], "log_id long, user_name string, client_addr string, event string, rows_returned long")
    networks = spark.createDataFrame([(n,) for n in REGISTER], "network string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in log_client_networks(lines, networks).collect()}
    assert got == {key: (len(c[0]), *c[1:]) for key, c in want.items()}
    alone = log_client_networks(lines, networks.limit(0)).collect()
    assert {r.network for r in alone} == {"none"} and len(alone) == 3
