"""Property checks against plain-Python statements of the same rules."""

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.functions.columns import ipv4_of, ipv6_of, lookup_fingerprint
from riskweave.operators.lists import list_entry_keys
from tests.helpers import rows

IDS = ("imei", "oaid", "idfv")
REST = ("device_brand", "device_model", "os", "system_version", "split_ua")

ip_text = st.text(alphabet="0123456789.:-abf ", max_size=20)
field = st.one_of(st.just(""), st.just("\t"), st.just(" x "), st.text(alphabet="abc123 \t", max_size=6))


def python_split(ip):
    return ip.split("-")[0], ip.split("-")[-1]


def python_fingerprint(d):
    for f in IDS:
        v = d[f].strip()
        if v:
            return v
    return hashlib.md5("".join(d[f] for f in REST).encode()).hexdigest()


@settings(max_examples=40, deadline=None)
@given(st.lists(ip_text, min_size=1, max_size=30))
def test_ip_split_matches_python(spark, ips):
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = [(r[0], r[1]) for r in df.select(ipv4_of("ip"), ipv6_of("ip")).collect()]
    assert got == [python_split(i) for i in ips]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.fixed_dictionaries({f: field for f in IDS + REST}), min_size=1, max_size=20))
def test_lookup_fingerprint_matches_python(spark, devices):
    cols = IDS + REST
    df = spark.createDataFrame([tuple(d[c] for c in cols) for d in devices], ", ".join(f"{c} string" for c in cols))
    got = [r[0] for r in df.select(lookup_fingerprint()).collect()]
    assert got == [python_fingerprint(d) for d in devices]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.fixed_dictionaries({f: field for f in IDS + REST}), min_size=1, max_size=10))
def test_device_list_keys_match_python(spark, devices):
    table = rows(spark, "blocklist", [dict(value=json.dumps(d), type="device", list_type="blacklist", platform="")
                                      for d in devices])
    got = [r["key"] for r in list_entry_keys(table).collect()]
    assert got == [python_fingerprint(d) for d in devices]
