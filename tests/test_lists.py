"""Allow/deny list keys, flags, edits and precedence on hand-made rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskweave.operators import lists
from tests.helpers import rows

# Made-up list rows for the test, including deliberately broken payloads.
RAW = [
    ('{"uid":"100"}', "uid", "blacklist", ""),
    ('{"uid": 200}', "uid", "whitelist", None),
    ('{"uid": " 300 "}', "uid", "whitelist", "ios"),
    ('{"uid": "100"}', "uid", "whitelist", ""),
    ('{"uid": ""}', "uid", "blacklist", ""),
    ('{"uid": null}', "uid", "blacklist", ""),
    ("{bad", "uid", "blacklist", ""),
    ('"just text"', "device", "blacklist", ""),
    ("[1, 2]", "ip", "blacklist", ""),
    ("null", "uid", "whitelist", ""),
    (None, "uid", "blacklist", ""),
    ('{"uid": "400"} trailing', "uid", "blacklist", ""),
    ('{"uid": "500"}', "UID", "whitelist", ""),
    ('{"uid": "600"}', "uid", "graylist", ""),
    ('{"email": "a@example.invalid"}', "email", "blacklist", ""),
    ('{"ip": "10.0.0.1"}', "ip", "blacklist", ""),
    ('{"ip": " 10.0.0.2"}', "ip", "whitelist", ""),
    ('{"imei": "\\t861\\t", "oaid": "", "idfv": "", "device_brand": "B", "device_model": "M", "os": "android",'
     ' "system_version": "12", "split_ua": ""}', "device", "blacklist", ""),
    ('{"imei": "", "oaid": "", "idfv": "", "device_brand": "B", "device_model": "M", "os": "android",'
     ' "system_version": "12", "split_ua": "ua"}', "device", "whitelist", ""),
    ('{"imei": "", "device_brand": null}', "device", "whitelist", ""),
    ('{"uid":"100"}', "uid", "blacklist", ""),
]


@pytest.fixture(scope="module")
def table(spark):
    return rows(spark, "blocklist", [dict(value=v, type=t, list_type=lt, platform=p) for v, t, lt, p in RAW])


@pytest.fixture(scope="module")
def keys(table):
    return {(r["type"], r["list_type"], r["key"]) for r in lists.refresh_lists(table).collect()}


def md5(s):
    return hashlib.md5(s.encode()).hexdigest()


def test_refresh_keys(keys):
    assert keys == {
        ("uid", "blacklist", "100"), ("uid", "whitelist", "200"), ("uid", "whitelist", " 300 "),
        ("uid", "whitelist", "100"), ("ip", "blacklist", "10.0.0.1"), ("ip", "whitelist", " 10.0.0.2"),
        ("device", "blacklist", "861"), ("device", "whitelist", md5("BMandroid12ua")),
        ("device", "whitelist", md5("")),
    }


def test_entry_keys_mark_unusable_rows(table):
    got = lists.list_entry_keys(table).collect()
    assert len(got) == len(RAW)
    by_value = {(r["value"], r["type"], r["list_type"]): (r["key"], r["usable"]) for r in got}
    assert by_value[("{bad", "uid", "blacklist")] == (None, False)
    assert by_value[('{"uid": null}', "uid", "blacklist")] == ("", False)
    assert by_value[('{"uid": "600"}', "uid", "graylist")] == ("600", False)
    assert by_value[('{"uid": "500"}', "UID", "whitelist")] == (None, False)
    assert by_value[('{"uid": "400"} trailing', "uid", "blacklist")] == (None, False)


@pytest.mark.parametrize("value", ["{'uid':'1'}", '{"uid":"a"}]', '{"uid":"a"}] junk', '{"uid":"a"}} junk', '{"uid":"a"},"x":"b"', '{"uid":"2"}}', '{"uid":"3"} {"x":1}', '{"uid":"4"},{"uid":"5"}', "", "null", '["a"]'])
def test_invalid_json_is_unusable(spark, value):
    row = spark.createDataFrame([(value, "uid", "blacklist", "")], "value string, type string, list_type string, platform string")
    assert lists.list_entry_keys(row).first()["usable"] is False


def test_deny_wins(spark, table):
    uids = spark.createDataFrame([("100",), ("200",), ("300",), ("999",)], "uid string")
    status = {r["uid"]: r["status"] for r in lists.split_by_lists(uids, lists.refresh_lists(table)).collect()}
    assert status == {"100": "denied", "200": "allowed", "300": "normal", "999": "normal"}


def test_conflicts(table):
    got = [tuple(r) for r in lists.list_conflicts(lists.refresh_lists(table)).collect()]
    assert got == [("uid", "100", "deny")]


def test_sorted_positions(table):
    got = lists.sorted_list_keys(lists.refresh_lists(table)).where(
        (F.col("type") == "uid") & (F.col("list_type") == "whitelist")).orderBy("position").collect()
    assert [(r["position"], r["key"]) for r in got] == [(1, " 300 "), (2, "100"), (3, "200")]


def test_add_twice_adds_nothing(spark, table):
    batch = lists.new_entries("uid", "blacklist", spark.createDataFrame([(" 700 ",), ("100",), ("",)], "key string"))
    once = lists.add_list_entries(table, batch)
    assert once.count() == len(RAW) + 1
    assert once.where(F.col("value") == '{"uid":"700"}').count() == 1
    twice = lists.add_list_entries(once, batch)
    assert twice.count() == once.count()


def test_remove_all_matches_and_report_misses(spark, table):
    kept, misses = lists.remove_list_entries(table, "uid", "whitelist", ["100", "200", "000"])
    left = lists.refresh_lists(kept)
    assert not left.where((F.col("list_type") == "whitelist") & F.col("key").isin("100", "200")).count()
    assert left.where((F.col("list_type") == "blacklist") & (F.col("key") == "100")).count() == 1
    assert [r["key"] for r in misses.collect()] == ["000"]
    assert kept.count() == len(RAW) - 2


def test_entries_payload_and_total(table):
    got = lists.blocklist_entries(table, entry_type="uid").collect()
    assert {r["total"] for r in got} == {len(got)}
    one = [r for r in got if r["key"] == "200"][0]
    assert one["payload"] == {"uid": "200"} and one["platform"] == ""
