"""Publishing list edits: simultaneous ones survive, earlier versions stay, readers see the current one."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from riskweave.operators import lists
from riskweave.sources.list_versions import SETTING, PublishedLists
from riskweave.sources.tables import LogTables
from tests.helpers import rows


def entry(uid):
    return dict(value=f'{{"uid":"{uid}"}}', type="uid", list_type="blacklist", platform="")


def uids(df):
    return sorted(r["key"] for r in lists.refresh_lists(df).collect())


def test_simultaneous_edits_survive(spark, scratch):
    first, published, start = rows(spark, "blocklist", [entry("1")]), PublishedLists(spark, scratch), Barrier(3)

    def add(uid):
        waited = []

        def edit(now):
            if not waited:  # all edits start from the same version
                waited.append(start.wait(60))
            return now.unionByName(rows(spark, "blocklist", [entry(uid)]))

        return published.publish(edit, first)

    with ThreadPoolExecutor(3) as pool:
        numbers = list(pool.map(add, ["2", "3", "4"]))
    assert sorted(numbers) == [1, 2, 3]
    assert uids(published.read()) == ["1", "2", "3", "4"]
    assert [len(uids(published.read(n))) for n in (1, 2, 3)] == [2, 3, 4]


def test_readers_take_the_current_version(spark, scratch, data_dir):
    root, published = f"{data_dir}/sf0.001", PublishedLists(spark, scratch)
    given = uids(LogTables.from_dir(spark, root).blocklist)
    spark.conf.set(SETTING, scratch)
    try:
        assert uids(LogTables.from_dir(spark, root).blocklist) == given
        published.publish(lambda now: rows(spark, "blocklist", [entry("new")]), LogTables.from_dir(spark, root).blocklist)
        assert uids(LogTables.from_dir(spark, root).blocklist) == ["new"]
    finally:
        spark.conf.unset(SETTING)
    with pytest.raises(LookupError):
        PublishedLists(spark, f"{scratch}/other").read()
