"""Working tables last as long as they are read, and no longer."""

import os

import pytest

from trafficlens.llm.near_duplicates import near_duplicates
from trafficlens.llm.tables import passing_tables, store
from trafficlens.session import shared_dir


def stored(spark, job):
    folder = f"{shared_dir(spark).removeprefix('file:')}/trafficlens/{job}"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_kept_tables_last_as_long_as_the_block_around(spark):
    with passing_tables(spark):
        with passing_tables(spark):
            store(spark.range(3), "passing")
            kept = store(spark.range(4), "passing", keep=True)
        assert kept.count() == 4 and len(stored(spark, "passing")) == 1
        last = store(kept, "passing", keep=True)
    assert last.count() == 4 and len(stored(spark, "passing")) == 1


def test_a_failed_block_leaves_nothing(spark):
    before = stored(spark, "failing")
    with pytest.raises(ZeroDivisionError), passing_tables(spark):
        store(spark.range(3), "failing")
        raise ZeroDivisionError
    assert stored(spark, "failing") == before


def test_near_duplicates_leave_no_texts_behind(spark):
    jobs = ("near_duplicate_texts", "near_duplicate_bands", "near_duplicate_links", "component_links")
    before = [stored(spark, job) for job in jobs]
    docs = spark.createDataFrame([(i, f"one two three four five six seven {i // 2}") for i in range(6)], "doc_id long, text string")
    found = near_duplicates(docs)
    assert [stored(spark, job) for job in jobs] == before
    assert sorted(r.component_id for r in found.collect()) == [0, 0, 2, 2, 4, 4]
