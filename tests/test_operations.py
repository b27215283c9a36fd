"""Jobs around the scan, over the given tables. Results are compared with those of the plain scans."""

import collections
import datetime as dt
import os

import pytest
from flowmatch.operators.flows import flow_keys
from flowmatch.plans import batch as B
from flowmatch.session import scratch_path


def rows(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_partitioned_tables_are_written_without_a_sort(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with B.open_partitions(spark, B.OPEN_PARTITIONS):
        assert int(spark.conf.get(name)) == B.OPEN_PARTITIONS > 0
    assert spark.conf.get(name) == before
    more = B.OPEN_PARTITIONS + 5  # the rest is sorted
    table = B.write_table(spark.range(0, 400, 1, 1).selectExpr("id", f"id % {more} part"), scratch_path(spark, "parts"), ["part"])
    assert table.filter(f"part = id % {more}").count() == 400
