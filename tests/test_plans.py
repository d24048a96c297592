"""Plan shapes: one scan per report, no shuffle after the page parse, Python only where needed."""

from __future__ import annotations

from table_helpers import rows_of, tables

from admitlake.operators import analytics, extract
from admitlake.session import lookup_join, table_bytes
from admitlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_is_one_scan_and_one_final_merge(spark):
    plan = _plan(analytics.analysis_report(read_table(spark, tables("sf0.01"), "applicants")))
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_extraction_parses_once_and_does_not_shuffle_after_the_parse(spark):
    pages = read_table(spark, tables("sf0.01"), "listing_pages")
    plan = _plan(extract.conform_records(extract.with_entries(extract.parse_pages(pages))))
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan
    after_parse = plan.split("BatchEvalPython")[0]
    assert "Exchange" not in after_parse


def test_shuffled_lookup_join_equals_broadcast_join(spark):
    # A hot key holding most rows.
    big = spark.createDataFrame([(i, "hot" if i % 10 else f"k{i}") for i in range(2000)], "id long, k string")
    lookup = spark.createDataFrame([("hot", 1), ("k10", 2), ("k20", 3)], "k string, v int")
    shuffled = lookup_join(big, lookup, ["k"], byte_limit=0)
    assert rows_of(shuffled) == rows_of(lookup_join(big, lookup, ["k"]))
    assert table_bytes(lookup) == 3 * 32 + 9 and table_bytes(lookup.limit(0)) == 0
