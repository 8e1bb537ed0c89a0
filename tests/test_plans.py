"""Physical plans: filters reach the scan, no Python in the checks, bounded windows."""

from __future__ import annotations

import os
import re

from forecourt.plans import clients, registrations


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_lookup_is_pushed_into_the_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(clients.lookup_client_by_id(spark, base))
    assert "PushedFilters: [IsNotNull(client_id), EqualTo(client_id,7)]" in plan


def test_typed_view_runs_without_python_and_prunes_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = registrations.registrations_typed_view(spark, base).select("marque")
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<feed_file:string,line_no:bigint,landed_at:timestamp_ntz,line:string>" in plan


def test_header_filter_reaches_the_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(registrations.count_registrations(spark, base))
    assert "GreaterThan(line_no,1)" in plan


def test_dense_numbering_has_no_single_task(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(registrations.number_registrations(spark, base))
    assert "SinglePartition" not in plan
    assert "row_number() windowspecdefinition(_block" in plan


def test_merges_do_not_shuffle_a_bucketed_keyed_table(spark, data_dir):
    from forecourt.operators.loads import ensure_keyed_table
    from forecourt.operators.merge import upsert_by_key
    from forecourt.session import unique_name, work_dir

    name = unique_name("keyed")
    ensure_keyed_table(spark, name, "k", ["v"], work_dir(spark, "keyed-test"), buckets=8)
    changes = spark.createDataFrame([(1, "a")], "k long, v string")
    plan = upsert_by_key(spark.table(name), changes, "k", ["v"])._jdf.queryExecution().executedPlan().toString()
    table_side, changes_side = plan.split("SortMergeJoin")[1].split("+- Sort", 1)
    assert "FileScan parquet" in table_side and "Exchange" not in table_side
    assert "Exchange hashpartitioning(k" in changes_side and ", 8)" in changes_side


def test_filters_on_typed_views_reach_the_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(clients.clients_typed_view(spark, base).where("client_id = 7"))
    assert "EqualTo(client_id,7)" in plan


def test_number_checks_trim_without_regular_expressions(spark):
    from forecourt.functions.numbers import number_check
    from forecourt.operators.validate import coerce_and_check
    from forecourt.spec import ColumnSpec, TableSpec

    texts = ["7", " +007.5 ", "-.5", "-0.4", "+-5", "--1", ".", "5.", "1.2.3", "0", "000", "99999", "99999.5", "1e3", "\t5", "5\n", " "]
    rows = spark.createDataFrame([(t, t) for t in texts], "text string, v string")
    checked = coerce_and_check(rows, TableSpec("t", (ColumnSpec("v", precision=5),)), keep=["text"])
    plan = _plan(checked)
    assert "regexp_replace" not in plan and "regexp_extract" not in plan
    assert {r.text: r.v for r in checked.collect()} == {r.text: r.v for r in rows.select("text", number_check(rows.v, 5).value.alias("v")).collect()}
