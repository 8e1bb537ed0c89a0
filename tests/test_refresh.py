"""A refreshed warehouse equals one built at once, wherever the runs are cut."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from forecourt.plans import catalogue, clients, marketing, registrations
from forecourt.plans.refresh import DailyRefresh
from forecourt.session import unique_name, work_dir
from tests.compare import normalise


@pytest.mark.parametrize("scale, cutoffs", [("sf0.001", [datetime(2020, 6, 1)]), ("odd", [datetime(2019, 9, 1), datetime(2021, 3, 1)])])
def test_refreshes_equal_one_build(spark, data_dir, scale, cutoffs):
    base = os.path.join(data_dir, scale)
    refresh = DailyRefresh(spark, work_dir(spark, "refresh-test"))
    feeds = [registrations.registration_lines(spark, base), clients.client_lines(spark, base), marketing.prospect_lines(spark, base)]
    rows = catalogue.catalogue_rows(spark, base)
    first = rows.agg({"src_file": "min"}).first()[0]
    for cutoff in cutoffs:
        refresh.run(*[f.where(f.landed_at < cutoff) for f in feeds], rows.where(rows.src_file == first))
    report = refresh.run(*feeds, rows).collect()
    assert all(r.rows_before + r.added == r.rows_after and r.added + r.rejected == r.new_rows for r in report)
    assert sum(r.added for r in report) > 0
    built = {
        "registrations": registrations.registrations_typed_view(spark, base),
        "clients": clients.clients_end_to_end(spark, base),
        "catalogue": catalogue.catalogue_typed_view(spark, base),
        "prospects": marketing.load_marketing(spark, base),
    }
    namespace = unique_name("refreshed")
    refresh.declare(namespace)
    for name, expected in built.items():
        found = spark.table(f"{namespace}.{name}").select(*expected.columns)
        assert normalise(found.collect()) == normalise(expected.collect()), name
    # nothing is new the second time
    assert [(r.new_rows, r.added) for r in refresh.run(*feeds, rows).collect()] == [(0, 0)] * 4
