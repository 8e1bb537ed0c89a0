"""The built warehouse: one session queries all datasets, and a second build changes nothing."""

from __future__ import annotations

import os

from forecourt.plans import warehouse
from forecourt.session import unique_name, work_dir
from tests.compare import normalise


def test_second_build_leaves_the_same_tables(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    ns, root = unique_name("dealer"), work_dir(spark, "dealer")
    first = normalise(warehouse.build_dealership_warehouse(spark, base, ns, root).collect())
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {ns}").where("NOT isTemporary").collect()]
    before = {name: normalise(spark.table(f"{ns}.{name}").collect()) for name in names}
    assert {*warehouse.DATASETS, *warehouse.RAW_TABLES.values(), "landed_files", "registrations_rejects"} <= set(names)
    assert normalise(warehouse.build_dealership_warehouse(spark, base, ns, root).collect()) == first
    assert {name: normalise(spark.table(f"{ns}.{name}").collect()) for name in names} == before

    # the four datasets answer one query, by name
    sold = spark.sql(f"""SELECT count(*) AS n FROM {ns}.clients c JOIN {ns}.registrations r USING (immatriculation)
        JOIN {ns}.catalogue k ON k.marque = r.marque AND k.nom = r.nom JOIN {ns}.prospects p ON p.age = c.age""")
    assert sold.first()["n"] > 0
    files = spark.table(f"{ns}.landed_files")
    lines = spark.table(f"{ns}.registrations_raw").count()
    assert files.selectExpr("sum(lines) - count(*) AS n").first()["n"] == lines
    assert spark.table(f"{ns}.registrations").count() + spark.table(f"{ns}.registrations_rejects").count() == lines
