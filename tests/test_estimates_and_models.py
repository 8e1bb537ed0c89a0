"""Jobs without one exact answer: estimates within their bounds, a preview, and the
recommendation model's held-out accuracy."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from forecourt.plans import recommend, registrations
from forecourt.plans.registrations import registration_lines, typed_registrations


def test_approx_distinct_plates_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = registrations.approx_distinct_plates(spark, base).first()
    typed = typed_registrations(registration_lines(spark, base))
    exact = typed.select("immatriculation").where(F.col("immatriculation").isNotNull()).distinct().count()
    assert abs(got["distinct_plates"] - exact) <= 0.05 * exact
    assert got["exact_rows"] == typed.where(F.col("immatriculation").isNotNull()).count()


def test_price_quantiles_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r["marque"]: r for r in registrations.approx_price_quantiles(spark, base).collect()}
    typed = typed_registrations(registration_lines(spark, base)).where(F.col("prix").isNotNull())
    prices: dict = {}
    for r in typed.select("marque", "prix").collect():
        prices.setdefault(r["marque"], []).append(r["prix"])
    assert set(got) == set(prices)
    for brand, values in prices.items():
        n = len(values)
        assert got[brand]["n"] == n
        for q, v in ((0.5, got[brand]["p50"]), (0.9, got[brand]["p90"])):
            assert v in values
            below = sum(1 for x in values if x < v) / n
            at_or_below = sum(1 for x in values if x <= v) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_preview_registrations_returns_nine_view_rows(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = registrations.preview_registrations(spark, base).collect()
    view = {(r["feed_file"], r["line_no"]): r for r in registrations.registrations_typed_view(spark, base).collect()}
    assert len(got) == min(9, len(view))
    assert len({(r["feed_file"], r["line_no"]) for r in got}) == len(got)
    for r in got:
        assert view[(r["feed_file"], r["line_no"])] == r


def _profiles(spark, n, seed):
    """Made-up client profiles where the vehicle class follows age and children."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        age = rng.randrange(18, 85)
        kids = rng.randrange(0, 5)
        label = "compacte" if age < 35 else ("tres longue" if kids >= 3 else "moyenne")
        rows.append((i, age, rng.choice("FM"), rng.randrange(150, 1400), "Seul", kids, "FALSE", label, "B", "M"))
    schema = (
        "client_id long, age int, sexe string, taux int, situation_familiale string, "
        "nb_enfants_a_charge int, deuxieme_voiture string, longueur string, marque string, nom string"
    )
    return spark.createDataFrame(rows, schema)


def test_class_model_held_out_accuracy(spark):
    data = _profiles(spark, 3000, 11)
    train = data.where(F.col("client_id") % 5 != 0)
    held_out = data.where(F.col("client_id") % 5 == 0)
    model = recommend.ClassModel(train)
    scored = model.score(held_out)
    acc = scored.select(F.avg((F.col("predicted_class") == F.col("longueur")).cast("double"))).first()[0]
    majority = held_out.groupBy("longueur").count().agg(F.max("count")).first()[0] / held_out.count()
    assert acc > 0.85 and acc > majority + 0.2


def test_recommendations_cover_every_accepted_prospect(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = recommend.recommend_models_for_prospects(spark, base)
    rows = got.collect()
    from forecourt.operators.loads import validate_lines
    from forecourt.plans.marketing import prospect_data_lines
    from forecourt.plans.schemas import MARKETING

    accepted = validate_lines(prospect_data_lines(spark, base), MARKETING).where(F.col("reason").isNull()).count()
    assert len(rows) == accepted
    assert len({r["marketing_id"] for r in rows}) == accepted
    assert all(0.0 < r["score"] <= 1.0 and r["recommended_longueur"] for r in rows)
