"""Segments: every client near its own centre, equal profiles together, few profiles apart."""

from __future__ import annotations

import os

import numpy as np
import pytest

from forecourt.plans import segments
from forecourt.plans.clients import client_store, typed_clients

COLUMNS = "client_id long, age int, taux int, nb_enfants_a_charge int, second_car int"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clients_are_near_their_centre(spark, data_dir, scale):
    profiles = segments.client_profiles(typed_clients(client_store(spark, os.path.join(data_dir, scale))))
    frame = segments.segment(profiles).toPandas()
    assert len(frame) == profiles.count() and frame["client_id"].is_unique
    assert frame["age"].between(18, 74).all() and set(frame["segment"]) == {1, 2, 3, 4, 5}
    assert (frame.groupby(segments.PROFILE)["segment"].nunique() == 1).all()
    x = frame[segments.PROFILE].to_numpy(float)
    x = (x - x.mean(0)) / x.std(0)
    own = frame["segment"].to_numpy()
    centres = np.array([x[own == k].mean(0) for k in range(1, 6)])
    nearest = ((x[:, None] - centres) ** 2).sum(2).argmin(1) + 1
    assert (nearest != own).mean() <= 0.01
    sizes = segments.segment_sizes(segments.segment(profiles)).toPandas()
    assert sizes["n_clients"].sum() == len(frame)


def test_few_profiles(spark):
    rows = [(k, 30 + k % 3, 500, 1, 0) for k in range(20)]
    frame = segments.segment(spark.createDataFrame(rows, COLUMNS)).toPandas()
    assert len(frame) == 20 and frame["segment"].nunique() == 3 and frame["segment"].between(1, 5).all()
    assert segments.segment(spark.createDataFrame([], COLUMNS)).count() == 0
