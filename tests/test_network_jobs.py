"""Fare-network jobs with a few epochs on the smallest trip table."""

from __future__ import annotations

import pytest
from farelab.plans import features as PF
from farelab.sources.tables import read_trips


def test_prepared_trips_equal_packed_features(spark, small_tables):
    prepared = PF.prepare_new_trips(spark, small_tables)
    packed = {r.trip_id: r.features for r in PF.pack_features(spark, small_tables).collect()}
    rows = prepared.collect()
    assert len(rows) == read_trips(spark, small_tables).count()
    assert {r.trip_id: r.features for r in rows if r.trip_id in packed} == packed
