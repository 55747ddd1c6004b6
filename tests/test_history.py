"""The history of rates in force and the conversion table, against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given
from hypothesis import strategies as st
from ratesmith.plans.history import STILL, rate_history, spans_in_force
from ratesmith.session import table_path
from ratesmith.sources.lake import SCHEMAS

DELIVERIES = st.lists(st.tuples(st.integers(0, 30), st.one_of(st.just(STILL), st.integers(0, 12)), st.sampled_from([1.0, 2.0, 3.0])), max_size=60)


@given(DELIVERIES)
def test_spans_are_those_of_the_latest_standing_delivery(drawn):
    deliveries = [(at, STILL if lasts == STILL else at + lasts, rate) for at, lasts, rate in sorted(drawn, key=lambda x: x[0])]
    spans = list(spans_in_force(deliveries))
    for time in range(50):
        standing = [rate for at, until, rate in deliveries if at <= time < until]
        assert [rate for at, until, rate in spans if at <= time < until] == standing[-1:]
    for one, following in zip(spans, spans[1:]):
        assert one[1] < following[0] or (one[1] == following[0] and one[2] != following[2])


def _store(spark, tmp_dir, documents):
    """Deliveries made up for the test: (key, day of landing, base, rates)."""
    rows = [
        (i, key, json.dumps({"base": base, "rates": rates}), None, None, None, None, dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc))
        for i, (key, day, base, rates) in enumerate(documents)
    ]
    spark.createDataFrame(rows, SCHEMAS["raw_objects"]).write.parquet(table_path(tmp_dir, "raw_objects"))


def test_an_earlier_document_counts_again_when_a_later_one_withdraws_its_rate(spark, tmp_dir):
    _store(spark, tmp_dir, [
        ("a.json", 1, None, {"d": {"USD": 1.0}}),
        ("b.json", 2, None, {"d": {"USD": 2.0}}),
        ("b.json", 3, None, {"d": "broken"}),
        ("b.json", 4, None, {"d": {"USD": None}}),
        ("a.json", 5, None, {"d": {"USD": 1.0}}),
        ("a.txt", 6, None, {"d": {"USD": 9.0}}),
    ])
    found = rate_history(spark, tmp_dir).orderBy("valid_from").collect()
    assert [(r.base_currency, r.valid_from.day, r.valid_to and r.valid_to.day, r.rate) for r in found] == [
        (None, 1, 2, 1.0), (None, 2, 4, 2.0), (None, 4, None, 1.0)
    ]
