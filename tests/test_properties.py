"""Properties: nesting then flattening is the identity, and CSV keeps the same rows as Parquet."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratesmith.operators import documents as D
from ratesmith.sinks import rate_table as T

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

codes = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF), min_size=0, max_size=6)
rates = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=False, width=64),
    st.integers(min_value=-(10**12), max_value=10**12),
)
days = st.dictionaries(codes, rates, max_size=5)
documents = st.fixed_dictionaries(
    {"rates": st.dictionaries(codes, days, max_size=4)},
    optional={"base": st.one_of(st.none(), codes, st.integers(-5, 5), st.booleans()), "note": codes},
)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else ("<null>" if v is None else str(v)) for v in row)


def _expected(docs):
    rows = []
    for i, doc in enumerate(docs):
        base = doc.get("base")
        base = None if base is None else (base if isinstance(base, str) else json.dumps(base))
        for date, day in doc["rates"].items():
            for cur, rate in day.items():
                rows.append((f"k{i}.json", base, cur, None if rate is None else float(rate), date))
    return sorted(map(_key, rows))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents, min_size=1, max_size=25))
def test_nest_then_flatten_is_identity(spark, docs):
    rows = [(f"k{i}.json", i, T0, json.dumps(doc)) for i, doc in enumerate(docs)]
    frame = spark.createDataFrame(rows, "source_key string, delivery_id bigint, landed_at timestamp, body string")
    got = D.flatten_rates(D.parse_documents(frame)).collect()
    assert sorted(map(_key, got)) == _expected(docs)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents, min_size=1, max_size=15))
def test_csv_keeps_the_parquet_rows(spark, tmp_dir, docs):
    rows = [(f"k{i}.json", i, T0, json.dumps(doc)) for i, doc in enumerate(docs)]
    frame = spark.createDataFrame(rows, "source_key string, delivery_id bigint, landed_at timestamp, body string")
    flat = D.flatten_rates(D.parse_documents(frame))
    out = f"{tmp_dir}/{abs(hash(json.dumps(docs, sort_keys=True)))}"
    T.write_rate_units(flat, f"{out}/p", "parquet")
    T.write_rate_units(flat, f"{out}/c", "csv")
    parquet = sorted(map(_key, T.read_rate_units(spark, f"{out}/p", "parquet").collect()))
    csv = sorted(map(_key, T.read_rate_units(spark, f"{out}/c", "csv").collect()))
    assert parquet == csv == _expected(docs)
