"""Rule resolution against a plain-Python version on random small inputs with dirty values."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from warehouse_ops.plans import rules as R

from .test_rules_cases import INDICATORS, ROWS, RULES

codes = st.one_of(st.none(), st.integers(1, 6))
row = st.tuples(st.integers(1, 50), st.one_of(st.none(), st.integers(1, 3)),
                codes, codes, codes, codes, codes)
rule = st.tuples(st.one_of(st.none(), st.integers(1, 3)), codes,
                 st.sampled_from(["I", "E", "i", " E", "X", None]))
indicator = st.tuples(st.integers(1, 3), st.just("n"),
                      st.sampled_from(["I", "E", "A", " I", "i", None]), st.just("u"))


def brute_force(rows, rules, indicators):
    out = []
    for r in rows:
        ind, levels = r[1], r[2:]
        inc = [int(any(x == (ind, c, "I") for x in rules) and ind is not None and c is not None)
               for c in levels]
        exc = [int(any(x == (ind, c, "E") for x in rules) and ind is not None and c is not None)
               for c in levels]
        op = int(any(i[0] == ind and i[2] == "I" for i in indicators))
        res = "N" if sum(exc) else "S" if sum(inc) else "N" if op else "S"
        out.append(tuple(r) + tuple(inc) + tuple(exc) + (op, res))
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25), st.lists(rule, max_size=25),
       st.lists(indicator, max_size=3, unique_by=lambda t: t[0]))
def test_resolution_matches_brute_force(spark, rows, rules, indicators):
    want = brute_force(rows, rules, indicators)
    # the default bound broadcasts the rules; a zero bound joins them with shuffles
    for bound in (R.DEFAULT_BROADCAST_ROWS, 0):
        got = R.resolve_indicator_rules(spark.createDataFrame(rows, ROWS),
                                        spark.createDataFrame(rules, RULES),
                                        spark.createDataFrame(indicators, INDICATORS),
                                        max_broadcast_rows=bound)
        assert Counter(tuple(r) for r in got.collect()) == want
