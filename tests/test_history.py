"""Merging exports into a stored table, drift between tables, and customers' earlier orders."""

import pytest

from shiprisk.plans.history import INPUTS, customer_history, drift, merge_export

TABLE = "order_item_id long, note string, n int"


def test_only_repeated_keys_are_grouped(spark, scratch, monkeypatch):
    from shiprisk.plans import history
    old = spark.createDataFrame([(None, "x", 0), (1, "a", 1), (2, "b", 2), (2, "b", 2)], TABLE)
    new = spark.createDataFrame([(None, "y", 1), (None, "y", 1), (2, "c", 3), (3, "d", 4)], TABLE)
    rows, repeated = history._one_per_key(old, "order_item_id")
    assert [r._key for r in repeated.collect()] == [2] and rows.count() == 3
    for most in (history.MOST_REPEATED, 0):  # with 0, all rows are grouped
        monkeypatch.setattr(history, "MOST_REPEATED", most)
        merge_export(spark, f"{scratch}/{most}", old)
        found = {tuple(r) for r in merge_export(spark, f"{scratch}/{most}", new).collect()}
        assert found == {(None, "y", 1), (1, "a", 1), (2, "c", 3), (3, "d", 4)}


def test_drift_between_tables(spark):
    columns = ", ".join(f"{c} string" for c in INPUTS)
    rows = lambda values: spark.createDataFrame([(v,) + ("same",) * (len(INPUTS) - 1) for v in values], columns)
    found = {r.feature: r for r in drift(rows(["a", "a", "b", "c"]), rows(["a", "B"])).collect()}
    assert found[INPUTS[0]].drift == pytest.approx(0.5) and found[INPUTS[1]].drift == 0
    assert {(r.n_history, r.n_feed) for r in found.values()} == {(4, 2)}
    for a, b in (("a", ""), ("", "a"), ("", "")):
        found = drift(rows(a), rows(b)).collect()
        assert len(found) == len(INPUTS) and all(r.drift is None and (r.n_history, r.n_feed) == (len(a), len(b)) for r in found)


def test_customer_history_counts_only_what_was_known(spark):
    # Invented order lines of one customer: id, late, order time, shipping time.
    lines = [(1, 1, "1/1/2017 8:00", "1/5/2017 8:00"), (2, 0, "1/1/2017 8:00", "1/2/2017 8:00"), (3, 1, "1/3/2017 8:00", None),
             (4, 0, "1/5/2017 8:00", "1/4/2017 8:00"), (5, 0, "1/9/2017 8:00", ""), (6, 1, "junk", "1/1/2016 8:00"), (2, 0, "1/1/2017 8:00", "1/2/2017 8:00")]
    rows = spark.createDataFrame([(i, 7, *x) for i, *x in lines], "order_item_id long, customer_id long, late_delivery_risk int, order_date string, shipping_date string")
    found = {r.order_item_id: tuple(r)[1:] for r in customer_history(rows).collect()}
    assert found == {1: (0, 0, 0, None), 2: (0, 0, 0, None), 3: (2, 1, 0, 0.0), 4: (3, 1, 0, 0.0), 5: (4, 3, 1, 1 / 3), 6: (None,) * 4}
