"""Choices from the deliveries landed by an anchor, against a study that is given only these deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradescreen.operators import walkforward as wf
from tradescreen.operators.hindsight import compare_choices, known_choice
from tradescreen.plans.context import ScreenContext


def test_known_choice_uses_only_landed_deliveries(spark, data_root):
    c = ScreenContext(spark, f"{data_root}/sf0.001")
    dates = [dt.date(2016, 3, 1), dt.date(2023, 12, 1), dt.date(2024, 6, 1), dt.date(2024, 12, 1)]
    anchors = [wf.geometric_anchor(d) for d in dates]
    rules = c.grid.where(F.col("period").isin(2, 3, 9))
    known = known_choice(c.feed, rules, anchors, [2, 3, 9], 10.0, 30).collect()
    hindsight = wf.choose_rules(c.grid_series, rules, anchors, "geometric", 10.0, 30)
    for idx, anchor in enumerate(anchors):
        then = ScreenContext(spark, f"{data_root}/sf0.001", store_stages=False)
        then.feed = c.feed.where(F.col("fetched_at") < F.lit(dt.datetime.combine(anchor.anchor, dt.time())))
        want = wf.choose_rules(then.series(rules, [2, 3, 9], [1]), rules, [anchor], "geometric", 10.0, 30).collect()
        got = {r.branch: (round(r.cagr_back, 6), round(r.romad_back, 6)) for r in known if r.idx == idx}
        assert got == {r.branch: (round(r.cagr_back, 6), round(r.romad_back, 6)) for r in want}
    assert len({r.idx for r in known}) >= 2

    def with_results(chosen):
        found = {idx: {} for idx in range(len(anchors))}
        for r in wf.forward_results(c.grid_series, rules, chosen, anchors, "geometric").collect():
            found[r.idx][r.branch] = r.cagr_forward
        return found

    choice = spark.createDataFrame(known)
    ours, theirs = with_results(choice), with_results(hindsight)
    report = {r.period: r for r in compare_choices(c.grid_series, rules, choice, hindsight, anchors).collect()}
    assert len(report) == len(anchors)
    for idx, anchor in enumerate(anchors):
        row, k, h = report[f"{anchor.anchor:%Y-%m}"], ours[idx], theirs[idx]
        assert (row.known_rules, row.hindsight_rules, row.shared_rules) == (len(k), len(h), len(k.keys() & h.keys()))
        for got, want in ((row.known_forward_cagr, k), (row.hindsight_forward_cagr, h)):
            assert got == (pytest.approx(sum(want.values()) / len(want)) if want else None)
