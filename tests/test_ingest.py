"""Payload parsing, rejects, refresh cut-off and rule-id decoding on small made-up rows."""

import datetime as dt

from tradescreen.operators import grid as grid_ops
from tradescreen.operators.bars import merge_bar_feed
from tradescreen.operators.refresh import cutoff, load_times, stale_symbols
from tradescreen.sources.payloads import parse_price_payloads, rejected_payloads
from tradescreen.sources.tables import BAR_FEED, INDICATOR_SPECS, PRICE_PAYLOADS, REFRESH_LOG, RULE_IDS, WATCHLISTS

T0 = dt.datetime(2024, 1, 10, 9, 0)


def test_payloads(spark):
    # made-up vendor responses for the test, including broken ones
    good = ('{"symbol": "AAA", "historical": [{"date": "2024-01-09", "open": 10, "high": 11, "low": 9, '
            '"close": 10, "adjClose": 9.5, "volume": 100}, {"date": "2024-01-08", "open": 9, "close": 9.8, '
            '"volume": 50}]}')
    rows = [(1, " aaa", T0, 200, good), (1, " aaa", T0, 200, good), (2, "bbb", T0, 200, "{}"),
            (3, "ccc", T0, 200, '{"historical": []}'), (4, "ddd", T0, 200, '{"historical": [{"date": "2024-'),
            (5, "eee", T0, 429, '{"Error Message": "limit"}'), (6, "fff", T0, 502, None)]
    payloads = spark.createDataFrame(rows, PRICE_PAYLOADS)
    parsed = parse_price_payloads(payloads).collect()
    assert sorted((r.payload_id, str(r.date), r.symbol, r.close) for r in parsed) == [
        (1, "2024-01-08", "AAA", None), (1, "2024-01-09", "AAA", 9.5)]
    rejected = {r.payload_id: r.reason for r in rejected_payloads(payloads).collect()}
    assert sorted(rejected) == [2, 3, 4, 5, 6]
    assert all(rejected.values())


def grouped_bodies(df) -> list[str]:
    """Steps of a plan that group or shuffle whole response bodies."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate" in line and "first(body" in line]


def test_load_times_are_read_without_shuffling_bodies(spark):
    # made-up vendor responses for the test: twice the same, one cut off, one with a volume that is no number
    good = '{"historical": [{"date": "2024-01-09", "adjClose": 9.5, "volume": "none"}]}'
    later = T0 + dt.timedelta(hours=1)
    rows = [(1, " AAA", T0, 200, good), (1, " AAA", T0, 200, good), (2, "aaa", later, 200, good),
            (3, "aaa", later + dt.timedelta(hours=1), 200, good[:-3]), (4, "bbb", T0, 200, '{"historical": []}')]
    loads = load_times(spark.createDataFrame(rows, PRICE_PAYLOADS))
    assert [(r.symbol, r.loaded) for r in loads.collect()] == [("aaa", later)]
    assert not grouped_bodies(loads)


def test_price_rows_and_rejects_are_read_without_shuffling_bodies(spark):
    # made-up vendor responses for the test: a date given twice, a volume that is no number, a date that is none
    bars = '{"date": "2024-01-09", "adjClose": 9.5, "volume": "none"}, {"date": "2024-01-09", "adjClose": 9.5}'
    rows = [(1, "aaa", T0, 200, f'{{"historical": [{bars}]}}'), (2, "bbb", T0, 200, '{"historical": [{"date": "soon"}]}')]
    payloads = spark.createDataFrame(rows + rows, PRICE_PAYLOADS)
    parsed, rejected = parse_price_payloads(payloads), rejected_payloads(payloads)
    assert [(r.payload_id, r.close, r.volume) for r in parsed.collect()] == [(1, 9.5, None)]
    assert [(r.payload_id, r.reason) for r in rejected.collect()] == [(2, "no bar with a valid date")]
    assert not grouped_bodies(parsed) and not grouped_bodies(rejected)


def test_cutoff_and_stale(spark):
    assert cutoff(dt.datetime(2024, 1, 10, 15, 59)) == dt.datetime(2024, 1, 9, 16, 0)
    assert cutoff(dt.datetime(2024, 1, 10, 16, 0)) == dt.datetime(2024, 1, 10, 16, 0)
    lists = spark.createDataFrame([("indicator", 1, "AAA"), ("trade", 1, " bbb\t"), ("trade", 2, "")], WATCHLISTS)
    log = spark.createDataFrame([("aaa", dt.datetime(2024, 1, 9, 16, 0)), ("BBB ", None)], REFRESH_LOG)
    before = {r.symbol for r in stale_symbols(lists, log, dt.datetime(2024, 1, 10, 15, 59)).collect()}
    at = {r.symbol for r in stale_symbols(lists, log, dt.datetime(2024, 1, 10, 16, 0)).collect()}
    assert before == {"bbb"} and at == {"aaa", "bbb"}


def test_merge_picks_latest_valid_delivery(spark):
    d = dt.date(2024, 1, 9)
    rows = [(1, "AAA", d, 1.0, 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 1, 9, 18)),
            (2, "aaa ", d, 1.0, 1.0, 1.0, 1.0, 2.0, 10, dt.datetime(2024, 1, 10, 18)),
            (2, "aaa ", d, 1.0, 1.0, 1.0, 1.0, 2.0, 10, dt.datetime(2024, 1, 10, 18)),
            (3, "AAA", d, 1.0, 1.0, 1.0, 1.0, None, 10, dt.datetime(2024, 1, 11, 18)),
            (4, "BBB", d, 1.0, 1.0, 1.0, 1.0, 0.0, 10, dt.datetime(2024, 1, 11, 18))]
    bars = merge_bar_feed(spark.createDataFrame(rows, BAR_FEED)).collect()
    assert [(r.symbol, r.close, r.fetch_id) for r in bars] == [("AAA", 2.0, 2)]


def test_decode_rule_ids(spark):
    specs = spark.createDataFrame([(1, "RSI", 2, 14), (2, "RSI", 2, 20)], INDICATOR_SPECS)
    available = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    ts = dt.datetime(2024, 1, 1)
    texts = [(1, "rsi-14-AAA-<-25-1-BBB"), (2, "  RSI-2-aaa->-25.5-2-bbb "), (3, "rsi-2-BRK-B-<-50-1-BBB"),
             (4, "rsi-2-ZZZ-<-50-1-BBB"), (5, None), (6, "sma-2-AAA-<-50-1-BBB"), (7, "rsi-2-AAA->=-50-1-BBB"),
             (8, "rsi-21-AAA-<-50-1-BBB"), (9, "rsi-2-AAA-<-150-1-BBB"), (10, "rsi-2-AAA-<-50-0-BBB")]
    rule_ids = spark.createDataFrame([(i, "batch", t, ts) for i, t in texts], RULE_IDS)
    decoded = {r.rule_line_id: r for r in grid_ops.decode_rule_ids(rule_ids, specs, available).collect()}
    assert decoded[1].valid and decoded[1].branch == "rsi-14-AAA-<-25-1-BBB" and decoded[1].threshold == 25.0
    assert decoded[2].valid and decoded[2].branch == "rsi-2-AAA->-25.5-2-BBB" and decoded[2].days == 2
    assert [i for i, r in sorted(decoded.items()) if not r.valid] == [3, 4, 5, 6, 7, 8, 9, 10]
    assert all(r.reason for r in decoded.values() if not r.valid)
