"""Period roll-ups and back/forward selection on hand-built monthly returns."""

import datetime as dt

import pytest

from tradescreen.operators import selection as sel

# Monthly gross returns per branch for 2020-01..2020-05 (None: no row that month).
MONTHLY = {
    "a": [1.10, 0.95, 1.02, 1.01, 0.98],
    "b": [1.10, 0.95, 1.02, 1.01, 0.98],
    "c": [0.90, 1.20, 1.00, 1.05, 1.00],
    "d": [None, 1.50, 1.50, 1.00, 1.00],
    "e": [1.30, 1.00, 1.00, 1.00, 1.00],
    "f": [0.99, 0.99, 0.99, 1.10, 1.10],
    "g": [1.02, 1.02, 1.02, 1.01, None],
}


def monthly_frame(spark):
    rows = []
    for branch, values in MONTHLY.items():
        for m, g in enumerate(values):
            if g is not None:
                dim = 0.01 if branch == "e" else 0.5
                rows.append((branch, dt.date(2020, m + 1, 1), 0.0, dim, 0.0, g))
    return spark.createDataFrame(rows, "branch string, month date, cagr double, days_in_market double, "
                                       "calmar double, gross_return double")


def test_back_forward_report(spark):
    report = sel.back_forward_selection(monthly_frame(spark), ("2020-01", "2020-03"), ("2020-04", "2020-05"),
                                        top_n=4, min_cagr=1.0, min_days_in_market=0.03)
    got = {r.branch: r for r in report.collect()}
    assert set(got) == {"a", "b", "c", "g", "avg"}
    assert got["c"].back_gross_return_percent == pytest.approx(8.0)
    assert got["c"].back_cagr == pytest.approx(32.0)
    assert got["c"].back_calmar == pytest.approx(3.2)
    assert got["c"].forward_calmar == pytest.approx(30.0)
    assert got["a"].back_calmar == pytest.approx(26.36, abs=1e-4)
    assert got["a"].forward_cagr == pytest.approx(-6.12, abs=1e-4)
    assert got["a"].forward_calmar == pytest.approx(-6.0, abs=1e-4)
    assert got["g"].back_gross_return_percent == pytest.approx(6.1208, abs=1e-4)
    assert got["g"].forward_cagr is None
    assert got["avg"].back_cagr == pytest.approx(27.3008, abs=1e-4)
    assert got["avg"].forward_cagr == pytest.approx(5.92, abs=1e-4)


def test_compounded_factor_needs_last_month(spark):
    f = {r.branch: r.factor for r in sel.compounded_factor(monthly_frame(spark), dt.date(2020, 1, 1),
                                                            dt.date(2020, 5, 1)).collect()}
    assert f["g"] is None
    assert f["d"] == pytest.approx(1.5 * 1.5)
    assert f["c"] == pytest.approx(0.9 * 1.2 * 1.05)
