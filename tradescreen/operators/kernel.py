"""NumPy kernels that evaluate all rules of one signal series at once.

Spark groups the series days (one series = indicator ticker, trading ticker,
period, days) together with the rules of that series and hands both to these
functions as pandas frames. A rule differs from its neighbours only in
direction and threshold, and many rules hold the same days of a month. Each
distinct pattern of held days is evaluated once: patterns are rows of one
matrix, and factors, running products, peaks and drawdowns are array operations.

Per segment (a calendar month, or an "atom" between window boundaries) the
kernel keeps a drawdown summary that composes in time order:
``gross`` (product of factors), ``peak`` (highest running equity),
``low`` (lowest running equity) and ``worst`` (lowest equity / running peak).
For A followed by B::

    gross = gA * gB
    peak  = max(peakA, gA * peakB)
    low   = min(lowA, gA * lowB)
    worst = min(worstA, gA * lowB / peakA, worstB)

so windows that span several segments are folded from segment summaries
instead of revisiting their days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

STATS_SCHEMA = ("branch string, win long, n_all long, n_nn long, gross double, peak double, low double, "
                "worst double, in_market long, first_day int, last_day int, trough_day int")
CURVE_SCHEMA = "branch string, day int, equity double, peak double, drawdown double"
# Rules evaluated together in one matrix; bounds the memory of a task.
RULE_BLOCK = 256
# Cells (segments x days x rules) of one padded array; bounds the memory of a task.
CELL_BUDGET = 4_000_000


def factor_matrix(pct: np.ndarray, prev_min: np.ndarray, prev_max: np.ndarray,
                  below: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Daily factors (days x rules): ``held * pct + 1``; NaN (null) where ``pct`` is null.

    ``held`` is yesterday's condition: the window maximum below the threshold for
    '<' rules, the window minimum above it for '>' rules; a null extreme is never held.
    Factors of +/-infinity count as 1.
    """
    with np.errstate(invalid="ignore"):
        held = np.where(below[None, :], prev_max[:, None] < threshold[None, :],
                        prev_min[:, None] > threshold[None, :])
        f = held * pct[:, None] + 1.0
    f[np.isinf(f)] = 1.0
    return f


def pattern_summaries(pct: np.ndarray, prev_min: np.ndarray, prev_max: np.ndarray, below: np.ndarray,
                      threshold: np.ndarray, starts: np.ndarray, ends: np.ndarray, with_trough: bool = True
                      ) -> dict[str, np.ndarray]:
    """Summaries of consecutive segments ``[starts[k], ends[k])`` of the series: one row per segment, a column per rule.

    Only a few different values of the indicator occur in a segment. Thresholds
    that lie between the same two of them hold the same days, so one threshold
    of each such range is evaluated and the others take over its summary.
    """
    n_seg, width = len(starts), int((ends - starts).max())
    seg = np.repeat(np.arange(n_seg), ends - starts)
    pos = np.arange(len(pct)) - starts[seg]

    def padded(values, fill):
        out = np.full((n_seg, width), fill)
        out[seg, pos] = values
        return out

    real = padded(True, False)
    with np.errstate(invalid="ignore"):
        held_factor, idle_factor = padded(np.where(np.isinf(pct), 1.0, pct + 1.0), np.nan), padded(0.0 * pct + 1.0, np.nan)
    out: dict[str, np.ndarray] = {}
    for rules, sign, extreme in ((~below, 1.0, prev_min), (below, -1.0, prev_max)):
        if not rules.any():
            continue
        levels, level_of = np.unique(sign * threshold[rules], return_inverse=True)
        # a day is held under the first `rank` levels
        rank = np.searchsorted(levels, np.nan_to_num(sign * extreme, nan=-np.inf), side="left")
        first = np.zeros((n_seg, len(levels) + 1), bool)
        first[seg, rank] = True  # a level equal to some day's rank no longer holds that day: a new pattern begins
        first = first[:, :-1]
        first[:, 0] = True
        pattern = (np.cumsum(first.ravel()) - 1).reshape(first.shape)[:, level_of]
        k, level = np.nonzero(first)
        f = np.where(padded(rank, 0)[k] > level[:, None], held_factor[k], idle_factor[k])
        missing = np.isnan(f)
        equity = np.cumprod(np.where(missing, 1.0, f), axis=1)
        em = np.where(missing, np.nan, equity)
        run_peak = np.fmax.accumulate(em, axis=1)
        with np.errstate(invalid="ignore", divide="ignore"):
            ratio = em / run_peak
        found = {
            "n_nn": (~missing).sum(axis=1),
            "gross": equity[:, -1],
            "peak": run_peak[:, -1],
            "low": np.fmin.reduce(em, axis=1),
            "worst": np.fmin.reduce(ratio, axis=1),
            "in_market": (real[k] & (f != 1.0)).sum(axis=1),  # NaN differs from 1, so null factors count
        }
        if with_trough:
            found["trough"] = np.where(np.isnan(ratio), np.inf, ratio).argmin(axis=1)
        for name, values in found.items():
            out.setdefault(name, np.empty((n_seg, len(below)), values.dtype))[:, rules] = values[pattern]
    return out


def fold(stack: dict[str, np.ndarray], index: np.ndarray) -> dict[str, np.ndarray]:
    """Compose segment summaries in time order for many windows at once.

    ``stack`` holds one array per field with a row per segment plus a last
    identity row; ``index`` (windows x positions) lists each window's segments
    in order, padded with the identity row.
    """
    nw, nr = index.shape[0], stack["gross"].shape[1]
    g = np.ones((nw, nr))
    peak = np.full((nw, nr), np.nan)
    low = np.full((nw, nr), np.nan)
    worst = np.full((nw, nr), np.nan)
    n_nn = np.zeros((nw, nr), dtype=np.int64)
    in_market = np.zeros((nw, nr), dtype=np.int64)
    with np.errstate(invalid="ignore", divide="ignore"):
        for j in range(index.shape[1]):
            k = index[:, j]
            s_low = stack["low"][k]
            worst = np.fmin(np.fmin(worst, g * s_low / peak), stack["worst"][k])
            low = np.fmin(low, g * s_low)
            peak = np.fmax(peak, g * stack["peak"][k])
            g = g * stack["gross"][k]
            n_nn += stack["n_nn"][k]
            in_market += stack["in_market"][k]
    return {"n_nn": n_nn, "gross": g, "peak": peak, "low": low, "worst": worst, "in_market": in_market}


def _inputs(days: pd.DataFrame, rules: pd.DataFrame):
    days = days.sort_values("day", kind="stable")
    day = days["day"].to_numpy(dtype=np.int64)
    pct = days["pct"].to_numpy(dtype=float, na_value=np.nan)
    pmin = days["prev_min"].to_numpy(dtype=float, na_value=np.nan)
    pmax = days["prev_max"].to_numpy(dtype=float, na_value=np.nan)
    branch = rules["branch"].to_numpy(dtype=object)
    below = (rules["direction"] == "<").to_numpy()
    thr = rules["threshold"].to_numpy(dtype=float)
    return day, pct, pmin, pmax, branch, below, thr


def _empty_stats() -> pd.DataFrame:
    cols = {c.split()[0]: pd.Series([], dtype=t) for c, t in zip(
        STATS_SCHEMA.split(", "),
        [object, "int64", "int64", "int64", float, float, float, float, "int64", "int32", "int32", "int32"])}
    return pd.DataFrame(cols)


def month_segments(day: np.ndarray) -> np.ndarray:
    """Calendar month index (months since 1970-01) of epoch-day numbers."""
    return day.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64)


def segment_stats(days: pd.DataFrame, rules: pd.DataFrame, windows=None, with_trough: bool = True
                  ) -> pd.DataFrame:
    """Drawdown summaries per (rule, window) for one series.

    ``windows`` is None for calendar months (the window id is the month index),
    or a list of ``(win_id, first_day, last_day)`` with inclusive epoch-day
    bounds; overlapping windows are folded from the atoms between boundaries.
    """
    if days.empty or rules.empty:
        return _empty_stats()
    day, pct, pmin, pmax, branch, below, thr = _inputs(days, rules)
    if windows is None:
        seg = month_segments(day)
        atoms = np.flatnonzero(np.r_[True, seg[1:] != seg[:-1]])
        atom_ends = np.r_[atoms[1:], len(day)]
        plan = [(int(seg[a]), [k]) for k, a in enumerate(atoms)]
    else:
        bounds = np.unique(np.array([w[1] for w in windows] + [w[2] + 1 for w in windows], dtype=np.int64))
        # atom k holds the days in [bounds[k], bounds[k+1]); days outside every window are dropped
        pos = np.searchsorted(bounds, day, side="right") - 1
        keep = (pos >= 0) & (pos < len(bounds) - 1)
        day, pct, pmin, pmax, pos = day[keep], pct[keep], pmin[keep], pmax[keep], pos[keep]
        if len(day) == 0:
            return _empty_stats()
        present, atoms = np.unique(pos, return_index=True)
        atom_ends = np.r_[atoms[1:], len(day)]
        index_of = {int(p): k for k, p in enumerate(present)}
        plan = []
        for win_id, lo, hi in windows:
            first = int(np.searchsorted(bounds, lo, side="left"))
            last = int(np.searchsorted(bounds, hi + 1, side="left")) - 1
            ks = [index_of[p] for p in range(first, last + 1) if p in index_of]
            if ks:
                plan.append((int(win_id), ks))
    if not plan:
        return _empty_stats()
    lengths = np.array([len(ks) for _, ks in plan])
    win_ids = np.array([w for w, _ in plan], dtype=np.int64)
    n_atoms = len(atoms)
    index = np.full((len(plan), int(lengths.max())), n_atoms, dtype=np.int64)
    for row, (_, ks) in enumerate(plan):
        index[row, :len(ks)] = ks
    atom_len = np.r_[atom_ends - atoms, 0]
    n_all = atom_len[index].sum(axis=1)
    first_day = day[atoms[index[:, 0]]]
    last_idx = index[np.arange(len(plan)), lengths - 1]
    last_day = day[atom_ends[last_idx] - 1]
    single = bool((lengths == 1).all())
    identity = {"gross": 1.0, "peak": np.nan, "low": np.nan, "worst": np.nan, "n_nn": 0, "in_market": 0}
    block = max(1, min(RULE_BLOCK, CELL_BUDGET // (len(atoms) * int((atom_ends - atoms).max()))))
    blocks = []
    for start in range(0, len(branch), block):
        sl = slice(start, start + block)
        nr = len(thr[sl])
        summary = pattern_summaries(pct, pmin, pmax, below[sl], thr[sl], atoms, atom_ends, with_trough and single)
        stack = {k: np.vstack([summary[k], np.full((1, nr), v)]) for k, v in identity.items()}
        if single:
            k = index[:, 0]
            res = {key: stack[key][k] for key in identity}
            if "trough" in summary:
                trough_pos = summary["trough"][k]
                trough = np.where(np.isnan(res["worst"]), -1, day[atoms[k][:, None] + trough_pos])
            else:
                trough = np.full((len(plan), nr), -1)
        else:
            res = fold(stack, index)
            trough = np.full((len(plan), nr), -1)
        nw = len(plan)
        blocks.append(pd.DataFrame({
            "branch": np.tile(branch[sl], nw),
            "win": np.repeat(win_ids, nr),
            "n_all": np.repeat(n_all, nr).astype(np.int64),
            "n_nn": res["n_nn"].reshape(-1).astype(np.int64),
            "gross": res["gross"].reshape(-1), "peak": res["peak"].reshape(-1),
            "low": res["low"].reshape(-1), "worst": res["worst"].reshape(-1),
            "in_market": res["in_market"].reshape(-1).astype(np.int64),
            "first_day": np.repeat(first_day, nr).astype(np.int32),
            "last_day": np.repeat(last_day, nr).astype(np.int32),
            "trough_day": trough.reshape(-1),
        }))
    out = pd.concat(blocks, ignore_index=True) if len(blocks) > 1 else blocks[0]
    out["trough_day"] = out["trough_day"].astype("Int32").mask(out["trough_day"] < 0)
    return out


def _signal_inputs(days: pd.DataFrame, rules: pd.DataFrame):
    """Per direction: the rules' places, their thresholds, and today's and yesterday's extremes.

    "Highest value below t" is turned into "negated value above -t", so one test
    serves both directions. Missing extremes are minus infinity: no signal.
    """
    below = (rules["direction"] == "<").to_numpy()
    threshold = rules["threshold"].to_numpy(dtype=float)
    for chosen, sign, extreme in ((~below, 1.0, "min"), (below, -1.0, "max")):
        today, yesterday = (np.nan_to_num(sign * days[f"{when}_{extreme}"].to_numpy(dtype=float, na_value=np.nan), nan=-np.inf)
                            for when in ("cur", "prev"))
        yield chosen, sign * threshold[chosen], today, yesterday


def signal_counts(days: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Per rule of a series: calendar rows, rows that signal, and entries (signals after a row without one).

    A sorted list of the extremes answers every threshold by binary search, so
    no rule is evaluated day by day.
    """
    def above(values, thresholds):
        return len(values) - np.searchsorted(np.sort(values), thresholds, side="right")

    signals, repeats = np.zeros((2, len(rules)), dtype=np.int64)
    for chosen, threshold, today, yesterday in _signal_inputs(days, rules):
        signals[chosen] = above(today, threshold)
        repeats[chosen] = above(np.minimum(today, yesterday), threshold)
    out = pd.DataFrame({"branch": rules["branch"], "days": len(days), "signal_days": signals, "entries": signals - repeats})
    return out if len(days) else out[:0]


def signal_breadth(days: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Per day of a series: how many of its rules signal."""
    count = np.zeros(len(days), dtype=np.int64)
    for _, threshold, today, _ in _signal_inputs(days, rules):
        count += np.searchsorted(np.sort(threshold), today, side="left")
    out = pd.DataFrame({"day": days["day"], "rules": count})
    return out if len(rules) else out[:0]


def _day_codes(day: np.ndarray, stream: int) -> np.ndarray:
    """A fixed random-looking 64-bit number for each day."""
    x = (day.astype(np.int64).view(np.uint64) + np.uint64(stream << 40)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signal_fingerprints(days: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Per rule of a series: two sums of codes over the days that signal, and one over all days of its calendar.

    Days are sorted by their extreme once. The sum for a threshold is then a
    running sum from the far end, looked up by binary search.
    """
    day = days["day"].to_numpy(dtype=np.int64)
    codes = np.stack([_day_codes(day, stream) for stream in range(3)])
    sums = np.zeros((2, len(rules)), np.uint64)
    for chosen, threshold, today, _ in _signal_inputs(days, rules):
        order = np.argsort(today)
        above = np.zeros((2, len(day) + 1), np.uint64)
        above[:, :-1] = np.cumsum(codes[:2, order[::-1]], axis=1)[:, ::-1]
        sums[:, chosen] = above[:, np.searchsorted(today[order], threshold, side="right")]
    out = pd.DataFrame({"branch": rules["branch"], "signals": sums[0].view(np.int64), "check": sums[1].view(np.int64),
                        "calendar": codes[2].sum(keepdims=True).view(np.int64)[0]})
    return out if len(days) else out[:0]


SAME_SUM = 1e-9
"""Sums of returns that differ by less count as equal."""


def timing_significance(days: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Per rule of a series: its return, the return of holding throughout, and how many other timings did as well.

    The held days are shifted round the calendar by every number of days. A
    Fourier transform gives the summed log return of all shifts at once. Rules
    that hold the same days share one transform.
    """
    days = days.sort_values("day", kind="stable")
    pct = days["pct"].to_numpy(dtype=float, na_value=np.nan)[1:]
    m = len(pct)
    gross, p = np.ones(len(rules)), np.ones(len(rules))
    change = np.nan_to_num(pct, nan=0.0)
    spectrum = np.fft.rfft(np.log1p(change)) if m else None
    for chosen, threshold, _, yesterday in _signal_inputs(days, rules):
        if not m or not chosen.any():
            continue
        values = yesterday[1:]
        # the number of held days tells the patterns of one direction apart
        held_days = m - np.searchsorted(np.sort(values), threshold, side="right")
        _, first, pattern = np.unique(held_days, return_index=True, return_inverse=True)
        held = values > threshold[first][:, None]
        shifted = np.fft.irfft(np.conj(np.fft.rfft(held, axis=1)) * spectrum, m, axis=1)
        gross[chosen] = np.where(held, change + 1.0, 1.0).prod(axis=1)[pattern]
        p[chosen] = (shifted >= shifted[:, :1] - SAME_SUM).mean(axis=1)[pattern]
    out = pd.DataFrame({"branch": rules["branch"], "gross_return": gross, "hold_return": float(np.prod(change + 1.0)), "p_value": p})
    return out if len(days) else out[:0]


def signal_horizons(days: pd.DataFrame, rules: pd.DataFrame, horizons: int) -> pd.DataFrame:
    """Per rule of a series and horizon: signals with a bar that many rows later, and the traded ticker's returns until then.

    Days are sorted by their extreme once per horizon; running sums from the far
    end then answer every threshold.
    """
    days = days.sort_values("day", kind="stable")
    close = days["close"].to_numpy(dtype=float)
    shape = (len(rules), horizons)
    signals, total, wins = np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape, np.int64)
    any_day = np.full(horizons, np.nan)
    sides = list(_signal_inputs(days, rules))
    for h in range(1, min(horizons, len(close) - 1) + 1):
        later, now = close[h:], close[:-h]
        change, won = later / now - 1, later > now
        any_day[h - 1] = change.mean()
        for chosen, threshold, today, _ in sides:
            order = np.argsort(today[:-h], kind="stable")
            first = np.searchsorted(today[order], threshold, side="right")
            signals[chosen, h - 1] = len(order) - first
            for out, values in ((total, change), (wins, won)):
                above = np.append(np.cumsum(values[order[::-1]])[::-1], 0)
                out[chosen, h - 1] = above[first]
    seen = np.maximum(signals, 1)
    missing = signals == 0
    out = pd.DataFrame({
        "branch": np.repeat(rules["branch"].to_numpy(dtype=object), horizons),
        "horizon": np.tile(np.arange(1, horizons + 1, dtype=np.int32), len(rules)), "signals": signals.ravel(),
        "mean_return": pd.Series((total / seen).ravel()).mask(missing.ravel()),
        "win_share": pd.Series((wins / seen).ravel()).mask(missing.ravel()), "any_day_return": np.tile(any_day, len(rules))})
    return out if len(days) else out[:0]


def equity_curve(days: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Running equity, running peak and drawdown of every rule on every calendar day of the series."""
    if days.empty or rules.empty:
        return pd.DataFrame({"branch": pd.Series([], dtype=object), "day": pd.Series([], dtype="int32"),
                             "equity": [], "peak": [], "drawdown": []})
    day, pct, pmin, pmax, branch, below, thr = _inputs(days, rules)
    frames = []
    for start in range(0, len(branch), RULE_BLOCK):
        sl = slice(start, start + RULE_BLOCK)
        f = factor_matrix(pct, pmin, pmax, below[sl], thr[sl])
        null = np.isnan(f)
        equity = np.where(null, np.nan, np.cumprod(np.where(null, 1.0, f), axis=0))
        peak = np.fmax.accumulate(equity, axis=0)
        with np.errstate(invalid="ignore", divide="ignore"):
            dd = equity / peak - 1.0
        nd, nr = f.shape
        frames.append(pd.DataFrame({
            "branch": np.tile(branch[sl], nd),
            "day": np.repeat(day.astype(np.int32), nr),
            "equity": equity.reshape(-1), "peak": peak.reshape(-1), "drawdown": dd.reshape(-1),
        }))
    return pd.concat(frames, ignore_index=True)
