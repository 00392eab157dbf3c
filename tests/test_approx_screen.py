"""The approximate screen against its stated bounds, worked out by brute force over the exact
candidates of the regular tables."""

import math
import os

import numpy as np

from equiscan.config import ScanConfig
from equiscan.jobs import scan
from equiscan.operators.screen import approx_gain_thresholds
from equiscan.plans import scan as scan_plan

GAINS = ["gain_1m", "gain_3m", "gain_6m"]


def quantile(values, p):
    xs = np.sort(np.array([v for v in values if v is not None and not math.isnan(v)], dtype=float))
    if len(xs) == 0:
        return None
    return float(np.quantile(xs, min(max(p, 0.0), 1.0)))


def test_approx_thresholds_and_screen_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cfg = ScanConfig()
    stages = scan.stages(spark, folder, cfg)
    cands = [r.asDict() for r in stages.candidates.collect()]
    percentiles = [p for _, _, p in cfg.horizons()]

    thresholds = approx_gain_thresholds(stages.candidates, cfg).first()
    for g, p, t, n in zip(GAINS, percentiles, ["gain_1m_threshold", "gain_3m_threshold", "gain_6m_threshold"],
                          ["n_1m", "n_3m", "n_6m"]):
        values = [c[g] for c in cands if c[g] is not None]
        m = len(values)
        assert thresholds[n] == m
        if m == 0:
            assert thresholds[t] is None
            continue
        below = sum(1 for v in values if v < thresholds[t])
        upto = sum(1 for v in values if v <= thresholds[t])
        assert below <= math.ceil((p + 0.01) * m) and upto >= math.floor((p - 0.01) * m)

    selected = {r.ticker: r for r in scan_plan.approx_momentum_scan(stages, cfg).collect()}
    high = [quantile([c[g] for c in cands], p + 0.01) for g, p in zip(GAINS, percentiles)]
    low = [quantile([c[g] for c in cands], p - 0.01) for g, p in zip(GAINS, percentiles)]
    for c in cands:
        gains = [c[g] for g in GAINS]
        must = any(v is not None and h is not None and v >= h for v, h in zip(gains, high))
        must_not = all(v is None or lo is None or v < lo for v, lo in zip(gains, low))
        if must:
            assert c["ticker"] in selected
        if must_not:
            assert c["ticker"] not in selected
    ranked = sorted(selected.values(), key=lambda r: (r.gain_1m is None, -(r.gain_1m or 0.0), r.ticker))
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    by_ticker = {c["ticker"]: c for c in cands}
    for t, r in selected.items():
        assert all(r[k] == by_ticker[t][k] for k in ["close", "adr_percent", "avg_dollar_volume", *GAINS])
