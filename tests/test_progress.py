"""The chunked throughput estimator equals a plain sequential one, sample by sample."""

import datetime as dt
import random

import pytest

from dataward.operators.progress import throughput_eta


def sequential(samples, window=120.0, min_span=20.0, alpha=0.4, cap=2_592_000.0):
    """Straightforward per-key estimator: keep a window of samples and one running mean."""
    out = {}
    by_key = {}
    for key, ts, done, left in samples:
        by_key.setdefault(key, []).append((ts, done, left))
    for key, rows in by_key.items():
        kept, ewma = [], None
        for ts, done, left in sorted(rows, key=lambda r: r[0]):
            kept.append((ts, done))
            while len(kept) > 1 and kept[0][0] < ts - dt.timedelta(seconds=window):
                kept.pop(0)
            span = (ts - kept[0][0]).total_seconds()
            delta = done - kept[0][1]
            rate, source = None, "none"
            if span >= min_span and delta > 0:
                w = delta / span
                ewma = w if ewma is None else alpha * w + (1 - alpha) * ewma
                rate, source = ewma, "window"
            elif span >= min_span and ewma is not None:
                ewma = (1 - alpha) * ewma
                rate, source = ewma, "window"
            elif span > 0 and delta > 0:
                rate = delta / span
                ewma, source = rate, "cumulative"
            eta = 0.0 if left <= 0 else (min(left / rate, cap) if rate is not None and rate > 0 else None)
            out[(key, ts)] = (rate, source, eta)
    return out


def made_up_samples(seed=7):
    """Invented progress samples: bursts, stalls, long gaps and a key that finishes."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 4, 1)
    samples = []
    for key in ("a", "b", "c"):
        t, done, total = 0.0, 0.0, 5000.0
        for _ in range(400):
            t += rnd.choice([1, 3, 7, 15, 30, 45, 200, 700])
            if rnd.random() < 0.7:
                done = min(total, done + rnd.randint(0, 40))
            samples.append((key, base + dt.timedelta(seconds=t), done, total - done))
    return samples


@pytest.mark.parametrize("chunk_seconds", [300, 3600])
def test_matches_sequential_estimator(spark, chunk_seconds):
    samples = made_up_samples()
    df = spark.createDataFrame(samples, "key string, ts timestamp_ntz, completed double, remaining double")
    got = {(r["key"], r["ts"]): (r["rate_per_second"], r["source"], r["eta_seconds"])
           for r in throughput_eta(df, ["key"], chunk_seconds=chunk_seconds).collect()}
    want = sequential(samples)
    assert set(got) == set(want)
    for k, (rate, source, eta) in want.items():
        g_rate, g_source, g_eta = got[k]
        assert g_source == source, k
        assert (g_rate is None) == (rate is None), k
        if rate is not None:
            assert g_rate == pytest.approx(rate, rel=1e-9, abs=1e-12), k
        assert (g_eta is None) == (eta is None), k
        if eta is not None:
            assert g_eta == pytest.approx(eta, rel=1e-9), k
