"""Plain-Python restatements of query results, used as independent checks.

They read the Parquet tables with pandas and follow each query's definition
step by step on one machine; the tables used in tests are small.
"""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd


def table(sf_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf_dir, f"{name}.parquet"))


def complete(sf_dir: str) -> pd.DataFrame:
    df = table(sf_dir, "labelled_tweets")
    ok = df.tweet_id.notna() & df.safe_text.notna() & df.label.notna() & df.agreement.notna()
    return df[ok].reset_index(drop=True)


def quartile(sorted_values, p):
    h = p * (len(sorted_values) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (h - lo)


def length_histogram(lengths):
    v = sorted(lengths)
    n = len(v)
    lo, hi = v[0], v[-1]
    if lo == hi:
        return [(1, lo - 0.5, hi + 0.5, n)], 1
    w = (hi - lo) / (math.log2(n) + 1)
    iqr = quartile(v, 0.75) - quartile(v, 0.25)
    if iqr > 0:
        w = min(w, 2 * iqr * n ** (-1 / 3))
    k = math.ceil((hi - lo) / w)
    edges = [lo + i * (hi - lo) / k for i in range(k + 1)]
    counts = [0] * k
    for x in v:
        b = min(int(np.searchsorted(edges, x, side="right")) - 1, k - 1)
        counts[b] += 1
    return [(i + 1, edges[i], edges[i + 1], counts[i]) for i in range(k)], k


def length_density(lengths, k):
    v = np.asarray(lengths, dtype=float)
    n = len(v)
    s = v.std(ddof=1)
    h = s * n ** (-1 / 5)
    lo, hi = v.min(), v.max()
    out = []
    for j in range(200):
        x = lo + j * (hi - lo) / 199
        d = np.mean(np.exp(-((x - v) ** 2) / (2 * h * h)) / (h * math.sqrt(2 * math.pi)))
        out.append((j, x, d, d * n * (hi - lo) / k))
    return out


def md5_key(seed, tweet_id):
    return hashlib.md5(f"{seed}:{tweet_id}".encode("utf-8")).hexdigest()
