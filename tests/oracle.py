"""Run reference SQL in DuckDB over the Parquet tables and compare with a DataFrame."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("labelled_tweets", "score_requests", "eval_logits", "train_log", "wordpiece_vocab", "stop_words",
          "synonym_groups", "hashtag_exclusions", "scorer_weights", "embeddings")


def duckdb_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def row_key(row):
    return tuple((v is None, repr(v)) for v in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=row_key)


def assert_same_rows(df, sql: str, sf_dir: str) -> None:
    cols, expected = duckdb_rows(sql, sf_dir)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    got_c, exp_c = canonical(got), canonical(expected)
    assert len(got_c) == len(exp_c), (len(got_c), len(exp_c))
    for g, e in zip(got_c, exp_c):
        assert g == e, (g, e)
