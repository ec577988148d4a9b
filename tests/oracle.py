"""Compare a Spark result with SQL run by DuckDB over the same files."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("applications", "loan_accounts", "repayments", "score_log", "macro_series",
          "reading_arrays", "number_requests", "tree_nodes")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(df, base_dir: str, sql: str, rel: float = 1e-9, round_digits: int = 6):
    """Same columns and the same bag of rows, floats compared with tolerance."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))

    def sort_key(row):
        out = []
        for x in row:
            if isinstance(x, float):
                x = round(x, round_digits)
            out.append((x is None, str(x)))
        return out

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, bad[:5]
