"""Sample tables and result comparison for the report tests: multisets of rows, floats within a tolerance."""

import datetime as dt
import math
import os

import duckdb


def data_dir(name: str) -> str:
    """Folder of one sample of the input tables under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(sql: str, base_dir: str, tables=("sessions", "leads", "vk_ads", "ya_ads", "lead_updates")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return float("nan") if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v)
                 for v in (_norm(x) for x in row))


def _same(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def diff_rows(got, want, ordered=False, tol=1e-9, limit=5):
    """Empty list when equal, else a few readable differences."""
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    g = list(got) if ordered else sorted(got, key=_key)
    w = list(want) if ordered else sorted(want, key=_key)
    out = []
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b) or not all(_same(x, y, tol) for x, y in zip(a, b)):
            out.append(f"row {i}: {a} != {b}")
            if len(out) >= limit:
                break
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
