"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "ratings", "movies", "tag_genome", "businesses", "reviews", "inspections",
    "payroll", "ticket_log", "mail_messages", "diet_survey", "report_lines",
]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(round(x, 9) if isinstance(x, float) else _norm_value(x) for x in (_norm_value(y) for y in v))
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    return v


def _frame(df: pd.DataFrame, cols) -> pd.DataFrame:
    out = pd.DataFrame({c: [_norm_value(v) for v in df[c].tolist()] for c in cols})
    return out


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol=1e-6, atol=1e-9):
    assert set(spark_pdf.columns) == set(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    cols = list(spark_pdf.columns)
    a, b = _frame(spark_pdf, cols), _frame(duck_pdf, cols)
    assert len(a) == len(b), (len(a), len(b))
    floats = [c for c in cols if any(isinstance(v, float) for v in a[c]) or any(isinstance(v, float) for v in b[c])]
    keys = [c for c in cols if c not in floats]

    def sort_key(frame):
        k = frame.copy()
        for c in cols:
            if c in floats:
                k[c] = [None if v is None else round(float(v), 5) for v in k[c]]
            k[c] = k[c].map(lambda v: (v is None, str(v)))
        return frame.iloc[k.sort_values(keys + floats).index].reset_index(drop=True)

    a, b = sort_key(a), sort_key(b)
    for c in cols:
        if c in floats:
            x = np.array([np.nan if v is None else float(v) for v in a[c]])
            y = np.array([np.nan if v is None else float(v) for v in b[c]])
            assert np.allclose(x, y, rtol=rtol, atol=atol, equal_nan=True), (c, x[:5], y[:5])
        else:
            assert [str(v) for v in a[c]] == [str(v) for v in b[c]], (c, a[c].head().tolist(), b[c].head().tolist())
