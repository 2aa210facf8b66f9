"""Comparing a Spark result with a DuckDB result of the same question, as multisets."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["fire_events", "fire_trucks_location", "fire_event_lines", "truck_report_lines", "sensor_series"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys[c] = s.round(6).astype(str)
        else:
            keys[c] = s.astype(str)
    return keys


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    order_g = _sort_key(got).sort_values(list(got.columns)).index
    order_e = _sort_key(expected).sort_values(list(expected.columns)).index
    g, e = got.loc[order_g].reset_index(drop=True), expected.loc[order_e].reset_index(drop=True)
    for c in g.columns:
        gs, es = g[c], e[c]
        if pd.api.types.is_float_dtype(gs) or pd.api.types.is_float_dtype(es):
            a, b = gs.astype(float).to_numpy(), es.astype(float).to_numpy()
            ok = np.isclose(a, b, rtol=rtol, atol=atol) | (np.isnan(a) & np.isnan(b))
        elif pd.api.types.is_datetime64_any_dtype(gs) or pd.api.types.is_datetime64_any_dtype(es):
            a, b = pd.to_datetime(gs), pd.to_datetime(es)
            ok = ((a == b) | (a.isna() & b.isna())).to_numpy()
        else:
            a, b = gs.astype(object), es.astype(object)
            ok = np.array([(x == y) or (pd.isna(x) and pd.isna(y)) for x, y in zip(a, b)])
        bad = np.flatnonzero(~ok)
        assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {g.iloc[bad[0]].to_dict()} vs " \
                              f"{e.iloc[bad[0]].to_dict()}"
