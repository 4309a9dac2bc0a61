import math
import os
import sys

import duckdb
import numpy as np
import pandas as pd
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from cosmoslab.session import build_session

TABLES = ["dm_particles", "gas_cells", "halos", "subhalos", "tree_nodes", "snap_files",
          "snap_headers", "grid_texts", "palettes"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if hasattr(df[c].dtype, "tz") and df[c].dtype.tz is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if str(df[c].dtype) in ("Int64", "Int32", "Int16", "Int8", "boolean"):
            df[c] = df[c].astype("object")
        if df[c].map(lambda x: isinstance(x, (list, np.ndarray))).any():
            df[c] = df[c].map(lambda x: None if x is None else str(list(map(float, x))))
    return df


def _same(x, y, rel):
    if pd.isna(x) and pd.isna(y):
        return True
    if pd.isna(x) or pd.isna(y):
        return False
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12)
    return x == y


def assert_frames_match(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-6):
    """Same columns and the same rows in any order (floats within ``rel``)."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    a, b = _norm(a), _norm(b)
    key = list(a.columns)
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    b = b.sort_values(key, na_position="first").reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for r in range(len(a)):
        for c in range(len(key)):
            assert _same(a.iat[r, c], b.iat[r, c], rel), (key[c], a.iloc[r].to_dict(), b.iloc[r].to_dict())
