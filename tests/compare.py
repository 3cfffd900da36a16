"""Order-insensitive comparison of result frames, with a float tolerance."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        s = pdf[c]
        if s.dtype.kind == "M":
            pdf[c] = s.astype("datetime64[us]")
        elif s.dtype == object and any(isinstance(v, datetime.date) for v in s.dropna()[:5]):
            pdf[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype.kind in "iub" or str(s.dtype) in ("Int64", "boolean"):
            pdf[c] = s.astype("float64")
        elif s.dtype == object and any(isinstance(v, (list, np.ndarray)) for v in s.dropna()[:5]):
            pdf[c] = s.map(tuple, na_action="ignore")
    return pdf


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order: exact columns first, floats (rounded only for ordering) last."""
    floats = [c for c in pdf.columns if pdf[c].dtype.kind == "f"]
    exact = [c for c in pdf.columns if c not in floats]
    keys = pdf[exact + floats].copy()
    for c in floats:
        keys[c] = keys[c].round(4)
    order = keys.sort_values(exact + floats, na_position="first", kind="mergesort").index
    return pdf.loc[order].reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    pd.testing.assert_frame_equal(
        _sorted(_normalise(got)), _sorted(_normalise(expected)), check_dtype=False, check_exact=False, atol=1e-9, rtol=1e-7
    )
