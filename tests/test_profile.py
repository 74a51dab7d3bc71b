"""Profiles and type inference against a pandas reading of the same files (pandas keeps file order)."""

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pytest

from lapsewatch.sources import profile as P

MONTHS = {m: i + 1 for i, m in enumerate("jan feb mar apr may jun jul aug sep oct nov dec".split())}


def parse(s, month_first=False):
    if s is None:
        return None
    s = s.strip(" ")

    def mk(y, m, d):
        try:
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", s)
    if m:
        return mk(*m.groups())
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
    if m:
        a, b, y = m.groups()
        return mk(y, b, a) or (mk(y, a, b) if month_first else None)
    m = re.fullmatch(r"(\d{2})-([A-Za-z]{3})-(\d{2})", s)
    if m and m.group(2).lower() in MONTHS:
        return mk(2000 + int(m.group(3)), MONTHS[m.group(2).lower()], m.group(1))
    return None


def distinct(s):
    nn = s.dropna()
    if s.dtype == object:
        return nn.astype(str).nunique()
    return nn.nunique()


def is_temporal(s):
    nn = s.dropna()
    return pd.api.types.is_datetime64_any_dtype(s) or (len(nn) > 0 and isinstance(nn.iloc[0], dt.date))


def first_parse(s):
    nn = s.dropna()
    return s.dtype == object and len(nn) > 0 and all(parse(v) is not None for v in nn.iloc[:20])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_column_profile(spark, folder):
    got = {(r.source, r.column): (r.rows, r.null_count, r.distinct_count, r.semantic) for r in P.column_profile(spark, folder).collect()}
    for src in P.ALL_SOURCES:
        df = pd.read_parquet(f"{folder}/{src}.parquet")
        for c in df.columns:
            s, n = df[c], len(df)
            d = distinct(s)
            if pd.api.types.is_numeric_dtype(s):
                sem = "numeric"
            elif is_temporal(s) or first_parse(s):
                sem = "datetime"
            elif s.isna().all():
                sem = "text"
            elif d / n < 0.05 and d < 50:
                sem = "categorical"
            else:
                sem = "text"
            assert got[(src, c)] == (n, int(s.isna().sum()), d, sem), (src, c)


def upload_type(s, is_null_word, is_date):
    """Type of a text column: rows with a null word do not count as dates or otherwise."""
    values = [v for v in s.dropna() if not is_null_word(v)]
    dates = [is_date(v) for v in values]
    if not values:
        return "text"
    if all(dates):
        return "datetime"
    if len(values) > 20 and all(dates[:20]):
        return "text"
    d = distinct(s)
    return "categorical" if d / len(s) < 0.05 and d < 50 else "text"


def test_upload_and_analysis_types(spark, folder):
    up = {(r.source, r.column): r.semantic for r in P.upload_type_inference(spark, folder).collect()}
    for src in P.UPLOAD_SOURCES:
        df = pd.read_parquet(f"{folder}/{src}.parquet")
        for c in df.columns:
            s = df[c]
            if pd.api.types.is_numeric_dtype(s):
                want = "numeric"
            elif is_temporal(s):
                want = "datetime"
            else:
                want = upload_type(s, lambda v: v.strip(" ").lower() in ("", "na", "n/a", "null"), lambda v: parse(v, True) is not None)
            assert up[(src, c)] == want, (src, c)
    an = {r.column: r.dtype for r in P.analysis_type_inference(spark, folder).collect()}
    df = pd.read_parquet(f"{folder}/invoice_lines.parquet").drop(columns=["dealer_id"])
    for c in df.columns:
        s, n = df[c], len(df)
        d = distinct(s)
        numeric = pd.api.types.is_numeric_dtype(s)
        if numeric and d < 10 and d / n < 0.001:
            want = "categorical"
        elif numeric:
            want = "numeric"
        elif is_temporal(s) or first_parse(s):
            want = "datetime"
        elif d / n > 0.5 and d > 100:
            want = "text"
        else:
            want = "categorical"
        assert an[c] == want, c


def test_counter_detection(spark, folder):
    got = {(r.source, r.column): r for r in P.auto_increment_detection(spark, folder).collect()}
    for src in P.COUNTER_SOURCES:
        df = pd.read_parquet(f"{folder}/{src}.parquet")
        for c in df.columns:
            if not pd.api.types.is_integer_dtype(df[c]):
                continue
            nn = df[c].dropna()
            vals = nn.drop_duplicates(keep="first").to_numpy()
            share = float(np.mean(np.diff(vals) > 0)) if len(vals) >= 2 else None
            r = got[(src, c)]
            assert r.n_values == len(vals)
            assert (r.positive_share is None) == (share is None)
            if share is not None:
                assert abs(r.positive_share - share) < 1e-12
            assert r.is_counter == bool(len(nn) >= 10 and len(vals) >= 10 and share is not None and share > 0.9)


def test_approximate_profile_and_quantiles(spark, folder):
    df = pd.read_parquet(f"{folder}/invoice_lines.parquet")
    for r in P.approx_column_profile(spark, folder).collect():
        s = df[r.column]
        exact = distinct(s)
        assert r.rows == len(df) and r.null_count == int(s.isna().sum())
        if exact < 100:
            assert r.approx_distinct == exact, r.column
        else:
            assert abs(r.approx_distinct - exact) <= 0.10 * exact, r.column
    for r in P.approx_numeric_quantiles(spark, folder).collect():
        v = np.sort(df[r.field].dropna().to_numpy(dtype=float))
        n = len(v)
        assert r.n == n
        lo = np.searchsorted(v, r.value, side="left") + 1
        hi = np.searchsorted(v, r.value, side="right")
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1, (r.field, r.q)
