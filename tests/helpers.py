"""Comparison helpers for tests: multisets of rows with NaN, float and time handling."""

from __future__ import annotations

import collections
import datetime
import math


def _norm(x, digits=9):
    if isinstance(x, float):
        if math.isnan(x):
            return "NaN"
        return round(x, digits) + 0.0
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, (list, tuple)):
        return tuple(_norm(v, digits) for v in x)
    return x


def rows_of(records, digits=9):
    return collections.Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same_rows(got, expected, digits=9):
    g, e = rows_of(got, digits), rows_of(expected, digits)
    if g != e:
        only_g = list((g - e).items())[:5]
        only_e = list((e - g).items())[:5]
        raise AssertionError(f"rows differ ({sum(g.values())} vs {sum(e.values())}): "
                             f"only in result {only_g}; only in expected {only_e}")
