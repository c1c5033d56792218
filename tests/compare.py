"""Order-insensitive comparison of result rows, exact for decimals and text."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("board_holidays", "rate_boards", "currency_dim", "rate_facts", "rate_payloads")


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else value)
    if value is None:
        return ("n", None)
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("v", value)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, f"{v:.6g}"))
        else:
            out.append((kind, str(v)))
    return out


def assert_same_rows(actual: list, expected: list, rel_tol: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Assert two row lists hold the same rows; doubles compare within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, ((ka, va), (ke, ve)) in enumerate(zip(ra, re_)):
            if ka == "f" or ke == "f":
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i} col {j}: {va} != {ve}\n{ra}\n{re_}"
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel_tol, abs_tol=abs_tol), (
                        f"row {i} col {j}: {va} != {ve}\n{ra}\n{re_}"
                    )
            else:
                assert (ka, va) == (ke, ve), f"row {i} col {j}: {va!r} != {ve!r}\n{ra}\n{re_}"
