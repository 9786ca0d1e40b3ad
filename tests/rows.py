"""Factories for synthetic vendor rows, populating only the fields the tests need."""

import datetime as dt

from tests.support import month_end


def share_class(permno: int, price: float, cap: float, ret: str, volume: int) -> dict:
    """Build a January 2000 common-stock row for company 1; ``cap`` is market cap in billions."""
    return {
        "permno": permno,
        "permco": 1,
        "trade_date": "2000/01/31",
        "shrcd": 10,
        "prc": float(price),
        "shrout": int(cap * 1e6 / price),
        "ret": ret,
        "vol": volume,
        "cfacpr": 1.0,
        "cfacshr": 1.0,
    }


def make_filing(month: int, **fields: object) -> dict:
    """Build a fiscal 2000 filing for company 1; ``month`` starts at 1 for January 2000."""
    defaults = {
        "gvkey": 1,
        "lpermco": 1,
        "fyearq": 2000,
        "datadate": str(month_end(2000, month)),
    }
    return defaults | fields


def make_update_message(update_id: int, received_date: dt.date, row: dict) -> dict:
    """Build a correction message from ``row``, adding an update ID and a received timestamp."""
    received_at = dt.datetime.combine(received_date, dt.time(6), dt.UTC)
    return {"update_id": update_id, "received_at": received_at} | row
