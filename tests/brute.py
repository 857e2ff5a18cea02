"""Plain pandas versions of the scheduled loads, written for clarity, not speed.

They rebuild the expected target of each load strategy run by run on small
inputs, independently of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd


def read(sf_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{sf_dir}/{name}.parquet")


def stg_payments(payments: pd.DataFrame, floor: bool = True) -> pd.DataFrame:
    p = payments.copy()
    p["_amt"] = p["amount"].astype("float64").fillna(float("-inf"))
    p["_st"] = p["status"].fillna("")
    p["_has_st"] = p["status"].notna()
    p = p.sort_values(["id", "batched_at", "_amt", "_has_st", "_st"], ascending=[True, False, False, False, False])
    p = p.drop_duplicates("id", keep="first")
    if floor:
        p = p[p["created"].notna() & (p["created"] > pd.Timestamp("1900-01-01"))]
    return pd.DataFrame(
        {
            "payment_id": p["id"],
            "order_id": p["orderid"],
            "payment_method": p["paymentmethod"],
            "status": p["status"],
            "amount": [None if pd.isna(a) else Decimal(int(a)) / 100 for a in p["amount"]],
            "created_at": p["created"],
        }
    )


def order_payments(stg: pd.DataFrame) -> dict:
    out: dict = {}
    for oid, status, amount in zip(stg["order_id"], stg["status"], stg["amount"]):
        key = None if pd.isna(oid) else int(oid)
        cur = out.get(key)
        if status == "success" and amount is not None:
            out[key] = (cur or Decimal(0)) + amount
        else:
            out.setdefault(key, None)
    return out


def replay(changes: pd.DataFrame, as_of) -> pd.DataFrame:
    c = changes[changes["changed_at"] <= pd.Timestamp(as_of)]
    c = c.sort_values("change_id").drop_duplicates("id", keep="last")
    c = c[c["op"].str.lower() != "delete"]
    return c[["id", "user_id", "order_date", "status"]]


def order_rows(orders: pd.DataFrame, paid: dict) -> list[dict]:
    rows = []
    for r in orders.itertuples(index=False):
        amount = paid.get(int(r.id))
        rows.append(
            {
                "order_id": int(r.id),
                "customer_id": None if pd.isna(r.user_id) else int(r.user_id),
                "order_date": None if pd.isna(r.order_date) else r.order_date,
                "status": r.status,
                "amount": amount if amount is not None else Decimal(0),
            }
        )
    return rows


def _max_date(target: list[dict]):
    dates = [r["order_date"] for r in target if r["order_date"] is not None]
    return max(dates) if dates else None


def _on_or_after(row: dict, cutoff: dt.date) -> bool:
    return row["order_date"] is not None and row["order_date"] >= cutoff


def simulate(strategy: str, changes: pd.DataFrame, paid: dict, runs: list[dt.datetime],
             begin: dt.date | None = None) -> list[dict]:
    """Target after ``runs`` of one strategy, as a list of row dicts."""
    target: list[dict] = []
    first = True
    for run in runs:
        rows = order_rows(replay(changes, run), paid)
        if strategy == "fct_merge":
            rows = [dict((k, v) for k, v in r.items() if k != "status") for r in rows
                    if r["order_date"] is not None and r["order_date"] > dt.date(1900, 1, 1)]
        if strategy == "merge_columns":
            for r in rows:
                r["updated_at"] = run
        mark = _max_date(target)
        day = run.date()
        if strategy == "microbatch":
            end = day
            start = begin if first else max(begin, end - dt.timedelta(days=3))
            days = {start + dt.timedelta(days=i) for i in range((end - start).days + 1)}
            target = [r for r in target if r["order_date"] not in days] + [
                r for r in rows if r["order_date"] in days
            ]
            first = False
            continue
        first = False
        if mark is None:
            target = list(rows)
            continue
        if strategy == "append":
            target += [r for r in rows if r["order_date"] is not None and r["order_date"] > mark]
        elif strategy in ("delete_insert", "fct_merge"):
            cutoff = mark - dt.timedelta(days=3)
            if strategy == "fct_merge":
                batch = [r for r in rows if r["order_date"] is not None and r["order_date"] > cutoff]
            else:
                batch = [r for r in rows if r["order_date"] is not None and r["order_date"] >= cutoff]
            keys = {r["order_id"] for r in batch}
            target = [r for r in target if r["order_id"] not in keys] + batch
        elif strategy == "merge_columns":
            cutoff = mark - dt.timedelta(days=3)
            batch = {r["order_id"]: r for r in rows if r["order_date"] is not None and r["order_date"] >= cutoff}
            new_target = []
            for r in target:
                b = batch.pop(r["order_id"], None)
                if b is not None:
                    r = dict(r, status=b["status"], amount=b["amount"], updated_at=b["updated_at"])
                new_target.append(r)
            target = new_target + list(batch.values())
        elif strategy == "insert_overwrite":
            cutoff = day - dt.timedelta(days=3)
            batch = [r for r in rows if r["order_date"] is not None and r["order_date"] >= cutoff]
            dates = {r["order_date"] for r in batch}
            target = [r for r in target if r["order_date"] not in dates] + batch
        elif strategy == "replace_where":
            cutoff = day - dt.timedelta(days=3)
            target = [r for r in target if not _on_or_after(r, cutoff)] + [
                r for r in rows if _on_or_after(r, cutoff)
            ]
        else:
            raise ValueError(strategy)
    return target


def payment_ingest(payments: pd.DataFrame, runs: list[dt.datetime]) -> list[dict]:
    """Staged payments after high-water-mark runs merged on payment_id."""
    target: dict = {}
    for run in runs:
        seen = stg_payments_unfiltered(payments[payments["batched_at"] < pd.Timestamp(run)])
        created = [r["created_at"] for r in target.values() if r["created_at"] is not None]
        mark = max(created) if created else None
        for r in seen:
            if r["created_at"] is None:
                continue
            cutoff = pd.Timestamp("1900-01-01") if mark is None else mark
            if r["created_at"] > cutoff:
                target[r["payment_id"]] = r
    return list(target.values())


def stg_payments_unfiltered(payments: pd.DataFrame) -> list[dict]:
    staged = stg_payments(payments, floor=False)
    rows = []
    for r in staged.itertuples(index=False):
        created = None if pd.isna(r.created_at) else r.created_at
        rows.append(
            {
                "payment_id": r.payment_id,
                "order_id": None if pd.isna(r.order_id) else int(r.order_id),
                "payment_method": r.payment_method,
                "status": r.status,
                "amount": r.amount,
                "created_at": created,
            }
        )
    return rows


def backfill(target: list[dict], changes: pd.DataFrame, paid: dict, start: dt.date, end: dt.date,
             source_as_of: dt.datetime) -> list[dict]:
    """Replace the day batches start..end of a microbatch target with the source at a time."""
    days = {start + dt.timedelta(days=i) for i in range((end - start).days + 1)}
    rows = order_rows(replay(changes, source_as_of), paid)
    return [r for r in target if r["order_date"] not in days] + [r for r in rows if r["order_date"] in days]
