"""A plain-Python model of the request feed, applied one request at a time.

Used only by the tests: it states the sequential rules directly, so the
set-based Spark operators can be compared with it row by row.
"""

from __future__ import annotations

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import duckdb

STATUSES = ("Registered", "Pending", "Incomplete")


def load(path: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{path}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def feed(path: str, kind: str) -> list[dict]:
    seen, out = set(), []
    for r in load(path, "change_request"):
        if r["kind"] == kind and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return sorted(out, key=lambda r: (r["ts"], r["seq"]))


def emails(travelers: list[dict]) -> dict[str, int]:
    count = collections.Counter(t["email"] for t in travelers if t["email"] is not None)
    return {t["email"]: t["id"] for t in travelers if t["email"] is not None and count[t["email"]] == 1}


def numeric(x: float, scale: int = 2) -> Decimal:
    return Decimal(f"{x:.14e}").quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def status_model(path: str):
    subs = {s["id"]: s for s in load(path, "subscription")}
    emails_by_traveler = {t["id"]: t["email"] for t in load(path, "traveler")}
    cur = {k: v["status"] for k, v in subs.items()}
    out, log = {}, []
    for r in feed(path, "subscription_status"):
        st, sid = r["status"], r["subscription_id"]
        if st is not None and st not in STATUSES:
            out[r["seq"]] = ("rejected", "invalid_status")
        elif sid not in subs:
            out[r["seq"]] = ("rejected", "unknown_subscription")
        elif st is None:
            out[r["seq"]] = ("error", "missing_status")
        else:
            out[r["seq"]] = ("applied", None)
            if cur[sid] != st:
                log.append((r["seq"], emails_by_traveler.get(subs[sid]["traveler_id"]), subs[sid]["offer_code"],
                            r["ts"], cur[sid], st))
            cur[sid] = st
    return out, log, cur


def price_model(path: str):
    offers = {o["code"]: o["price"] for o in load(path, "offer")}
    out, log = {}, []
    for r in feed(path, "offer_price"):
        p, code = r["price"], r["offer_code"]
        if p is not None and p <= 0:
            out[r["seq"]] = ("rejected", "bad_price")
        elif code not in offers:
            out[r["seq"]] = ("rejected", "unknown_offer")
        elif p is None:
            out[r["seq"]] = ("error", "missing_price")
        elif numeric(p) >= 100_000_000:
            out[r["seq"]] = ("error", "log_overflow")
        else:
            out[r["seq"]] = ("applied", None)
            if offers[code] != p:
                log.append((r["seq"], code, r["ts"], numeric(offers[code]), numeric(p)))
            offers[code] = p
    return out, log, offers


def discount_model(path: str):
    depts = {d["name"]: d["discount"] for d in load(path, "department")}
    out = {}
    for r in feed(path, "service_discount"):
        d, name = r["discount"], r["service_name"]
        if d is not None and not 0 <= d <= 100:
            out[r["seq"]] = ("rejected", "bad_discount")
        elif name not in depts:
            out[r["seq"]] = ("rejected", "unknown_service")
        elif d is None:
            out[r["seq"]] = ("error", "missing_discount")
        else:
            out[r["seq"]] = ("applied", None)
            depts[name] = d
    return out, depts


def close_model(path: str):
    resolve = emails(load(path, "traveler"))
    contracts = load(path, "contract")
    out = {}
    for r in feed(path, "contract_end"):
        tid = resolve.get(r["email"])
        opened = [c for c in contracts if c["employee_id"] == tid and c["date_end"] is None]
        if tid is None:
            out[r["seq"]] = ("rejected", "unknown_traveler")
        elif not opened:
            out[r["seq"]] = ("rejected", "no_open_contract")
        elif r["on_date"] is None:
            out[r["seq"]] = ("noop", None)
        elif any(r["on_date"] <= c["date_start"] for c in opened):
            out[r["seq"]] = ("error", "end_before_start")
        else:
            out[r["seq"]] = ("applied", None)
            for c in opened:
                c["date_end"] = r["on_date"]
    return out, contracts


def new_subscription_model(path: str):
    resolve = emails(load(path, "traveler"))
    offers = {o["code"] for o in load(path, "offer")}
    open_app = {s["traveler_id"] for s in load(path, "subscription") if s["status"] in ("Pending", "Incomplete")}
    out = {}
    for r in feed(path, "new_subscription"):
        tid = resolve.get(r["email"])
        if tid is None:
            out[r["seq"]] = ("rejected", "unknown_traveler")
        elif r["offer_code"] not in offers:
            out[r["seq"]] = ("rejected", "unknown_offer")
        elif tid in open_app:
            out[r["seq"]] = ("rejected", "open_application")
        elif r["on_date"] is None:
            out[r["seq"]] = ("error", "missing_date")
        else:
            out[r["seq"]] = ("applied", None)
            open_app.add(tid)
    return out


def bill_amount(path: str, traveler_id: int, year: int, month: int) -> tuple[Decimal, int | None]:
    con = duckdb.connect()
    d1 = dt.date(year, month, 1)
    n = con.execute(f"SELECT count(DISTINCT id) FROM read_parquet('{path}/journey.parquet') WHERE traveler_id = ? "
                    "AND year(start_time) = ? AND month(start_time) = ?", [traveler_id, year, month]).fetchone()[0]
    s = con.execute(f"SELECT sum(o.price) FROM read_parquet('{path}/subscription.parquet') s JOIN "
                    f"read_parquet('{path}/offer.parquet') o ON o.code = s.offer_code "
                    "WHERE s.traveler_id = ? AND s.status = 'Registered'", [traveler_id]).fetchone()[0]
    d = con.execute(f"SELECT d.discount FROM read_parquet('{path}/contract.parquet') c JOIN "
                    f"read_parquet('{path}/department.parquet') d ON d.name = c.service_name "
                    "WHERE c.employee_id = ? AND c.date_start <= ? AND (c.date_end IS NULL OR c.date_end >= ?) "
                    "ORDER BY c.date_start DESC, c.id DESC LIMIT 1", [traveler_id, d1, d1]).fetchone()
    disc = d[0] if d else None
    total = Decimal(n * 10) + (numeric(s) if s is not None else Decimal(0))
    amount = (total * (100 - (disc or 0)) / Decimal(100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return amount, disc


def settle_model(path: str, as_of: dt.date = dt.date(2024, 4, 1)):
    resolve = emails(load(path, "traveler"))
    bills = {}
    for b in sorted(load(path, "billing"), key=lambda b: b["id"]):
        bills.setdefault((b["traveler_id"], b["year"], b["month"]), b)
    out = {}
    for r in feed(path, "bill_payment"):
        tid = resolve.get(r["email"])
        key = (tid, r["year"], r["month"])
        if tid is None:
            out[r["seq"]] = ("rejected", "unknown_traveler")
            continue
        b = bills.get(key)
        if b is None:
            if r["year"] is not None and r["month"] is not None and \
                    r["year"] * 12 + r["month"] >= as_of.year * 12 + as_of.month:
                out[r["seq"]] = ("rejected", "unfinished_month")
            elif r["year"] is None or r["month"] is None:
                out[r["seq"]] = ("rejected", "unfinished_month") if r["year"] is not None and r["year"] > as_of.year else ("noop", "no_bill")
            elif not 1 <= r["month"] <= 12:
                out[r["seq"]] = ("error", "bad_month")
            else:
                amount, _ = bill_amount(path, tid, r["year"], r["month"])
                if amount == 0:
                    out[r["seq"]] = ("noop", "no_bill")
                else:
                    out[r["seq"]] = ("applied", None)
                    bills[key] = {"amount": float(amount), "is_paid": True}
        elif b["amount"] == 0:
            out[r["seq"]] = ("rejected", "zero_bill")
        elif b["is_paid"]:
            out[r["seq"]] = ("noop", None)
        else:
            out[r["seq"]] = ("applied", None)
            b["is_paid"] = True
    return out


def hire_model(path: str):
    travelers = load(path, "traveler")
    resolve = emails(travelers)
    person = {t["id"]: t for t in travelers}
    contracts = load(path, "contract")
    held = {c["login"] for c in contracts}
    login_of = {}
    for c in sorted(contracts, key=lambda c: c["login"]):
        login_of.setdefault(c["employee_id"], c["login"])
    out = {}
    for r in feed(path, "hire"):
        tid = resolve.get(r["email"])
        if tid is None:
            out[r["seq"]] = ("rejected", "unknown_traveler", None)
            continue
        mine = [c for c in contracts if c["employee_id"] == tid]
        if any(c["date_end"] is None or (r["on_date"] is not None and c["date_end"] >= r["on_date"]) for c in mine):
            out[r["seq"]] = ("rejected", "contract_not_ended", None)
            continue
        p = person[tid]
        code = ord(p["firstname"][0]) if p["firstname"] else 0
        cands = [f"{p['lastname'][:6]}_{chr(code + k)}" for k in range(27)]
        if all(c in held for c in cands):
            out[r["seq"]] = ("rejected", "login_exhausted", None)
        elif r["on_date"] is None or r["service_name"] is None:
            out[r["seq"]] = ("error", "missing_value", None)
        else:
            login = login_of.get(tid) or next(c for c in cands if c not in held)
            held.add(login)
            login_of[tid] = login
            contracts.append({"employee_id": tid, "date_end": None, "login": login})
            out[r["seq"]] = ("applied", None, login)
    return out


def email_model(path: str):
    travelers = load(path, "traveler")
    email_of = {t["id"]: t["email"] for t in travelers}
    by_login = collections.defaultdict(set)
    for c in load(path, "contract"):
        by_login[c["login"]].add(c["employee_id"])
    out = {}
    for r in feed(path, "employee_email"):
        emp = by_login.get(r["login"], set())
        if len(emp) != 1:
            out[r["seq"]] = ("rejected", "unknown_login")
            continue
        (tid,) = emp
        new = r["email"]
        if new is not None and new == email_of.get(tid):
            out[r["seq"]] = ("noop", None)
        elif new is not None and any(e == new and k != tid for k, e in email_of.items()):
            out[r["seq"]] = ("rejected", "email_taken")
        elif new is None:
            out[r["seq"]] = ("error", "missing_email")
        elif len(new.rstrip(" ")) > 128:
            out[r["seq"]] = ("error", "too_long")
        else:
            out[r["seq"]] = ("applied", None)
            email_of[tid] = new
    return out, email_of
