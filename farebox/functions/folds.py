"""Sequential folds that run inside Spark tasks over one group of rows.

Each function gets the pandas rows of one group (from `applyInPandas`)
and applies them in order. The groups are the units whose requests can
interact, so every group is folded independently and in parallel.

The module is shipped to Python workers by value, so the jobs run whether
or not the package is installed on the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from farebox.sources.schemas import STATUSES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOGIN_TRIES = 27  # the first initial, then the next 26 code points

HIRE_FOLD = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("login", T.StringType()),
    T.StructField("traveler_id", T.LongType()), T.StructField("on_date", T.DateType()),
    T.StructField("service_name", T.StringType()), T.StructField("is_new", T.BooleanType()),
])


def fold_hires(requests: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """Hire requests of one login prefix, in order, against the logins held so far."""
    taken = set(held["login"].dropna())
    hired: set[int] = set()
    out = []
    for r in requests.sort_values(["ts", "seq"]).itertuples(index=False):
        login, is_new = None, False
        end_blocks = r.max_end is not None and not pd.isna(r.max_end) and r.on_date is not None \
            and not pd.isna(r.on_date) and r.max_end >= r.on_date
        first = r.firstname[:1] if isinstance(r.firstname, str) else ""
        code = ord(first) if first else 0
        candidates = [f"{r.prefix}_{chr(code + k)}" for k in range(LOGIN_TRIES)]
        if r.traveler_id in hired or bool(r.has_open) or end_blocks:
            outcome, reason = "rejected", "contract_not_ended"
        elif all(c in taken for c in candidates):
            outcome, reason = "rejected", "login_exhausted"
        elif r.on_date is None or pd.isna(r.on_date) or r.service_name is None:
            outcome, reason = "error", "missing_value"
        else:
            outcome, reason = "applied", None
            if isinstance(r.old_login, str):
                login = r.old_login
            else:
                login = next(c for c in candidates if c not in taken)
                is_new = True
            taken.add(login)
            hired.add(r.traveler_id)
        out.append((r.seq, outcome, reason, login, r.traveler_id, r.on_date, r.service_name, is_new))
    return pd.DataFrame(out, columns=[f.name for f in HIRE_FOLD.fields])



EMAIL_FOLD = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("traveler_id", T.LongType()),
    T.StructField("email", T.StringType()),
])

EMAIL_MAX = 128


def fold_emails(requests: pd.DataFrame, holders: pd.DataFrame) -> pd.DataFrame:
    """Email requests of one group of interacting travelers and addresses, in order."""
    email_of: dict[int, str] = {}
    held: dict[str, set[int]] = {}
    for h in holders.itertuples(index=False):
        if isinstance(h.email, str):
            email_of[h.traveler_id] = h.email
            held.setdefault(h.email, set()).add(h.traveler_id)
    out = []
    for r in requests.sort_values(["ts", "seq"]).itertuples(index=False):
        tid, new = r.traveler_id, r.email if isinstance(r.email, str) else None
        cur = email_of.get(tid)
        if new is not None and new == cur:
            outcome, reason = "noop", None
        elif new is not None and held.get(new, set()) - {tid}:
            outcome, reason = "rejected", "email_taken"
        elif new is None:
            outcome, reason = "error", "missing_email"
        elif len(new.rstrip(" ")) > EMAIL_MAX:
            outcome, reason = "error", "too_long"
        else:
            outcome, reason = "applied", None
            if cur is not None:
                held[cur].discard(tid)
            held.setdefault(new, set()).add(tid)
            email_of[tid] = new
        out.append((r.seq, outcome, reason, tid, new))
    return pd.DataFrame(out, columns=[f.name for f in EMAIL_FOLD.fields])




def login_candidates(lastname: str | None, firstname: str | None) -> list[str]:
    """The logins a new employee may get, in order of preference."""
    code = ord(firstname[0]) if firstname else 0
    return [f"{(lastname or '')[:6]}_{chr(code + k)}" for k in range(LOGIN_TRIES)]


LOGIN_FOLD = T.StructType([T.StructField("place", T.LongType()), T.StructField("free_login", T.StringType())])


def start_logins(row: dict) -> dict:
    return {"taken": set(row["logins"] or ())}


def login_step(state: dict, row: dict) -> dict:
    """The first free login for one hire; it stays free unless the hire takes it."""
    free = next((c for c in login_candidates(row["lastname"], row["firstname"]) if c not in state["taken"]), None)
    if row["takes"] and free:
        state["taken"].add(free)
    return {"free_login": free}


def fold_in_order(key: str, schema: T.StructType, start: Callable[[dict], dict], step: Callable[[dict, dict], dict]):
    """A function for `mapInArrow` over rows sorted by `key` and then in order.

    `start` makes the state of a key from its first row; `step` changes the
    state and returns what the row adds to the output. Only the state of one key
    is kept, so a key may have any number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, now, state = to_arrow_schema(schema), object(), {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row[key] != now:
                    now, state = row[key], start(row)
                out.append({"place": row["place"], **step(state, row)})
            yield pa.RecordBatch.from_pylist(out, arrow)

    return run


STAFF_FOLD = T.StructType([
    T.StructField("place", T.LongType()), T.StructField("outcome", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("login", T.StringType()), T.StructField("is_new", T.BooleanType()),
])


def start_employee(row: dict) -> dict:
    return {"open": row["has_open"], "opened": row["open_start"], "ended": row["last_end"], "login": row["held_login"], "email": row["stored_email"]}


def staff_step(state: dict, row: dict) -> dict:
    """One hire, contract end or email change of a traveler."""
    day, login, is_new, outcome, reason = row["on_date"], None, False, "applied", None
    if row["kind"] == "hire":
        if state["open"] or (day and state["ended"] and state["ended"] >= day):
            outcome, reason = "rejected", "contract_not_ended"
        elif row["free_login"] is None:
            outcome, reason = "rejected", "login_exhausted"
        elif day is None or row["service_name"] is None:
            outcome, reason = "error", "missing_value"
        else:
            is_new, login = state["login"] is None, state["login"] or row["free_login"]
            state.update(open=True, opened=day, login=login)
    elif row["kind"] == "contract_end":
        if not state["open"]:
            outcome, reason = "rejected", "no_open_contract"
        elif day is None:
            outcome = "noop"
        elif state["opened"] and day <= state["opened"]:
            outcome, reason = "error", "end_before_start"
        else:
            state.update(open=False, ended=max(day, state["ended"] or day))
    else:
        email = row["email"]
        if email is not None and email == state["email"]:
            outcome = "noop"
        elif row["taken"]:
            outcome, reason = "rejected", "email_taken"
        elif email is None:
            outcome, reason = "error", "missing_email"
        elif len(email.rstrip(" ")) > EMAIL_MAX:
            outcome, reason = "error", "too_long"
        else:
            state["email"] = email
    return {"outcome": outcome, "reason": reason, "login": login, "is_new": is_new}


SUBSCRIPTION_FOLD = T.StructType([
    T.StructField("place", T.LongType()), T.StructField("outcome", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("registered", T.ArrayType(T.StructType([
        T.StructField("offer_code", T.StringType()), T.StructField("n", T.IntegerType())]))),
])
OPEN_STATUSES = ("Pending", "Incomplete")


def start_subscriber(row: dict) -> dict:
    return {"open": row["n_open"] or 0, "offers": {o["offer_code"]: o["n"] for o in row["stored_offers"] or ()}, "subscriptions": {}}


def subscription_step(state: dict, row: dict) -> dict:
    """One application, status change or bill payment of a traveler; a payment asks for the offers registered by then."""
    subscriptions, offers = state["subscriptions"], state["offers"]
    outcome, reason, old, registered = "applied", None, None, None
    if row["kind"] == "bill_payment":
        registered = [{"offer_code": code, "n": n} for code, n in offers.items() if n]
    elif row["kind"] == "new_subscription":
        if not row["offer_known"]:
            outcome, reason = "rejected", "unknown_offer"
        elif state["open"]:
            outcome, reason = "rejected", "open_application"
        elif row["on_date"] is None:
            outcome, reason = "error", "missing_date"
        else:
            subscriptions[-1 - row["place"]] = "Incomplete"
            state["open"] += 1
    else:
        # Subscriptions of this feed go by the place of their application, below zero.
        key, new = row["subscription_id"] if row["made_at"] is None else -1 - row["made_at"], row["status"]
        known = row["made_at"] is None or key in subscriptions
        if new is not None and new not in STATUSES:
            outcome, reason = "rejected", "invalid_status"
        elif not known:
            outcome, reason = "rejected", "unknown_subscription"
        elif new is None:
            outcome, reason = "error", "missing_status"
        else:
            old = subscriptions.get(key, row["stored_status"])
            subscriptions[key] = new
            state["open"] += (new in OPEN_STATUSES) - (old in OPEN_STATUSES)
            offers[row["offer_code"]] = offers.get(row["offer_code"], 0) + (new == "Registered") - (old == "Registered")
    return {"outcome": outcome, "reason": reason, "old_status": old, "registered": registered}
