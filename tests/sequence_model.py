"""A plain-Python model of the whole request feed: all kinds in one order, one request at a time."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from feed_model import STATUSES, load, numeric

AS_OF = dt.date(2024, 4, 1)


class Company:
    """All tables as dicts by id, changed in place by `apply`."""

    def __init__(self, path: str):
        self.travelers = {r["id"]: r for r in load(path, "traveler")}
        self.subscriptions = {r["id"]: r for r in load(path, "subscription")}
        self.offers = {r["code"]: r for r in load(path, "offer")}
        self.departments = {r["name"]: r for r in load(path, "department")}
        self.contracts = {r["id"]: r for r in load(path, "contract")}
        self.bills = {r["id"]: r for r in load(path, "billing")}
        self.trips = collections.defaultdict(set)
        for j in load(path, "journey"):
            self.trips[j["traveler_id"], j["start_time"].year, j["start_time"].month].add(j["id"])
        self.feed = sorted({r["seq"]: r for r in load(path, "change_request")}.values(), key=lambda r: (r["ts"], r["seq"]))
        self.price_log, self.status_log, self.made = [], [], []

    def holder(self, email: str | None) -> int | None:
        ids = [i for i, t in self.travelers.items() if t["email"] is not None and t["email"] == email]
        return ids[0] if len(ids) == 1 else None

    def amount(self, who: int, year: int, month: int) -> tuple[Decimal, int | None]:
        held = [self.offers[s["offer_code"]]["price"] for s in self.subscriptions.values()
                if s["traveler_id"] == who and s["status"] == "Registered" and s["offer_code"] in self.offers]
        first = dt.date(year, month, 1)
        covering = [c for c in self.contracts.values() if c["employee_id"] == who and c["service_name"] in self.departments
                    and c["date_start"] <= first and (c["date_end"] is None or c["date_end"] >= first)]
        best = max(covering, key=lambda c: (c["date_start"], c["id"]), default=None)
        discount = best and self.departments[best["service_name"]]["discount"]
        total = 10 * len(self.trips[who, year, month]) + (numeric(sum(held)) if held else 0)
        return (Decimal(total) * (100 - (discount or 0)) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), discount

    def bill(self, who: int, year: int, month: int, amount: Decimal, discount: int | None, paid: bool) -> None:
        new = max(self.bills, default=0) + 1
        self.bills[new] = {"id": new, "traveler_id": who, "year": year, "month": month, "amount": float(amount), "is_paid": paid, "discount_applied": discount}
        self.made.append(new)

    def apply(self, r: dict, as_of: dt.date = AS_OF) -> tuple:
        """(traveler, outcome, reason) of one request."""
        kind = r["kind"]
        if kind == "offer_price":
            price, offer = r["price"], self.offers.get(r["offer_code"])
            if price is not None and price <= 0:
                return None, "rejected", "bad_price"
            if offer is None:
                return None, "rejected", "unknown_offer"
            if price is None or numeric(price) >= 100_000_000:
                return None, "error", "missing_price" if price is None else "log_overflow"
            if offer["price"] != price:
                self.price_log.append((r["seq"], r["offer_code"], numeric(offer["price"]), numeric(price)))
            offer["price"] = price
            return None, "applied", None
        if kind == "service_discount":
            if r["discount"] is not None and not 0 <= r["discount"] <= 100:
                return None, "rejected", "bad_discount"
            if r["service_name"] not in self.departments:
                return None, "rejected", "unknown_service"
            if r["discount"] is None:
                return None, "error", "missing_discount"
            self.departments[r["service_name"]]["discount"] = r["discount"]
            return None, "applied", None
        if kind == "subscription_status":
            s = self.subscriptions.get(r["subscription_id"])
            who, status = s and s["traveler_id"], r["status"]
            if status is not None and status not in STATUSES:
                return who, "rejected", "invalid_status"
            if s is None:
                return None, "rejected", "unknown_subscription"
            if status is None:
                return who, "error", "missing_status"
            if s["status"] != status:
                self.status_log.append((r["seq"], self.travelers.get(who, {}).get("email"), s["offer_code"], s["status"], status))
            s["status"] = status
            return who, "applied", None
        if kind == "employee_email":
            owners = {c["employee_id"] for c in self.contracts.values() if c["login"] == r["login"]}
            if len(owners) != 1:
                return None, "rejected", "unknown_login"
            (who,), email = owners, r["email"]
            if email is not None and email == self.travelers[who]["email"]:
                return who, "noop", None
            if email is not None and any(t["email"] == email for i, t in self.travelers.items() if i != who):
                return who, "rejected", "email_taken"
            if email is None or len(email.rstrip(" ")) > 128:
                return who, "error", "missing_email" if email is None else "too_long"
            self.travelers[who]["email"] = email
            return who, "applied", None
        if kind not in ("hire", "contract_end", "new_subscription", "bill_payment"):
            return None, "rejected", "unknown_kind"
        who = self.holder(r["email"])
        if who is None:
            return None, "rejected", "unknown_traveler"
        return who, *getattr(self, kind)(r, who, as_of)

    def hire(self, r: dict, who: int, as_of: dt.date) -> tuple:
        mine = [c for _, c in sorted(self.contracts.items()) if c["employee_id"] == who]
        if any(c["date_end"] is None or (r["on_date"] and c["date_end"] >= r["on_date"]) for c in mine):
            return "rejected", "contract_not_ended"
        person, held = self.travelers[who], {c["login"] for c in self.contracts.values()}
        code = ord(person["firstname"][0]) if person["firstname"] else 0
        free = [c for c in (f"{person['lastname'][:6]}_{chr(code + k)}" for k in range(27)) if c not in held]
        if not free:
            return "rejected", "login_exhausted"
        if r["on_date"] is None or r["service_name"] is None:
            return "error", "missing_value"
        new = max(self.contracts) + 1
        self.contracts[new] = {"id": new, "employee_id": who, "login": mine[0]["login"] if mine else free[0], "service_name": r["service_name"],
                               "date_start": r["on_date"], "date_end": None}
        return "applied", None

    def contract_end(self, r: dict, who: int, as_of: dt.date) -> tuple:
        opened = [c for c in self.contracts.values() if c["employee_id"] == who and c["date_end"] is None]
        if not opened:
            return "rejected", "no_open_contract"
        if r["on_date"] is None:
            return "noop", None
        if any(r["on_date"] <= c["date_start"] for c in opened):
            return "error", "end_before_start"
        for c in opened:
            c["date_end"] = r["on_date"]
        return "applied", None

    def new_subscription(self, r: dict, who: int, as_of: dt.date) -> tuple:
        if r["offer_code"] not in self.offers:
            return "rejected", "unknown_offer"
        if any(s["traveler_id"] == who and s["status"] in ("Pending", "Incomplete") for s in self.subscriptions.values()):
            return "rejected", "open_application"
        if r["on_date"] is None:
            return "error", "missing_date"
        new = max(self.subscriptions, default=0) + 1
        self.subscriptions[new] = {"id": new, "traveler_id": who, "offer_code": r["offer_code"], "date_subscribed": r["on_date"], "status": "Incomplete",
                                   "bank_account_provided": False, "proof_of_address_provided": False}
        return "applied", None

    def bill_payment(self, r: dict, who: int, as_of: dt.date) -> tuple:
        year, month = r["year"], r["month"]
        bill = next((b for _, b in sorted(self.bills.items()) if (b["traveler_id"], b["year"], b["month"]) == (who, year, month)), None)
        if bill is None:
            if year is not None and (year > as_of.year or (year == as_of.year and month is not None and month >= as_of.month)):
                return "rejected", "unfinished_month"
            if year is None or month is None:
                return "noop", "no_bill"
            if not 1 <= month <= 12:
                return "error", "bad_month"
            amount, discount = self.amount(who, year, month)
            if amount == 0:
                return "noop", "no_bill"
            self.bill(who, year, month, amount, discount, True)
            return "applied", None
        if bill["amount"] == 0:
            return "rejected", "zero_bill"
        paid, bill["is_paid"] = bill["is_paid"], True
        return ("noop" if paid else "applied"), None
