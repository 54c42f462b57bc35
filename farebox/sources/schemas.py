"""Declared schemas of the twelve transit tables.

Every table is read with one of these schemas; nothing is inferred. The
limits, required columns, rules, keys and references here are the data
contract that the quality checks enforce.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STOP = T.StructType([
    T.StructField("station_id", _L, True),
    T.StructField("position", _I, True),
])

SCHEMAS: dict[str, T.StructType] = {
    "transport_type": _schema(("code", _S), ("name", _S), ("capacity", _I), ("avg_interval", _I)),
    "fare_zone": _schema(("id", _L), ("name", _S), ("price", _D)),
    "department": _schema(("id", _L), ("name", _S), ("discount", _I)),
    "station": _schema(("id", _L), ("name", _S), ("town", _S), ("zone_id", _L), ("type_code", _S)),
    "transit_line": _schema(("code", _S), ("type_code", _S), ("stops", T.ArrayType(STOP, True))),
    "offer": _schema(("code", _S), ("name", _S), ("price", _D), ("duration_months", _I),
                     ("zone_from", _L), ("zone_to", _L)),
    "traveler": _schema(("id", _L), ("firstname", _S), ("lastname", _S), ("email", _S),
                        ("phone", _S), ("address", _S), ("town", _S), ("zipcode", _S)),
    "contract": _schema(("id", _L), ("employee_id", _L), ("login", _S), ("service_name", _S),
                        ("date_start", _DATE), ("date_end", _DATE)),
    "subscription": _schema(("id", _L), ("traveler_id", _L), ("offer_code", _S),
                            ("date_subscribed", _DATE), ("status", _S),
                            ("bank_account_provided", _B), ("proof_of_address_provided", _B)),
    "journey": _schema(("id", _L), ("traveler_id", _L), ("start_time", _TS), ("end_time", _TS),
                       ("start_station", _L), ("end_station", _L)),
    "billing": _schema(("id", _L), ("traveler_id", _L), ("month", _I), ("year", _I),
                       ("amount", _D), ("is_paid", _B), ("discount_applied", _I)),
    "change_request": _schema(("seq", _L), ("ts", _TS), ("kind", _S), ("email", _S),
                              ("subscription_id", _L), ("offer_code", _S), ("login", _S),
                              ("service_name", _S), ("status", _S), ("price", _D),
                              ("discount", _I), ("on_date", _DATE), ("year", _I), ("month", _I)),
}

TABLE_NAMES = tuple(SCHEMAS)

# Tables whose size is fixed by the network, not by traffic: safe to broadcast.
DIMENSIONS = ("transport_type", "fare_zone", "department", "station", "transit_line", "offer")

# Tables in which exact repeated rows are delivered, and the column that
# identifies a repeat.
REPEATED_BY = {"journey": "id", "change_request": "seq"}

# Required (non-nullable) columns per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "transport_type": ("code", "name", "capacity", "avg_interval"),
    "fare_zone": ("id", "name", "price"),
    "department": ("id", "name", "discount"),
    "station": ("id", "name", "town", "zone_id", "type_code"),
    "transit_line": ("code", "type_code"),
    "offer": ("code", "name", "price", "duration_months", "zone_from", "zone_to"),
    "traveler": ("id", "firstname", "lastname", "email", "phone", "address", "town", "zipcode"),
    "contract": ("id", "employee_id", "login", "service_name", "date_start"),
    "subscription": ("id", "traveler_id", "offer_code", "date_subscribed", "status"),
    "journey": ("id", "traveler_id", "start_time", "end_time", "start_station", "end_station"),
    "billing": ("id", "traveler_id", "month", "year", "amount"),
    "change_request": ("seq", "ts", "kind"),
}

# Maximum text lengths in characters; trailing spaces do not count.
LENGTHS: dict[str, dict[str, int]] = {
    "transport_type": {"code": 3, "name": 32},
    "fare_zone": {"name": 32},
    "department": {"name": 32},
    "station": {"name": 64, "town": 32, "type_code": 3},
    "transit_line": {"code": 3, "type_code": 3},
    "offer": {"code": 5, "name": 32},
    "traveler": {"firstname": 32, "lastname": 32, "email": 128, "phone": 10, "town": 32,
                 "zipcode": 5},
    "contract": {"login": 8, "service_name": 32},
    "subscription": {"offer_code": 5, "status": 32},
}

# Valid subscription statuses, exact case.
STATUSES = ("Registered", "Pending", "Incomplete")


def key_column(table: str) -> str:
    """The first column of a table, used as the row key in reports."""
    return SCHEMAS[table].fields[0].name

# Row-level rules: name -> (table, condition that must hold). A NULL result passes.
RULES: dict[str, tuple[str, str]] = {
    "capacity_positive": ("transport_type", "capacity > 0"),
    "interval_positive": ("transport_type", "avg_interval > 0"),
    "zone_price_positive": ("fare_zone", "price > 0"),
    "discount_range": ("department", "discount BETWEEN 0 AND 100"),
    "end_after_start": ("contract", "date_end IS NULL OR date_end > date_start"),
    "journey_order": ("journey", "end_time > start_time"),
    "journey_max_24h": ("journey", "end_time - start_time <= INTERVAL 24 HOURS"),
    "offer_price_positive": ("offer", "price > 0"),
    "offer_months_positive": ("offer", "duration_months > 0"),
    "offer_zone_order": ("offer", "zone_to >= zone_from"),
    "status_valid": ("subscription", "status IN ('Registered', 'Pending', 'Incomplete')"),
    "bill_month": ("billing", "month BETWEEN 1 AND 12"),
    "bill_amount": ("billing", "amount >= 0"),
    "bill_discount": ("billing", "discount_applied BETWEEN 0 AND 100"),
}

# Primary and unique keys: name -> (table, columns). Stop keys live in transit_line.stops.
KEYS: dict[str, tuple[str, tuple[str, ...]]] = {
    "transport_type.code": ("transport_type", ("code",)),
    "transport_type.name": ("transport_type", ("name",)),
    "fare_zone.id": ("fare_zone", ("id",)),
    "fare_zone.name": ("fare_zone", ("name",)),
    "department.id": ("department", ("id",)),
    "department.name": ("department", ("name",)),
    "station.id": ("station", ("id",)),
    "transit_line.code": ("transit_line", ("code",)),
    "line_stop.station": ("transit_line", ("code", "station_id")),
    "line_stop.position": ("transit_line", ("code", "position")),
    "offer.code": ("offer", ("code",)),
    "traveler.id": ("traveler", ("id",)),
    "traveler.email": ("traveler", ("email",)),
    "employee.login": ("contract", ("login",)),
    "contract.id": ("contract", ("id",)),
    "subscription.id": ("subscription", ("id",)),
    "journey.id": ("journey", ("id",)),
    "billing.id": ("billing", ("id",)),
    "billing.month": ("billing", ("traveler_id", "month", "year")),
}

# References: (table, column) -> (target table, target column).
REFERENCES: dict[tuple[str, str], tuple[str, str]] = {
    ("station", "zone_id"): ("fare_zone", "id"),
    ("station", "type_code"): ("transport_type", "code"),
    ("transit_line", "type_code"): ("transport_type", "code"),
    ("transit_line", "stops.station_id"): ("station", "id"),
    ("offer", "zone_from"): ("fare_zone", "id"),
    ("offer", "zone_to"): ("fare_zone", "id"),
    ("contract", "employee_id"): ("traveler", "id"),
    ("subscription", "traveler_id"): ("traveler", "id"),
    ("subscription", "offer_code"): ("offer", "code"),
    ("journey", "traveler_id"): ("traveler", "id"),
    ("journey", "start_station"): ("station", "id"),
    ("journey", "end_station"): ("station", "id"),
    ("billing", "traveler_id"): ("traveler", "id"),
}
