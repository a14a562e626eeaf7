"""Sequential reference implementation of the booking service, used to verify the batch jobs."""

import json
import re
from collections import defaultdict
from datetime import date, timedelta

from tests.support import read_stored_rows

HOUR = timedelta(hours=1)
TEXT_FIELDS = ("flight_id", "passenger_name", "passenger_email")


def parse_int(text: str) -> int | None:
    if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def deduplicate_and_sort(rows: list[dict]) -> list[dict]:
    """Return the log rows deduplicated and sorted by ``seq``."""
    return sorted(
        {row["seq"]: row for row in rows}.values(), key=lambda row: row["seq"]
    )


def decode_body(body: str | None) -> dict | None:
    """Parse a booking request body into its fields, or return None if it is malformed."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    text = (body or "").lstrip(" \t\r\n")
    try:
        pairs, _ = json.JSONDecoder(
            object_pairs_hook=tuple, parse_constant=reject_constant
        ).raw_decode(text)
    except ValueError:
        return None
    if not text.startswith("{"):
        return None
    payload = {key.lower(): value for key, value in pairs if key.isascii()}
    fields = dict.fromkeys(TEXT_FIELDS, "") | {"seat_count": 0}
    for name, default in fields.items():
        if payload.get(name) is not None:
            if type(payload[name]) is not type(default):
                return None
            fields[name] = payload[name]
    email = payload.get("passenger_email")
    if email is not None and not re.fullmatch(r"[^@\s]+@[^@\s]+", email, re.ASCII):
        return None
    return fields if -(2**63) <= fields["seat_count"] < 2**63 else None


class SerialDesk:
    """In-memory model of the flights, seat_reservations and bookings tables."""

    def __init__(self, data_dir: str):
        self.flights = {row["id"]: row for row in read_stored_rows(data_dir, "flights")}
        self.bookings = {
            row["id"]: row for row in read_stored_rows(data_dir, "bookings")
        }
        self.holds = sorted(
            read_stored_rows(data_dir, "seat_reservations"), key=lambda row: row["id"]
        )
        self.holds_of = defaultdict(list)
        for hold in self.holds:
            self.holds_of[hold["booking_id"]].append(hold)
        self.used_ids = set(self.bookings)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "flights": list(self.flights.values()),
            "seat_reservations": self.holds,
            "bookings": list(self.bookings.values()),
        }

    def run(self, commands: list[dict], ops: tuple[str, ...]) -> list[dict]:
        """Apply the commands whose op is in ``ops`` and return the full outcome of each."""
        outcomes = []
        for command in deduplicate_and_sort(commands):
            if command["op"] in ops:
                non_null_fields = {name: command[name] or "" for name in TEXT_FIELDS}
                non_null_fields["seat_count"] = command["seat_count"] or 0
                result = getattr(self, command["op"])(command | non_null_fields)
                http_statuses = {
                    "OK": 200,
                    "NOT_SCHEDULED": 400,
                    "RESOURCE_EXHAUSTED": 409,
                }
                result["http_status"] = http_statuses.get(result["outcome"], 500)
                booking = self.bookings.get(command["booking_id"], {})
                result["booking_status"] = booking.get("status")
                outcomes.append(
                    result | {key: command[key] for key in ("seq", "op", "booking_id")}
                )
        return outcomes

    def create(self, command: dict) -> dict:
        booking_id = command["booking_id"]
        seats = command["seat_count"]
        is_duplicate_id = booking_id in self.used_ids
        self.used_ids.add(booking_id)
        flight, outcome = self.find(self.flights, command["flight_id"])
        if not flight:
            return {"outcome": outcome}
        if flight["status"] != "SCHEDULED":
            return {"outcome": "NOT_SCHEDULED"}
        too_long = any(len(command[name]) > 100 for name in TEXT_FIELDS)
        if too_long or not 0 < seats < 2**31 or flight["price"] * seats >= 2**63:
            return {"outcome": "CONSTRAINT_VIOLATION"}
        result = (
            {"outcome": "ALREADY_EXISTS"} if is_duplicate_id else self.reserve(command)
        )
        if result["outcome"] == "OK":
            result["total_price"] = flight["price"] * seats
            self.bookings[booking_id] = {
                "id": booking_id,
                **{name: command[name] for name in TEXT_FIELDS},
                "seats": seats,
                "total_price": result["total_price"],
                "status": "CONFIRMED",
                "created_at": command["ts"],
                "updated_at": command["ts"],
            }
        return result

    def cancel(self, command: dict) -> dict:
        booking = self.bookings.get(command["booking_id"], {})
        was_confirmed = booking.get("status") == "CONFIRMED"
        booking["status"] = "CANCELLED"
        return self.release(command) | {"was_confirmed": was_confirmed}

    def reserve(self, command: dict) -> dict:
        if self.active_holds(command):
            return {"outcome": "ALREADY_EXISTS"}
        flight, outcome = self.find(self.flights, command["flight_id"])
        if not flight:
            return {"outcome": outcome}
        if flight["available_seats"] < command["seat_count"]:
            return {"outcome": "RESOURCE_EXHAUSTED"}
        if command["seat_count"] < 1 or len(command["flight_id"]) > 100:
            return {"outcome": "CONSTRAINT_VIOLATION"}
        flight["available_seats"] -= command["seat_count"]
        hold = {
            "id": self.holds[-1]["id"] + 1 if self.holds else 1,
            "flight_id": command["flight_id"],
            "booking_id": str(command["booking_id"]),
            "seat_count": command["seat_count"],
            "status": "ACTIVE",
            "created_at": command["ts"],
            "expires_at": command["ts"] + HOUR,
        }
        self.holds.append(hold)
        self.holds_of[hold["booking_id"]].append(hold)
        seats_left = flight["available_seats"]
        return {
            "outcome": "OK",
            "seats_left": seats_left,
            "expire_ts": hold["expires_at"],
        }

    def release(self, command: dict) -> dict:
        if not (active_holds := self.active_holds(command)):
            return {"outcome": "NOT_FOUND"}
        for hold in self.holds_of[str(command["booking_id"])]:
            hold["status"] = "RELEASED"
        flight, _ = self.find(self.flights, active_holds[0]["flight_id"])
        if flight:
            flight["available_seats"] += active_holds[0]["seat_count"]
        return {
            "outcome": "OK",
            "hold_id": active_holds[0]["id"],
            "flight_id": active_holds[0]["flight_id"],
            "seats_returned": active_holds[0]["seat_count"],
            "seats_left": flight and flight["available_seats"],
        }

    def active_holds(self, command: dict) -> list[dict]:
        holds = self.holds_of[str(command["booking_id"])]
        return [hold for hold in holds if hold["status"] == "ACTIVE"]

    @staticmethod
    def find(table: dict, raw_id: str) -> tuple[dict | None, str]:
        if parse_int(raw_id) is None:
            return None, "INVALID_ID"
        row = table.get(parse_int(raw_id))
        return row, "OK" if row else "NOT_FOUND"


class ReferenceWebApi:
    """Web API over a ``SerialDesk``. Handlers return an outcome and response rows."""

    ROUTES = {
        "/flights": {"GET": "search_flights"},
        "/flights/([^/]+)": {"GET": "get_flight"},
        "/bookings": {"GET": "list_bookings", "POST": "create_booking"},
        "/bookings/([^/]+)": {"GET": "get_booking"},
        "/bookings/([^/]+)/cancel": {"POST": "cancel_booking"},
    }

    def __init__(self, service: SerialDesk):
        self.desk = service
        self.last_id = max(service.bookings, default=0)
        self.held_ids = {hold["booking_id"] for hold in service.holds}

    def answer(self, request: dict) -> tuple[str | None, str, list[dict]]:
        if request["http_method"] == "OPTIONS":
            return None, "OK", []
        for pattern, operations in self.ROUTES.items():
            if match := re.fullmatch(pattern, request["url_path"]):
                if not (operation := operations.get(request["http_method"])):
                    return None, "WRONG_METHOD", []
                outcome, rows = getattr(self, operation)(request, *match.groups())
                return (
                    operation,
                    outcome,
                    [dict(row) for row in rows if row and outcome == "OK"],
                )
        return None, "UNKNOWN_PATH", []

    def search_flights(self, request: dict):
        params = request["params"] or {}
        route = (params.get("origin"), params.get("destination"))
        date_str = params.get("departure_date")
        try:
            is_valid_date = (
                date_str is None or date.fromisoformat(date_str).isoformat() == date_str
            )
        except ValueError:
            is_valid_date = False
        if None in route or not is_valid_date:
            return "MALFORMED", []
        return "OK", [
            flight
            for flight in self.desk.flights.values()
            if (flight["origin"], flight["destination"]) == route
            and date_str in (None, flight["departure_date"].isoformat())
        ]

    def get_flight(self, _: dict, raw_id: str):
        flight, outcome = self.desk.find(self.desk.flights, raw_id)
        return outcome, [flight]

    def get_booking(self, _: dict, raw_id: str):
        booking, outcome = self.desk.find(self.desk.bookings, raw_id)
        return outcome, [booking]

    def list_bookings(self, request: dict):
        email = (request["params"] or {}).get("passenger_email")
        bookings = [
            row
            for row in self.desk.bookings.values()
            if row["passenger_email"] == email
        ]
        return "MALFORMED" if email is None else "OK", bookings

    def create_booking(self, request: dict):
        if not (fields := decode_body(request["body"])):
            return "MALFORMED", []
        flight, _ = self.desk.find(self.desk.flights, fields["flight_id"])
        booking_id = (
            self.next_id() if flight and flight["status"] == "SCHEDULED" else None
        )
        booking_id = request.get("next_booking_id", booking_id)
        result = self.desk.create(request | fields | {"booking_id": booking_id})
        return result["outcome"], [self.desk.bookings.get(booking_id)]

    def cancel_booking(self, _: dict, raw_id: str):
        if parse_int(raw_id) is None:
            return "INVALID_ID", []
        result = self.desk.cancel({"booking_id": parse_int(raw_id)})
        return result["outcome"], [self.desk.bookings.get(parse_int(raw_id))]

    def next_id(self) -> int:
        self.last_id += 1
        while str(self.last_id) in self.held_ids:
            self.last_id += 1
        return self.last_id
