"""Small edge-case versions of all tables. All values are synthetic test data.

Values are sampled from small pools of business-rule boundary values, so ties, duplicates, nulls
and near misses are common, and the data is skewed toward a few hot keys.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

NOW = datetime(2025, 4, 1, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

AIRPORTS = ["HUB", "HUB", "HUB", "AAA", "BBB", "CCC", "DDD", "EEE", "aaa", "Ж😀"]
FLIGHT_STATUSES = ["SCHEDULED"] * 7 + ["DEPARTED", "CANCELLED", "COMPLETED"]
SEAT_COUNTS = [1, 1, 2, 3, 5] * 4 + [0, -1, INT_MAX]
NAMES = ["Ann", "Ann", "Ann", "", ' "Bo"\n\\  ', "😀" * 100]
EMAILS = ["desk@agency.test"] * 3 + ["Desk@agency.test", "é@x.test", "é@x.test", ""]
CHANNELS = ["push"] * 4 + ["email"] * 3 + ["sms", "sms", "SMS", "voice"]
KINDS = ["transactional", "service", "marketing"] * 4 + ["Marketing", None]


class EdgeCaseTableGenerator:
    """Generate random tables that satisfy only the schema constraints."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list[dict]]:
        flights = [self.flight(i) for i in range(-1, 70)]
        return {
            "flights": flights,
            "seat_reservations": [self.hold(3 * i) for i in range(120)],
            "bookings": [self.booking(i) for i in range(1, 90) if i % 9],
            "schedule_feed": [self.feed_line(7 * i, flights) for i in range(150)],
            "booking_commands": self.log(self.command, 500),
            "api_requests": self.log(self.request, 500),
            "call_attempts": self.log(self.call_attempt, 500),
            "notifications": self.log(self.notification, 220),
            "preference_changes": self.log(self.preference_change, 50),
            "delivery_commands": self.log(self.delivery_command, 450),
            "delivery_results": [self.delivery_result(3 * i) for i in range(650)],
            "market_events": self.log(self.market_event, 400),
            "session_requests": self.log(self.session_request, 400),
        }

    def log(self, make_row, count: int) -> list[dict]:
        """Generate shuffled rows with some exact duplicates and one heavily duplicated row."""
        rows = [make_row(3 * i - 6) for i in range(count)]
        rows += self.random.sample(rows, count // 10) + [rows[count // 2]] * (
            count // 5
        )
        self.random.shuffle(rows)
        return rows

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else value

    def hot(self, hot_key: int, keys: range) -> int:
        return hot_key if self.random.random() < 1 / 3 else self.pick(keys)

    def near(self, base: datetime, step: timedelta, num_steps: int) -> datetime:
        """Return ``base`` plus a random multiple of ``step``, sometimes off by one microsecond."""
        return (
            base
            + step * self.random.randrange(num_steps)
            + TICK * self.pick([0, 0, 0, 0, 1, -1])
        )

    def id_text(self, value: int) -> str:
        valid_variants = [f"0{value}", f"+{value}", f" {value} ", f"{value:0120d}"]
        invalid_variants = [
            "",
            "abc",
            f"{value}.0",
            f"{value}\n",
            f"\t{value}",
            "４２",
            str(LONG_MAX + 1),
        ]
        return self.pick(
            [str(value)] * 30 + valid_variants * 2 + invalid_variants + ["999"]
        )

    def flight_id(self) -> str:
        return self.id_text(self.hot(1, range(-1, 12)))

    def flight(self, flight_id: int) -> dict:
        departure = self.near(NOW, timedelta(minutes=45), 80)
        return {
            "id": flight_id,
            "flight_number": f"F{flight_id}",
            "airline": self.pick(["Alfa", "alfa", 'Be, "ta"']),
            "origin": self.pick(AIRPORTS),
            "destination": self.pick(AIRPORTS),
            "departure_time": departure,
            "arrival_time": departure
            + timedelta(minutes=self.pick([45, 90, 90, 0, -45])),
            "departure_date": departure.date()
            + timedelta(days=self.pick([0] * 9 + [1])),
            "total_seats": self.pick([1, 10, 40, INT_MAX]),
            "available_seats": (
                14 if flight_id == 1 else self.pick([0, 3, 4, 4, 9, 12, INT_MAX])
            ),
            "price": (
                70
                if flight_id == 1
                else self.pick([50, 50, 70, 120, LONG_MAX // 3, LONG_MAX])
            ),
            "status": {1: "SCHEDULED", 2: "CANCELLED"}.get(
                flight_id, self.pick(FLIGHT_STATUSES)
            ),
            "created_at": self.maybe(NOW - timedelta(days=90)),
            "updated_at": self.maybe(NOW - timedelta(days=80)),
        }

    def hold(self, hold_id: int) -> dict:
        booking_id = self.hot(7, range(1, 110))
        unmatched_ids = [f"0{booking_id}", "group/1", str(LONG_MAX)]
        return {
            "id": hold_id,
            "flight_id": self.flight_id()[-100:],
            "booking_id": self.pick([str(booking_id)] * 12 + unmatched_ids),
            "seat_count": self.pick([1, 1, 1, 2, 2, 3] * 5 + [INT_MAX]),
            "status": self.pick(["ACTIVE"] * 4 + ["RELEASED", "EXPIRED"]),
            "created_at": self.maybe(NOW - timedelta(hours=1)),
            "expires_at": self.near(NOW - timedelta(hours=1), timedelta(hours=1), 3),
        }

    def booking(self, booking_id: int) -> dict:
        use_defaults = self.random.random() < 0.4
        return {
            "id": booking_id,
            "flight_id": "1" if use_defaults else self.flight_id()[-100:],
            "passenger_name": NAMES[0] if use_defaults else self.pick(NAMES),
            "passenger_email": EMAILS[0] if use_defaults else self.pick(EMAILS),
            "seats": self.pick([1, 1, 1, 2]),
            "total_price": self.pick([70, 140, LONG_MAX]),
            "status": self.pick(["CONFIRMED"] * 3 + ["CANCELLED"]),
            "created_at": self.maybe(
                self.near(NOW - timedelta(days=1), timedelta(minutes=10), 20)
            ),
            "updated_at": self.maybe(NOW - timedelta(hours=2)),
        }

    def feed_line(self, line_id: int, flights: list[dict]) -> dict:
        existing = self.pick(flights[:15])
        key = {
            "flight_number": existing["flight_number"],
            "departure_date": existing["departure_date"],
        }
        new_flight_number = f"N{self.hot(0, range(25))}"
        new_key = {
            "flight_number": new_flight_number,
            "departure_date": date(2025, 5, 1),
        }
        line = self.pick(
            [
                existing,
                self.flight(0) | key,
                self.flight(0) | new_key,
                existing | new_key,
            ]
        )
        edge_case_overrides = [
            {self.pick(list(line)): None},
            {"flight_number": self.pick(["", "😀" * 10, "F" * 11, "f1", "F1 "])},
            {
                "airline": "a" * self.pick([100, 101]),
                "origin": self.pick(["ABCD", "😀😀😀"]),
            },
            {"total_seats": 0, "available_seats": -1, "destination": " AAA"},
            {"price": 0, "status": "scheduled"},
        ]
        line = line | self.pick(edge_case_overrides + [{}] * 8)
        return line | {
            "line_id": line_id,
            "received_at": self.near(NOW, timedelta(hours=1), 5),
        }

    def command(self, seq: int) -> dict:
        op = self.pick(
            ["create", "reserve"] * 5 + ["cancel", "release"] * 3 + ["Create"]
        )
        id_offset = max(seq, 0) // 8
        command = {
            "seq": seq,
            "ts": self.near(NOW, timedelta(hours=12), 5),
            "op": op,
            "booking_id": self.pick(
                [7, self.pick(range(110)), *range(80 + id_offset, 88 + id_offset)]
            ),
        }
        if op in ("create", "reserve"):
            command["flight_id"] = self.maybe(self.flight_id(), 0.02)
            command["seat_count"] = self.maybe(self.pick(SEAT_COUNTS), 0.02)
        if op == "create":
            command["passenger_name"] = self.maybe(self.pick(NAMES * 4 + ["x" * 101]))
            command["passenger_email"] = self.maybe(self.pick(EMAILS))
        return command

    def body(self) -> str | None:
        fields = {
            "flight_id": self.pick([self.flight_id()] * 20 + [1]),
            "passenger_name": self.maybe(self.pick(NAMES + ["x" * 101])),
            "passenger_email": self.maybe(self.pick(EMAILS + ["new@x.test"] * 2)),
            "seat_count": self.pick(
                [1, 1, 2, 3] * 5 + [0, 1.0, "1", INT_MAX + 1, LONG_MAX + 1]
            ),
        }
        text = json.dumps(fields, ensure_ascii=self.pick([True, False]))
        return self.pick(
            [text] * 15 + [text[:-1], text + text, f"[{text}]", text.upper(), None]
        )

    def request(self, seq: int) -> dict:
        booking_id = self.id_text(
            self.pick([7, self.pick(range(100)), 89 + self.pick(range(200))])
        )
        dates = ["2025-04-01", "2025-04-02", "2025-04-03"] * 3 + [None] * 3
        params = {
            "origin": self.maybe(self.pick(AIRPORTS), 0.03),
            "destination": self.maybe(self.pick(AIRPORTS + ["ZZZ"]), 0.03),
            "departure_date": self.pick(
                dates + ["2025-4-1", "2025-02-30", "2025-04-01\n"]
            ),
            "passenger_email": self.maybe(
                self.pick(EMAILS + ["new@x.test", "nobody@x.test"])
            ),
        }
        method, path = self.pick(
            [("GET", "/flights")] * 7
            + [("POST", "/bookings")] * 5
            + [("GET", f"/flights/{self.flight_id()}"), ("GET", "/bookings")] * 2
            + [
                ("GET", f"/bookings/{booking_id}"),
                ("POST", f"/bookings/{booking_id}/cancel"),
            ]
            * 4
            + [
                self.pick(
                    [("PUT", "/flights"), ("GET", "/flights/1/"), ("OPTIONS", "/x")]
                )
            ]
        )
        return {
            "seq": seq,
            "ts": self.near(NOW, timedelta(minutes=1), 100),
            "http_method": method,
            "url_path": path,
            "params": self.maybe(params, 0.03),
            "body": self.body(),
        }

    def session_request(self, seq: int) -> dict:
        return self.request(seq) | {"next_booking_id": self.pick(range(80, 200))}

    def call_attempt(self, seq: int) -> dict:
        transient_codes = ["UNAVAILABLE", "DEADLINE_EXCEEDED"] * 9
        terminal_codes = ["OK", "OK", "NOT_FOUND", "RESOURCE_EXHAUSTED", "MALFORMED"]
        return {
            "seq": seq,
            "ts": self.near(NOW, timedelta(minutes=30), 6),
            "call_id": self.hot(0, range(200)),
            "client_id": self.hot(1, range(3)),
            "rpc": self.pick(["ReserveSeats", "GetFlight"]),
            "attempt_num": self.pick([1, 1, 2, 3, 4]),
            "code": self.pick(transient_codes + terminal_codes),
        }

    def moment(self, notification_id: int) -> datetime:
        """Return a timestamp shortly after the base time shared by a notification's rows."""
        days_ago = [90, 60, 59, 32, 31, 25, 24, 0, 0, 0, 0][notification_id % 11]
        return self.near(
            NOW - timedelta(days=days_ago, seconds=60), timedelta(seconds=15), 7
        )

    def attempt(self) -> dict:
        notification_id = 3 * self.hot(5, range(-2, 230))
        return {
            "notification_id": notification_id,
            "channel": self.pick(CHANNELS),
            "attempt_num": self.pick([1] * 8 + [2, 2, 2, 3, 3, 4, 0, INT_MAX]),
            "ts": self.moment(notification_id),
        }

    def notification(self, notification_id: int) -> dict:
        is_burst = self.random.random() < 0.2
        received_at = (
            NOW - timedelta(seconds=60) if is_burst else self.moment(notification_id)
        )
        return {
            "notification_id": notification_id,
            "correlation_id": self.maybe(f"c{self.hot(0, range(60))}"),
            "user_id": self.maybe(self.hot(1, range(20))),
            "sender": "cards" if is_burst else self.pick(["cards", "Cards"]),
            "kind": "marketing" if is_burst else self.pick(KINDS),
            "campaign_id": self.maybe(self.hot(1, range(5))),
            "received_at": received_at,
            "enqueued_at": self.maybe(
                self.near(received_at, timedelta(milliseconds=100), 3)
            ),
            "accepted": self.random.random() < 0.9,
            "message": self.maybe(self.pick(NAMES + ["long " * 3000])),
        }

    def preference_change(self, seq: int) -> dict:
        flags = ["push_on", "email_on", "sms_on", "service_on", "marketing_on"]
        return {
            "seq": seq,
            "changed_at": self.moment(self.pick(range(11))),
            "user_id": self.hot(1, range(17)),
            "preferred_channel": self.pick(
                ["push", "email", "email", "sms", "Email", None]
            ),
            **{flag: self.pick([True, None, False, False]) for flag in flags},
        }

    def delivery_command(self, _: int) -> dict:
        return self.attempt()

    def delivery_result(self, seq: int) -> dict:
        return self.attempt() | {
            "seq": seq,
            "provider": self.pick(["one", "one", "One", None]),
            "result": self.pick(["FAIL"] * 9 + ["SUCCESS"] * 3 + ["success"]),
            "return_code": self.pick([202, 500, None]),
            "retryable": self.pick([True, True, True, False, None]),
        }

    def market_event(self, event_id: int) -> dict:
        order_id = self.hot(0, range(90))
        base_time = NOW - timedelta(days=10 if order_id % 4 == 1 else 30)
        line_items = [
            {
                "product_id": self.maybe(self.hot(3, range(-2, 28))),
                "quantity": self.maybe(self.pick([1, 1, 2, 5, 0, -1, INT_MAX])),
            }
            for _ in range(self.pick([0, 1, 2, 3, 4, 6, 6, 40]))
        ]
        return {
            "event_id": event_id,
            "ts": self.near(base_time, timedelta(hours=1), 5),
            "event_type": self.pick(
                ["OrderCreated", "PaymentCompleted"] * 4 + ["StockAdded", "x"]
            ),
            "order_id": self.maybe(order_id),
            "buyer_id": self.maybe(self.hot(1, range(15))),
            "amount": self.maybe(self.pick([10, 10, 20])),
            "products": self.maybe(line_items + self.pick([[], [], [None]])),
        }
