"""Builders for synthetic test rows with sensible defaults."""

from tests.support import at


def flight(key: int, **values) -> dict:
    return {
        "id": key,
        "flight_number": f"F{key}",
        "airline": "Alfa",
        "origin": "AAA",
        "destination": "BBB",
        "departure_time": at(hours=10),
        "arrival_time": at(hours=12),
        "departure_date": at().date(),
        "total_seats": 180,
        "available_seats": 180,
        "price": 100,
        "status": "SCHEDULED",
    } | values


def hold(key: int, **values) -> dict:
    defaults = {
        "flight_id": "1",
        "booking_id": "1",
        "seat_count": 1,
        "status": "ACTIVE",
    }
    return {"id": key, "expires_at": at(hours=1)} | defaults | values


def booking(key: int, **values) -> dict:
    passenger = {"passenger_name": "Ann Example", "passenger_email": "ann@example.test"}
    defaults = {"flight_id": "1", "seats": 1, "total_price": 100, "status": "CONFIRMED"}
    return {"id": key} | passenger | defaults | values


def command(
    seq: int,
    op: str,
    booking_id: int,
    flight_id: str | None = None,
    seats: int | None = None,
) -> dict:
    payload = {"flight_id": flight_id, "seat_count": seats}
    return {"seq": seq, "ts": at(seq), "op": op, "booking_id": booking_id} | payload


def notification(key: int, second: float = 0, **values) -> dict:
    defaults = {
        "user_id": key,
        "sender": "cards",
        "kind": "transactional",
        "accepted": True,
    }
    return {"notification_id": key, "received_at": at(second)} | defaults | values


def make_preference(user_id: int, **values) -> dict:
    return {"seq": user_id, "changed_at": at(days=-1), "user_id": user_id} | values


def make_task(
    key: int, second: float, channel: str = "push", attempt_num: int = 1
) -> dict:
    attempt = {"notification_id": key, "channel": channel, "attempt_num": attempt_num}
    return attempt | {"ts": at(second)}


def report(
    key: int, second: float, outcome: str, channel: str = "push", attempt_num: int = 1
) -> dict:
    """Build a worker's report; ``outcome`` is ``success``, ``retryable`` or ``permanent``."""
    return make_task(key, second, channel, attempt_num) | {
        "seq": int(second * 1000) * 1000 + key,
        "provider": "one",
        "result": "SUCCESS" if outcome == "success" else "FAIL",
        "retryable": outcome == "retryable",
    }


def market_event(
    key: int,
    minute: float,
    event_type: str,
    order_id: int | None = None,
    **quantities: int,
) -> dict:
    """Build a marketplace event with line items given as ``p<product id>=<quantity>``."""
    line_items = [
        {"product_id": int(name[1:]), "quantity": count}
        for name, count in quantities.items()
    ]
    payload = {
        "order_id": order_id,
        "buyer_id": 1,
        "amount": 10,
        "products": line_items,
    }
    return {
        "event_id": key,
        "ts": at(minutes=minute),
        "event_type": event_type,
    } | payload
