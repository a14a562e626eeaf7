"""Schema definitions for all input tables."""

# Flight columns shared by the flights table and the schedule feed.
FLIGHT_FIELDS = {
    "flight_number": "string",
    "airline": "string",
    "origin": "string",
    "destination": "string",
    "departure_time": "timestamp",
    "arrival_time": "timestamp",
    "departure_date": "date",
    "total_seats": "int",
    "available_seats": "int",
    "price": "bigint",
    "status": "string",
}

COLUMNS = {
    "flights": {
        "id": "bigint",
        **FLIGHT_FIELDS,
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "seat_reservations": {
        "id": "bigint",
        "flight_id": "string",
        "booking_id": "string",
        "seat_count": "int",
        "status": "string",
        "created_at": "timestamp",
        "expires_at": "timestamp",
    },
    "bookings": {
        "id": "bigint",
        "flight_id": "string",
        "passenger_name": "string",
        "passenger_email": "string",
        "seats": "int",
        "total_price": "bigint",
        "status": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "schedule_feed": {"line_id": "bigint", "received_at": "timestamp", **FLIGHT_FIELDS},
    "booking_commands": {
        "seq": "bigint",
        "ts": "timestamp",
        "op": "string",
        "booking_id": "bigint",
        "flight_id": "string",
        "seat_count": "int",
        "passenger_name": "string",
        "passenger_email": "string",
    },
    "api_requests": {
        "seq": "bigint",
        "ts": "timestamp",
        "http_method": "string",
        "url_path": "string",
        "params": (
            "struct<origin:string,destination:string,departure_date:string,passenger_email:string>"
        ),
        "body": "string",
    },
    "call_attempts": {
        "seq": "bigint",
        "ts": "timestamp",
        "call_id": "bigint",
        "client_id": "bigint",
        "rpc": "string",
        "attempt_num": "int",
        "code": "string",
    },
    "notifications": {
        "notification_id": "bigint",
        "correlation_id": "string",
        "user_id": "bigint",
        "sender": "string",
        "kind": "string",
        "campaign_id": "bigint",
        "received_at": "timestamp",
        "enqueued_at": "timestamp",
        "accepted": "boolean",
        "message": "string",
    },
    "preference_changes": {
        "seq": "bigint",
        "changed_at": "timestamp",
        "user_id": "bigint",
        "preferred_channel": "string",
        "push_on": "boolean",
        "email_on": "boolean",
        "sms_on": "boolean",
        "service_on": "boolean",
        "marketing_on": "boolean",
    },
    "delivery_commands": {
        "notification_id": "bigint",
        "channel": "string",
        "attempt_num": "int",
        "ts": "timestamp",
    },
    "delivery_results": {
        "seq": "bigint",
        "ts": "timestamp",
        "notification_id": "bigint",
        "channel": "string",
        "attempt_num": "int",
        "provider": "string",
        "result": "string",
        "return_code": "int",
        "retryable": "boolean",
    },
    "market_events": {
        "event_id": "bigint",
        "ts": "timestamp",
        "event_type": "string",
        "order_id": "bigint",
        "buyer_id": "bigint",
        "amount": "bigint",
        "products": "array<struct<product_id:bigint,quantity:int>>",
    },
    "topic_records": {
        "topic": "string",
        "topic_partition": "int",
        "topic_offset": "bigint",
        "record_key": "string",
        "record_value": "string",
    },
}

# API requests plus the ID to assign if the request creates a booking.
COLUMNS["session_requests"] = COLUMNS["api_requests"] | {"next_booking_id": "bigint"}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
