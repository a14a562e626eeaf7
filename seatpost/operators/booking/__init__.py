"""Flights, seat holds and bookings."""
