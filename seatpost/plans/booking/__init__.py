"""Jobs for flights, seat holds and bookings."""
