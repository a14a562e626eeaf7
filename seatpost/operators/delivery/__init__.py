"""Operators for planning and reporting on notification delivery. They do not send messages."""
