"""Jobs for notifications and their delivery."""
