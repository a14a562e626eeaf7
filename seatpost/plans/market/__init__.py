"""Jobs for marketplace orders, payments and stock."""
