"""Reusable DataFrame operators that keep partitions balanced under heavy key skew."""
