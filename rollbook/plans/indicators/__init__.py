"""Yearbook tables and education indicators computed from the register."""
