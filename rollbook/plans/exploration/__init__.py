"""Standalone exploratory queries for a school year. They preserve raw codes and null groups."""
