"""Intermediate tables for tracing a published metric back to its source rows.

Each table is built by the same operator the metric uses, so it matches the metric's actual input.
"""
