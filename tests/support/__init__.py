"""Test helpers for building small source tables and comparing results."""
