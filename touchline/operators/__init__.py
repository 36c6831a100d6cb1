"""Reusable DataFrame operators. None of them knows about football."""
