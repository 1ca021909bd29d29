"""Lightweight prediction and planning models built on the loaded tables and the event log."""
