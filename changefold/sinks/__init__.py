"""Sinks that write each batch atomically and idempotently."""
