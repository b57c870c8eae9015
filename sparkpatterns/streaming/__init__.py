"""Structured Streaming jobs."""

from sparkpatterns.streaming.once import PAYMENTS_SCHEMA, payment_stream
from sparkpatterns.streaming.payment_bursts import payment_bursts, read_payment_bursts, start_payment_bursts
from sparkpatterns.streaming.payment_summary import read_payment_summary, start_payment_summary

__all__ = [
    "PAYMENTS_SCHEMA",
    "payment_bursts",
    "payment_stream",
    "read_payment_bursts",
    "read_payment_summary",
    "start_payment_bursts",
    "start_payment_summary",
]
