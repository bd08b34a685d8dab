"""Structured Streaming jobs over the ERP tables read as streams."""

from millwright.streaming.jobs import (
    stream_daily_attendance,
    stream_ledger_spend,
    stream_open_breaks,
    stream_transfer_totals,
)

__all__ = ["stream_daily_attendance", "stream_ledger_spend", "stream_open_breaks", "stream_transfer_totals"]
