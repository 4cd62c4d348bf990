"""Structured Streaming jobs: the voucher service, delivery controls and live dashboards."""
