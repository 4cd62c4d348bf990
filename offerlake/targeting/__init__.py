"""Voucher targeting rules, shared by the batch jobs and the streaming service."""
