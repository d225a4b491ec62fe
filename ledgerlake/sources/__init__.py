"""Typed loaders and writers for the ledger, its dimensions, the daily summary and the log."""
