"""Readers: stored tables, uploaded CSV files, message envelopes, scored logs."""
