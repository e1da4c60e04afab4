"""Extracts, jobs and reports for syncing a network provider's ERP and billing data."""
