"""Readers, writers and schemas for the flight tables and the delivered feed."""
