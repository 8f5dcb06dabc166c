"""Scheduled jobs that keep persisted results up to date."""
