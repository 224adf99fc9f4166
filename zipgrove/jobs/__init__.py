"""Batch jobs that populate and maintain warehouse tables."""
