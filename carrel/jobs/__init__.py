"""Batch jobs that modify warehouse tables and are safe to rerun after an interruption."""
