"""Carrel: warehouse jobs and reports for a lending library, on Apache Spark."""
