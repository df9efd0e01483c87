"""Whole jobs that chain operators and publish across the lakehouse layers."""
