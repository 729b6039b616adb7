"""Queries for the dashboard's KPI tiles, charts and headlines."""
