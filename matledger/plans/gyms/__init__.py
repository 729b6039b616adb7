"""Attendance by gym and class."""
