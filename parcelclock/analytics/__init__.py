"""Rollups, rankings, trends and estimates over historical route data."""
