"""Composed Silver/Gold builds, dashboard queries and layer jobs."""
