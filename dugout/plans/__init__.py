"""Warehouse plans: staging, the star schema, analytics, rosters and reports."""
