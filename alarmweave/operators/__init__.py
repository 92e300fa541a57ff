"""Reusable DataFrame transformations shared by the jobs, plans and streams."""
