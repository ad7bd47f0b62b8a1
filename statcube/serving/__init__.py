"""Serving layer: queries for charts, search pages and analyses of the loaded observations."""
