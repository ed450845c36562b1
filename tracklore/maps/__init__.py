"""Stored maps API responses: place searches and directions."""
