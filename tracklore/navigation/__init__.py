"""Transformations that derive user behavior from the navigation app's trip, breadcrumb and feedback tables."""
