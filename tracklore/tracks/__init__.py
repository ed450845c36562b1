"""User behaviour analysis from GPS tracks: turns, stops, places and repeated routes."""
