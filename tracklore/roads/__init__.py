"""Map matching and routing on the road network derived from planned routes."""
