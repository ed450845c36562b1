"""Jobs that build the bronze, silver and gold layers from raw GPS logs and load the warehouse."""
