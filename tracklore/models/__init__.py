"""Travel behaviour models, trained and scored as Spark jobs."""
