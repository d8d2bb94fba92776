"""Player behaviour models, trained on Spark from timestamped events."""
