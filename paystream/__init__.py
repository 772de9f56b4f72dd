"""Payment-event landing, loading and analytics on Spark."""
