"""Statistical models of the returns panel, fitted with Spark."""
