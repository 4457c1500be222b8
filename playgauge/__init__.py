"""Market analytics for mobile games, computed with Spark from monthly "user has app" records."""

__version__ = "0.1.0"
