"""Product analytics for habit-tracking apps, on Apache Spark."""

__version__ = "0.1.0"
