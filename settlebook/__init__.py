"""Settlement and revenue analytics for a payments company, as Spark jobs."""

__version__ = "0.1.0"
