"""Sentiment and hashtag analytics for large collections of tweets, on Apache Spark."""

__version__ = "0.1.0"
