"""Crowdtape: stock sentiment analytics for online forums, built on Spark."""

__version__ = "0.1.0"
