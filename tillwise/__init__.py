"""Retail analytics on Spark for businesses that sell both online and in stores."""

__version__ = "0.1.0"
