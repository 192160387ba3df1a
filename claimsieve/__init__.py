"""Find medical providers whose insurance claims look fraudulent, with Spark."""

__version__ = "0.1.0"
