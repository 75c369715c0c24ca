"""Load and analyse telemetry from a fleet of solar-dish sites with PySpark."""

__version__ = "0.1.0"
