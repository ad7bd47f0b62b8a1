"""A Spark warehouse for official-statistics cubes: loading, modelling, validation and serving."""

__version__ = "0.1.0"
