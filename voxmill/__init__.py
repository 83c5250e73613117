"""Turn large collections of recordings into transcribed speech datasets with Spark."""

__version__ = "0.2.0"
