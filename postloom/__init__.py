"""Load social media archives into validated relational tables and analyse them with Spark."""

__version__ = "0.1.0"
