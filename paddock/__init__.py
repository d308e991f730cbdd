"""paddock: a PySpark analytics library for motor-racing result feeds.

The library loads dated deliveries of eight racing feeds into processed
tables, keeps them current with keyed upserts or partition replacement,
answers as-of questions from row history, and derives race results, season
standings and cross-era rankings of drivers and teams.

Everything is expressed with the DataFrame API so that Catalyst and adaptive
query execution choose the physical plan; Python code only assembles plans.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
