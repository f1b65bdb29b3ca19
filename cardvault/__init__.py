"""cardvault: Spark jobs for a trading-card catalog, its price history and a collection.

The package turns landed catalog and marketplace feeds into clean catalog tables,
keeps a price history per printing and market, checks table integrity, and
reports what a collection holds and what it is worth. Every job is a DataFrame
transformation built from Spark's own functions, so Catalyst plans it and the
work spreads over the cluster.
"""

__version__ = "0.1.0"
