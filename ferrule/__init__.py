"""ferrule: reusable PySpark DataFrame jobs for batch, graph, text, stream and ML analytics.

Every job is declared with the DataFrame / SQL API so that Catalyst prunes columns,
pushes filters into the Parquet scan and chooses join strategies, and so that the
same code runs unchanged from ``local[*]`` to a large cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
