"""pagewise: Spark jobs for paged JSON API exports.

Landed API pages become ordered records, wide CSV rows, JSON Lines files,
current-version snapshots and typed warehouse tables.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
