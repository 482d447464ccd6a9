"""Plans: the warehouse build stages, its checks and the reports built on it.

Functions here take and return DataFrames (plus parameters); the ``jobs``
module wires them to raw-table folders and the table store.
"""
