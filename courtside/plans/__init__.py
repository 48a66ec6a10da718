"""Jobs that write data: loads, imports, incremental updates and exports.

Each job publishes to a `Store`, so its output is committed atomically and replaced on a rerun.
"""
