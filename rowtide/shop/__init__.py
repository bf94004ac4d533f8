"""The library's jobs, set up for a shop whose customers and order lines are captured.

Every query is a function of a session and the folder that holds the shop's Parquet tables. Queries
that store something do so in a new folder on shared storage. Beside most modules, one ending in
``_sql`` states the same results in DuckDB SQL, which the tests compare them with.
"""
