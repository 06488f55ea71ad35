"""The batch jobs. Each takes a session and the folder of input tables, and returns its result as a DataFrame.

A job that writes takes an ``output_dir``; without one it writes to a new place in the shared checkpoint folder.
Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL, which the tests compare with.
"""
