"""Analytical reports, each a function of DataFrames with a DuckDB SQL statement of the same result."""
