"""Named reports. Each is a function of a session and a source of tables, and changes nothing.

A module ``<area>_sql`` beside ``<area>`` restates its results as DuckDB SQL, for the tests.
"""
