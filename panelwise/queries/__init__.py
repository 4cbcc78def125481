"""Predefined queries over a folder of panel tables.

Every public function takes `(spark, folder)` and returns a DataFrame. Jobs that write tables
put them in a new folder under the session's shared checkpoint folder. A query module's `*_sql`
counterpart defines the equivalent DuckDB SQL, which the tests use as a reference.
"""
