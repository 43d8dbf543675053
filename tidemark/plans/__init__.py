"""Named queries over the workload's tables: each is ``f(spark, folder) -> DataFrame``.

Each module also carries DuckDB SQL stating what some of its queries return,
over views named after the tables; the tests compare the two.
"""
