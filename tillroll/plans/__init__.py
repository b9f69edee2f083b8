"""The jobs: each takes ``(spark, folder)`` and returns a lazy DataFrame, with a DuckDB SQL restatement beside most of them."""
