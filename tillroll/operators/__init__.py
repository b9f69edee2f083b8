"""DataFrame operators: keyed joins, keep-last-by-key, revenue pipelines, rankings, sketches, sampling, mining, graphs, upserts, preparation."""
