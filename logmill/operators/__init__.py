"""DataFrame-to-DataFrame operators: layers, rollups, ids, drill-down and log growth."""
