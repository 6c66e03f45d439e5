"""DataFrame operators without business rules: ranking, merging, numbering, graphs and similarity."""
