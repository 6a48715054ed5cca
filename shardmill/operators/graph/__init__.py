"""Graph algorithms on a DataFrame of distinct edges with non-null `source` and `target` columns.

Each algorithm iterates to convergence with no depth limit and stages the output of every iteration. Neighbours are
never collected into a single row, and traversals salt the edges of high-degree nodes to spread them across tasks.
"""
