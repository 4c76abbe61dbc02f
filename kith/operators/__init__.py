"""Graph operators that take and return DataFrames.

They share three schemas:

edges
    ``src, dst, w``, all non-null bigint. Edges are stored as directed but treated as undirected;
    weights of duplicate rows are summed. :func:`kith.operators.edges.with_default_weight` produces
    this schema.
labels
    ``vid, community`` and optionally ``weight_in``, with at most one row per vertex. A vertex that
    is missing or has a null community uses its own id as its community.
vertices
    ``vid, community, weight_in, s_in``: the label, the weight collapsed into the vertex (counted
    twice) and its weighted degree. ``k`` is ``weight_in + s_in``, ``s_tot`` is the sum of ``k``
    over a community, and the graph weight ``m`` is its sum over all vertices.
"""
