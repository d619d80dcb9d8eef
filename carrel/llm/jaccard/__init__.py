"""An exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Similar
sets differ in at most ``H`` shingles, for some bound ``H``. Shingles are hashed into segments, whose number depends on
the sets' size band. If ``H + 1`` units are allocated to the segments, at most two each, then by the pigeonhole principle
the sets differ in fewer shingles than allocated units in some segment: their subsets there are equal, or equal after
one deletion. Each set allocates its units to the segments with the shortest posting lists, and the resulting candidates
are verified against the actual words.

- ``segments``: shingling, size bands, segment partitioning and the related bounds.
- ``short_lists``: the fast path for most texts, which can allocate all units to posting lists of one or two entries.
- ``crowds``: the remaining skewed texts, using one-deletion neighbourhoods, cost-based allocation and tiled verification.
- ``join``: the public operators.
"""
