"""Shared utilities for distributed repeat detection with suffix trees and suffix arrays.

A corpus has one suffix per symbol, far too many to shuffle. However, a maximal repeat can start
only where a substring of the minimum length recurs with different preceding symbols. `suffixes`
finds those few positions by hashing, `prefixes` partitions their suffixes into groups that fit in
one task, and `search` builds an index over each group and maps its repeats back to the documents.
"""
