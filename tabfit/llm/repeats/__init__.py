"""Remove long duplicate substrings from a corpus using a sparse suffix array.

``phrases`` selects the suffixes to sort, ``doubling`` ranks them by prefix doubling, ``flanks``
extends matches to exact byte boundaries, and ``removal`` runs all three and removes the matches.
The same steps find repeated word-level passages in texts re-encoded by ``words``.
"""
