"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and packing.

The rest of the library does not depend on this subpackage. ``queries`` applies each operator to a data directory.
"""
