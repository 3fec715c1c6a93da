"""DataFrame transformations.

The top-level modules provide reusable operators that handle key skew.
The subpackages contain the business logic.
"""
