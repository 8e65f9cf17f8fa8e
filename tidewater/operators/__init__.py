"""DataFrame-in, DataFrame-out operators.

Each module groups the operators of one concern; none of them performs an
action except where a docstring says so (size checks before broadcasts and
lookups of single control documents).
"""
