"""DataFrame transformations.

Points are in the columns ``x`` and ``y``, rectangles in ``min_x``, ``min_y``, ``max_x`` and ``max_y``,
and wall-clock times in ``ts``. Column names that start with an underscore are used internally.
"""
