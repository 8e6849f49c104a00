"""Classification, clustering and embedding of points.

A point is a row with a unique integer ``id``, a fixed-length ``features`` array of finite values
and, for training, an integer ``label``.
"""
