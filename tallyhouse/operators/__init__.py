"""DataFrame transformations for ordering, cleaning, profiling, statistics and market basket analysis.

Statistical operators take a long-format table with a numeric ``value`` column (see
:func:`tallyhouse.operators.cleaning.unpivot_measures`) and an optional ``by`` list of grouping columns,
so one job can process any number of measures and segments at once.
"""
