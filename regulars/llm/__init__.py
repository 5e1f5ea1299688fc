"""Preparing text corpora for language-model training.

One module per operator; each holds the operator on plain DataFrames and, last,
the function of ``(spark, src)`` that applies it to a folder's tables. Nothing
else in the library imports this subpackage.
"""

from regulars.session import pickle_by_value

# Python workers get the functions of these modules with the task, so they need no copy of the package.
pickle_by_value(__name__)
