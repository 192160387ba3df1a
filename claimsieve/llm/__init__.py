"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package.
"""

from claimsieve.operators.vectors import pickle_module_by_value

pickle_module_by_value(__name__)
