"""Training data preparation for language models: filtering, deduplication, search, tokenization and packing.

Nothing else in the library imports this package.
"""

from chartloom.toolkit.shipping import register_module_by_value

register_module_by_value(__name__)
