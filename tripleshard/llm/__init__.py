"""Text preprocessing for language-model training: extract, filter, deduplicate, decontaminate and tokenize.

Nothing else in the library depends on this package.
"""

from tripleshard.execution.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
