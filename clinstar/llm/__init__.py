"""Operators for preparing language-model training data: deduplication, packing, encoding,
sharding, quality and language models, URL filters, hard negatives, and runs and passages that repeat.

Every operator takes and returns DataFrames; :mod:`clinstar.llm.jobs` applies them to whole tables.
"""

from clinstar.sources.shipping import ship_by_value

# Functions that run inside tasks travel with them, so executors need no copy of this package.
ship_by_value(__name__)
