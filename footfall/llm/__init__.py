"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Nothing else in Footfall imports this package. ``python -m footfall.llm --help`` lists its jobs.
"""

from footfall.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
