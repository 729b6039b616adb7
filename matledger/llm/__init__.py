"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization."""

from matledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
