"""Operators for preparing text corpora that train language models: counting
and encoding tokens, formatting chats, scoring, filtering, deduplicating and
mixing documents. Nothing else in the library depends on this subpackage."""
