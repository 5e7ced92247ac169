"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and sharding.

Document operators read the ``doc_id`` and ``text`` columns, preserve all input rows and columns, and add their
output columns, overwriting any with the same name. Null text is treated as empty. Ids may be null or duplicated;
rows with the same id and text count as one document, and each of them gets that document's result.

Nothing else in the library depends on this package.
"""
